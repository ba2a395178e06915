"""Conversations as training text, with a mask of what to learn.

A template declares the control strings around a turn, which roles may follow
which, and whose text is learnt. A finite-state machine over the roles emits the
segments of the text, each with its loss flag, and tells whether the order is
valid. Control strings inside texts are escaped, so the output can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``follows`` names the roles that may come after each role; "" stands for the start and the end."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user", ""})})


def escape(text: str) -> str:
    r"""No ``<|`` is left: one backslash more stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def line(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unline(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[tuple[str, str]], template: Template) -> tuple[list[tuple[str, bool]], bool]:
    """(segments, whether the roles are in a valid order); a segment is (text, learnt)."""
    state, valid, segments = "", True, []
    for role, text in turns:
        valid &= role in template.follows.get(state, ())
        state = role
        segments += [(f"{template.begin}{line(role)}\n", False), (escape(text), role in template.learnt), (f"{template.end}\n", False)]
    return segments, valid and "" in template.follows.get(state, ())


def read_back(text: str, template: Template) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = re.findall(f"{re.escape(template.begin)}(.*?)\n(.*?){re.escape(template.end)}\n", text, re.S)
    return [(unline(role), unescape(body)) for role, body in turns]


def format_conversations(rows: DataFrame, template: Template = Template(), conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, valid.

    ``loss_spans`` are the (start, end) of the learnt segments in code points, end
    exclusive. Turns are ordered by number, then role and text; those without a
    number come first. A null role or text is empty. Rows without a conversation
    id form one conversation. Repeated rows are repeated turns. An unexpected
    role makes a conversation invalid, but its text is complete all the same.
    """
    turns = rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")))).alias("turns"))

    @F.pandas_udf("formatted string, loss_spans array<struct<start:int,end:int>>, valid boolean")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for conversation in zip(roles, texts):
            segments, valid = render(list(zip(*conversation)), template)
            at, spans = 0, []
            for body, learnt in segments:
                if learnt:
                    spans.append({"start": at, "end": at + len(body)})
                at += len(body)
            out.append(("".join(s for s, _ in segments), spans, valid))
        return pd.DataFrame(out, columns=["formatted", "loss_spans", "valid"])

    return turns.select("conv_id", formatted("turns.role", "turns.text").alias("chat")).select("conv_id", "chat.*")


def digests(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """What formatted conversations hold, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for each
    turn), loss_chars and loss_sha256 (all text under the loss mask, unescaped)
    and formatted_chars.
    """
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, begin, end in zip(texts, starts, ends):
            turns = read_back(text, template)
            learnt = "".join(unescape(text[a:b]) for a, b in zip(begin, end))
            out.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                        len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.select("conv_id", read("formatted", "loss_spans.start", "loss_spans.end").alias("read")).select("conv_id", "read.*")
