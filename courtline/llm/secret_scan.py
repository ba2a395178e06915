"""Scan for secrets with a trigram index.

The three-letter strings that a match of a rule must contain are derived from
the rule's pattern as a Boolean query: all trigrams of one of its alternatives.
An inverted index tells which texts hold which of these trigrams; its postings
are intersected to find the candidates, and only those are matched against the
rule. A rule without mandatory trigrams is matched against every text.

Texts are indexed by their content, so that copies share postings and rows need
no key. Everything runs as Spark expressions; no Python runs on the rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
#: A key up to its END line or, without one, to the end of its base64 text. Possessive
#: repeats keep the matcher from recursing on long keys.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+)*+(?:(?:[\s\"',>#*|]|\\[nrt])*+[A-Za-z0-9+/=]{16,}+)*+(?:\r?\n[A-Za-z0-9+/=]++(?=[^\S\n]*+(?:\n|\Z)))?+)")
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, 20),
    Rule("github", r"ghp_[A-Za-z0-9]+", 40),
)
BREAK = "\0"
#: Characters of the blocks that a text is cut into before parts of it are taken out.
BLOCK = 4096


def _spellings(nodes) -> set[str]:
    """What a parsed pattern can begin to spell; BREAK stands for anything else."""
    out = {""}
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            more = {chr(value).lower()}
        elif name == "SUBPATTERN":
            more = _spellings(value[-1])
        elif name == "BRANCH":
            more = set().union(*map(_spellings, value[1]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            more = {""} | _spellings(value[2])
        elif name == "MAX_REPEAT" and value[0] > 0:
            more = {s + BREAK for s in _spellings(value[2])}
        else:
            more = {BREAK}
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of lower-case trigrams that a match contains; empty if a match may have none."""
    found = {frozenset(part[i:i + 3] for part in s.split(BREAK) for i in range(len(part) - 2))
             for s in _spellings(re._parser.parse(pattern))}
    if frozenset() in found:
        return []
    return sorted(sorted(a) for a in found if not any(b < a for b in found))


def trigram_postings(docs: DataFrame, grams: list[str], text: str = "text") -> DataFrame:
    """The inverted index: rows (gram, text_key) for each of ``grams`` in each text."""
    low = docs.select(F.xxhash64(text).alias("text_key"), F.lower(text).alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams)))
    return low.select("text_key", F.explode(held).alias("gram"))


def candidates(postings: DataFrame, rules: dict[str, list[list[str]]]) -> DataFrame:
    """Rows (text_key, kinds): the rules whose query a text's postings satisfy."""
    held = postings.groupBy("text_key").agg(F.collect_set("gram").alias("grams"))
    kinds = []
    for kind, query in rules.items():
        fits = [F.size(F.array_except(F.array(*map(F.lit, grams)), F.col("grams"))) == 0 for grams in query]
        any_fits = fits[0]
        for f in fits[1:]:
            any_fits = any_fits | f
        kinds.append(F.when(any_fits, F.lit(kind)))
    return held.select("text_key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def merged_up_to(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each item merged with all items before it; ``merge(earlier, item)`` is associative.

    Each pass doubles how far back an item reaches, so that n items take n log n
    steps. Adding them to an array one by one would copy it every time.
    """
    steps = F.array(*(F.lit(1 << k) for k in range(31)))
    return F.aggregate(steps, items, lambda a, step: F.when(F.size(a) <= step, a).otherwise(
        F.transform(a, lambda x, i: F.when(i < step, x).otherwise(merge(F.get(a, i - step), x)))))


def spans_of(rule: Rule, order: int, text: Column) -> Column:
    """Array of (start, order, kind, end) of a rule's matches, leftmost first, in code points.

    The text between the matches and the matches themselves have known lengths;
    adding them up gives the positions.
    """
    # A longer match would hold a character class's run whole, so its least length can be asked for at once.
    simple = rule.group == 0 and re.fullmatch(r"\[[^]]+\]\+", rule.pattern)
    pattern = rule.pattern[:-1] + f"{{{rule.least},}}" if simple else rule.pattern
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    whole = F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), lambda x: F.length(x))
    value = F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(rule.group + 1)), lambda x: F.length(x))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    # The last gap has no match.
    matches = F.filter(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")), lambda x: x["whole"].isNotNull())
    placed = merged_up_to(
        F.transform(matches, lambda x: F.struct((x["gap"] + x["whole"]).alias("end"), x["whole"].alias("whole"), x["value"].alias("value"))),
        lambda earlier, x: F.struct((earlier["end"] + x["end"]).alias("end"), x["whole"].alias("whole"), x["value"].alias("value")))
    spans = F.transform(F.filter(placed, lambda x: x["value"] >= rule.least), lambda x: F.struct(
        (x["end"] - x["whole"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), x["end"].alias("end")))
    return F.when(text.rlike(pattern), spans).otherwise(none)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, text: str = "text",
         carry: list[str] | None = None) -> DataFrame:
    """Each document with the secrets in it.

    Returns ``document`` (a struct of the columns in ``carry``, all by default),
    ``body`` (the text, empty for null) and ``spans``, an array of (start, order,
    kind, end) sorted by start, then by the order of the rules; it is empty for
    texts without secrets.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("document"),
                       F.coalesce(text, F.lit("")).alias("body"), F.xxhash64(text).alias("key"))
    if queries:
        grams = sorted({g for q in queries.values() for alternative in q for g in alternative})
        found = candidates(trigram_postings(docs, grams, text), queries)
        rows = rows.join(found, F.col("key") == F.col("text_key"), "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    each = [spans_of(r, i, F.col("body")) if r.kind not in queries else
            F.when(F.array_contains("kinds", r.kind), spans_of(r, i, F.col("body"))).otherwise(none) for i, r in enumerate(rules)]
    return rows.select("document", "body", F.sort_array(F.concat(*each)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
           mask: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mask``; a null text stays null.

    Overlapping secrets become one mask.
    """
    found = scan(docs, rules, text).withColumn(
        "blocks", F.when(F.size("spans") > 0, F.regexp_extract_all("body", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))))

    def cut(start: Column, end: Column) -> Column:
        # From the blocks that hold it: a substring of the whole text is looked for from the text's start.
        first = F.floor(start / BLOCK).cast("int")
        held = F.slice("blocks", first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * BLOCK + 1, end - start)

    # ``before`` and ``reach``: the furthest end of the spans before this one, and with it.
    placed = merged_up_to(
        F.transform("spans", lambda x: F.struct(x["start"].alias("start"), F.lit(0).alias("before"), x["end"].alias("reach"))),
        lambda earlier, x: F.struct(x["start"].alias("start"), F.greatest(earlier["reach"], x["before"]).alias("before"),
                                    F.greatest(earlier["reach"], x["reach"]).alias("reach")))
    parts = F.transform(F.filter(placed, lambda x: x["start"] >= x["before"]), lambda x: F.concat(cut(x["before"], x["start"]), F.lit(mask)))
    last = F.array_max(F.transform("spans", lambda x: x["end"]))
    new = F.when(F.size("spans") > 0, F.concat(F.array_join(parts, ""), cut(last, F.length("body")))).otherwise(F.col(f"document.`{text}`"))
    return found.select(*(new.alias(c) if c == text else F.col(f"document.`{c}`").alias(c) for c in docs.columns))
