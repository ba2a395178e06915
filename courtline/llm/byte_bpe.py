"""Byte-level BPE encoding and decoding by a file of ranks.

Any text is encoded; decoding gives back its bytes. Long texts are cut where
the split pattern always starts a new match, between a character that isn't
white space and one that is, so their ids are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How texts are split before bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n\t\r])")
CUT_CHARS = 1 << 16


def load_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


@lru_cache(maxsize=2)
def encoding(data: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=load_ranks(data), special_tokens={})


def cut(text: str, chars: int = CUT_CHARS) -> Iterator[str]:
    """The text in parts of about ``chars`` characters that can be encoded separately."""
    at = 0
    while len(text) - at > chars:
        found = SAFE_CUT.search(text, at + chars)
        if not found:
            break
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


def encode(text: str | None, coder: tiktoken.Encoding) -> list[int]:
    """Token ids; null is the empty text, and strings of special tokens are ordinary text."""
    ids: list[int] = []
    for part in cut(text or ""):
        ids += coder.encode_ordinary(part)
    return ids


def read_ranks(path: str) -> bytes:
    """A rank file's content; the file only has to be readable where the program starts."""
    with open(path, "rb") as file:
        return file.read()


def encode_column(text: Column, ranks: bytes) -> Column:
    """Column of token ids, array<int>."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        coder = encoding(ranks)
        return pd.Series([np.array(encode(t, coder), np.int32) for t in texts], dtype=object)
    return ids(text)


def decode_column(ids: Column, ranks: bytes) -> Column:
    """Column of the bytes that token ids stand for; null ids give no bytes."""
    @F.pandas_udf("binary")
    def raw(tokens: pd.Series) -> pd.Series:
        coder = encoding(ranks)
        return pd.Series([coder.decode_bytes([] if t is None else t.tolist()) for t in tokens], dtype=object)
    return raw(ids)


def round_trip(docs: DataFrame, ranks: bytes, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Each document's encoding and decoding in digest form.

    Returns ``document`` (a struct of the columns in ``carry``), n_tokens,
    ids_sha256 (of the decimal ids, comma-joined) and decoded_sha256 (of the
    decoded bytes). Ids stay in the task that makes them.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = encoding(ranks)
        decimal = [str(i) for i in range(coder.n_vocab)]
        for texts in batches:
            rows = []
            for t in texts:
                ids = encode(t, coder)
                rows.append((len(ids), hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest(),
                             hashlib.sha256(coder.decode_bytes(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("document"),
                        digests(text).alias("digest")).select("document", "digest.*"))
