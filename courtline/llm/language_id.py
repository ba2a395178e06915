"""Language identification by compression.

A text compresses best with a dictionary in its own language. For each language
a zstandard raw-content dictionary is cut from sample texts; a text is encoded
with each of them and gets the language whose encoding is smallest. Where the
runner-up is nearly as small, the answer is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.samples import hashed_sample

UNDETERMINED = "und"
OTHERS = re.compile(r"[\W\d_]+")
#: Texts are encoded in parts of this size, each with the dictionary afresh, so
#: that a long text's later parts count as much as its first.
PART_BYTES = 1 << 12


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       texts: int = 300, text_bytes: int = 400) -> dict[str, bytes]:
    """A dictionary for each language from up to ``texts`` of its texts, ``text_bytes`` characters of each.

    They come from a place in the text that its hash chooses, as many texts open with
    the same lines, and count once where texts are copies. Only rows with a language
    and a text with a letter are used. The driver receives ``texts * text_bytes``
    characters per language at most. Languages come in the order of their frequency,
    commonest first.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(key).alias("key"),
        F.substr(F.col(text), F.pmod(F.xxhash64(text), F.greatest(F.length(text) - text_bytes + 1, F.lit(1))).cast("int") + 1, F.lit(text_bytes)).alias("part"))
    found: dict[str, list[str]] = {}
    for row in labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().orderBy(F.desc("count"), "lang").collect():
        found[row["lang"]] = []
    for row in hashed_sample(usable, "key", texts, "lang").orderBy("lang", "key", "part").collect():
        found[row["lang"]].append(row["part"])
    return {name: letters(" ".join(dict.fromkeys(parts))).encode() for name, parts in found.items() if parts}


def letters(text: str) -> str:
    """The text's words in lower case, with single spaces for all else."""
    return OTHERS.sub(" ", text.lower())


class Classifier:
    """Chooses among languages by the size of a text's encoding with each dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        # Short matches matter: many texts have a few words only.
        how = zstandard.ZstdCompressionParameters.from_level(5, min_match=4, write_content_size=False)
        self.coders = [(name, zstandard.ZstdCompressor(compression_params=how, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))) for name, content in dictionaries.items()]

    def sizes(self, data: bytes) -> list[tuple[int, int, str]]:
        """(encoded bytes, place in the order of languages, language), smallest first."""
        parts = [data[i:i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
        return sorted((sum(len(c.compress(p)) for p in parts), i, name) for i, (name, c) in enumerate(self.coders))

    def classify(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        """(language, score, rejected) of one text."""
        text = text or ""
        # Numbers such as ½ and Ⅷ are left in words, but don't make one.
        if not self.coders or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        words = letters(text).strip()
        (best, _, name), *others = self.sizes(words.encode("utf-8", "replace"))
        if not others:
            return name, 1.0, False
        lead = 1 - best / others[0][0]
        return name, min(1.0, 0.5 + lead), lead < margin


def identify(text: Column, dictionaries: dict[str, bytes], margin: float = 0.01) -> Column:
    """Column of (lang, score, rejected).

    ``lang`` is the likeliest language even where the narrow margin to the next
    one rejects it; it is ``und`` for null texts and those without a letter. The
    score is 0.5 without any lead and nears 1 as the lead grows.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(t, margin) for t in texts], columns=["lang", "score", "rejected"])
    return classify(text)
