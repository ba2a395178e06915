"""Benchmark decontamination: find test items inside documents, allowing edits.

An item may occur with up to ``error_rate`` of its length in edits (inserted,
dropped or changed characters). Cut into one piece more than that budget, at
least one piece of every occurrence is unedited, so all exact piece hits are
found in one pass over the text and the place around each hit is verified with
Myers' bit-parallel edit distance. Case and white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def distance_within(item: str, text: str) -> tuple[int, int]:
    """Edit distance of ``item`` to the part of ``text`` most like it, and that part's end."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score, best = full, 0, len(item), (len(item), 0)
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = (((same & plus) + plus) ^ plus) | same
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(same | minus | up)), up & (same | minus)
        if score < best[0]:
            best = (score, at)
    return best


#: Checked places of a text that are kept in mind at once.
KNOWN_PLACES = 100_000


def _pieces(start: int, end: int, budget: int, above: tuple = ()) -> Iterator[tuple[int, int, tuple]]:
    """Pieces (start, end, enclosing parts) of an item that allows ``budget`` edits.

    The item is halved along with its budget until no edit is left, which takes
    one piece more than the budget. If the item occurs within its budget, then
    for one piece at least each enclosing part occurs within its own, so a
    chance hit is usually refuted by a short part.
    """
    if not budget:
        yield start, end, above
        return
    left, right = budget // 2, budget - budget // 2 - 1
    middle = start + (end - start) * (left + 1) // (budget + 1)
    above = ((start, end, budget), *above)
    yield from _pieces(start, middle, left, above)
    yield from _pieces(middle, end, right, above)


class Items:
    """Test items with an automaton over their pieces."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        self.items = [(key, text) for key, text in items if text]
        pieces: dict[str, list[tuple[int, int, tuple]]] = {}
        parts: dict[tuple[str, int], int] = {}  # the same part has the same number in all items
        for n, (_, text) in enumerate(self.items):
            for a, b, above in _pieces(0, len(text), int(error_rate * len(text))):
                numbered = tuple((*part, parts.setdefault((text[part[0]:part[1]], part[2]), len(parts))) for part in above)
                pieces.setdefault(text[a:b], []).append((n, a, numbered))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[object, int]]:
        """(item, edit distance) of each item found in a normalised text, at its first verified place."""
        found: dict[int, int] = {}
        known: dict[tuple[int, int], int] = {}  # edit distance by part and place
        for end, (length, uses) in self.automaton.iter(text) if len(self.automaton) else ():
            for n, offset, above in uses:
                if n in found:
                    continue
                item, zero, away = self.items[n][1], end + 1 - length - offset, 0
                if zero < 0 or not text.startswith(item, zero):
                    for a, b, budget, part in above:
                        away = known.get((part, zero + a))
                        if away is None:
                            if len(known) >= KNOWN_PLACES:
                                known.clear()
                            away = distance_within(item[a:b], text[max(0, zero + a - budget): max(0, zero + b + budget)])[0]
                            known[part, zero + a] = away
                        if away > budget:
                            break
                    else:
                        if above:
                            found[n] = away
                    continue
                found[n] = 0
        return [(self.items[n][0], away) for n, away in sorted(found.items())]


def _searching(items, schema: T.ArrayType, error_rate: float):
    @F.pandas_udf(schema)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Items(items.value, error_rate)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in index.find(normalise(t))] for t in texts], dtype=object)
    return search


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_id: str = "item_id",
               error_rate: float = 0.08, block_chars: int = 4_000_000, carry: list[str] | None = None) -> DataFrame:
    """Documents with the test items found in them.

    Returns ``document`` (a struct of the columns in ``carry``, all by default)
    and ``found``, an array of (item_id, distance) that is empty for clean
    documents. Items without text are never found. Items are handed to the tasks
    in blocks of about ``block_chars`` characters, so their table may have any size.
    """
    size = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + size // block_chars
    kind = items.schema[item_id].dataType
    schema = T.ArrayType(T.StructType([T.StructField("item_id", kind), T.StructField("distance", T.IntegerType())]))
    out = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("document"),
                      F.col(text).alias("text"), F.array().cast(schema).alias("found"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block).select(item_id, item_text)
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], normalise(r[1])) for r in part.collect()])
        out = out.withColumn("found", F.concat("found", _searching(shared, schema, error_rate)("text")))
    return out.drop("text")
