"""Ranked text search with bit-sliced Bloom signatures.

Each document has a Bloom signature of its terms. Documents with signatures of one
width lie side by side in blocks, cut into slices: a bitmap over the block's
documents for each bit of the signature. The intersection of a term's slices names
all documents that hold the term, and a few that don't. A term that occurs twice or
more is entered again at the level of every power of two that its occurrences reach,
so slices also bound how often it occurs.

For a searched item, the sums of its terms' weights over the slices give each
document an upper bound of its score. The documents with the highest bounds are scored
exactly first. Their scores set the floor that a document must reach to be among the
best, and every document whose bound reaches it is scored exactly too. No other can
be among the best, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import materialize, scratch_path

#: ASCII letters in lower case, digits and all bytes of other characters; a space for all else.
FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
#: Signature bits for each entry, at least; and a signature's bits, at most. A text beyond that has looser bounds.
BITS, WIDEST = 10, 1 << 20
#: Bits of a block before they are packed, and characters of text read at a time.
BLOCK_BITS, PORTION = 1 << 24, 1 << 23
#: Up to so many documents, their ids are sent to every task; more are joined by a shuffle.
MOST_SENT = 200_000

INDEX = ("docs long, words long, width long, ids array<long>, sizes array<long>, tops array<long>, slices binary, "
         "terms array<binary>, holders array<long>")


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


class Hashes(dict):
    """Hashes of terms, kept for the terms that come again."""

    def __missing__(self, term: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        found = self[term] = xxhash.xxh64_intdigest(term)
        return found


def places(hashes: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The three bits of each term's entry at one level."""
    mixed = (hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return [(mixed >> np.uint64(shift) & np.uint64(width - 1)).astype(np.int64) for shift in (0, 22, 44)]


def portions(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The batch in parts of some megabytes of text."""
    ends = batch["text"].map(lambda t: len(t or "")).cumsum() // PORTION
    for _, part in batch.groupby(ends.to_numpy()):
        yield part


def signature_blocks(ids: np.ndarray, counts: list[Counter], hashes: Hashes) -> Iterator[dict]:
    """Index rows of some documents, in blocks of equally wide signatures."""
    n = len(ids)
    sizes, tops = np.array([c.total() for c in counts]), np.array([max(c.values(), default=0) for c in counts])
    doc = np.repeat(np.arange(n), [len(c) for c in counts])
    codes = np.fromiter(map(hashes.__getitem__, chain.from_iterable(counts)), np.uint64, len(doc))
    times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, len(doc))
    entries = []
    while len(doc):
        entries.append((doc, codes))
        more = times >> len(entries) > 0
        doc, codes, times = doc[more], codes[more], times[more]
    total = np.maximum(8, sum(np.bincount(d, minlength=n) for d, _ in entries))
    widths = np.minimum(WIDEST, 1 << np.ceil(np.log2(BITS * total)).astype(np.int64))
    for width in np.unique(widths):
        members = np.flatnonzero((widths == width) & (sizes > 0))
        together = max(8, BLOCK_BITS // int(width))
        for own in (members[i:i + together] for i in range(0, len(members), together)):
            column = np.full(n, -1)
            column[own] = np.arange(len(own))
            bits = np.zeros((width, len(own)), np.uint8)
            for level, (d, h) in enumerate(entries):
                at = column[d]
                for place in places(h[at >= 0], level, int(width)):
                    bits[place, at[at >= 0]] = 1
            yield {"width": width, "ids": ids[own], "sizes": sizes[own], "tops": tops[own], "slices": np.packbits(bits, axis=1).tobytes()}


def index_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index rows of one task's documents (id, text): signatures, sums, and how many documents hold each term.

    Documents without an id have no signature, but count.
    """
    hashes, holders = Hashes(), Counter()

    def table(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame({c: [r.get(c, 0 if kind == "long" else None) for r in rows] for c, kind in map(str.split, INDEX.split(", "))})

    def lexicon() -> pd.DataFrame:
        return table([{"terms": list(holders), "holders": list(holders.values())}])

    for batch in batches:
        for part in portions(batch) if len(batch) else ():
            counts = [Counter(terms_of(t)) for t in part["text"]]
            for c in counts:
                holders.update(c.keys())
            named = part["id"].notna().to_numpy()
            rows = [{"docs": sum(map(bool, counts)), "words": sum(c.total() for c in counts)}]
            rows += signature_blocks(part["id"][named].to_numpy("int64"), [c for c, on in zip(counts, named) if on], hashes)
            yield table(rows)
            if len(holders) > 500_000:
                yield lexicon()
                holders.clear()
    yield lexicon()


@dataclass
class Question:
    """Some items to search for, and what the documents' statistics make of them."""

    items: list
    terms: dict[bytes, int]
    weights: np.ndarray
    docs: int
    words: int
    #: The terms of all items one after another, the place where each item starts, and the term's weight times its repeats.
    at: np.ndarray
    starts: np.ndarray
    share: np.ndarray

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """How a document's length counts, in hundredths of the mean's."""
        return 25 + 75 * sizes * self.docs // self.words

    def bounds(self, block, codes: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores (item by document) in one block of the index."""
        n, width = len(block.ids), block.width
        tops, lengths = np.asarray(block.tops, np.int64), self.lengths(np.asarray(block.sizes, np.int64))
        slices = np.frombuffer(block.slices, np.uint8).reshape(width, -1)
        exact = np.float32 if np.add.reduceat(self.share, self.starts).max() < 1 << 24 else np.float64
        share, ends = self.share.astype(exact), [*self.starts[1:], len(self.at)]
        out, below = np.zeros((len(self.items), n), np.int64), 0
        for level in range(int(tops.max()).bit_length()):
            one, two, three = places(codes, level, width)
            held = np.unpackbits(slices[one] & slices[two] & slices[three], axis=1, count=n)
            here = impact(np.minimum(tops, (2 << level) - 1), lengths)
            for i, (a, b) in enumerate(zip(self.starts, ends)):
                out[i] += (share[a:b] @ held[self.at[a:b]].astype(exact)).astype(np.int64) * (here - below)
            below = here
        return out

    def scores(self, text: str | None) -> np.ndarray:
        """The exact scores of one document for all items."""
        words = terms_of(text)
        value = np.zeros(len(self.weights), np.int64)
        known = [(self.terms[t], n) for t, n in Counter(words).items() if t in self.terms]
        if known:
            at, times = np.array(known).T
            value[at] = impact(times, self.lengths(np.array(len(words))))
        return np.add.reduceat(self.share * value[self.at], self.starts)


def impact(times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How much a term's occurrences count: more for more of them, ever less for each."""
    return 1_000_000_000 * times // (1000 * times + 8 * lengths)


def ask(items: pd.DataFrame, index: DataFrame, docs: int, words: int) -> Question | None:
    """Prepares items (item, text), if any document holds any of their terms."""
    spark = index.sparkSession
    counts = [Counter(terms_of(t)) for t in items["text"]]
    asked = spark.createDataFrame([(bytearray(t),) for t in sorted(set().union(*counts))], "term binary")
    found = index.where("terms is not null").select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("holders").alias("n")))).join(
        F.broadcast(asked), "term").groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").collect()
    terms = {bytes(r["term"]): i for i, r in enumerate(found)}
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * r["n"] + 1))) for r in found], np.int64)
    known = [(item, own) for item, c in zip(items["item"], counts) if (own := [(terms[t], n) for t, n in c.items() if t in terms])]
    if not known:
        return None
    at, times = np.array([pair for _, own in known for pair in own]).T
    starts = np.cumsum([0, *(len(own) for _, own in known)])[:-1]
    return Question([item for item, _ in known], terms, weights, docs, words, at, starts, weights[at] * times)


def bounded(index: DataFrame, question: Question, floors: np.ndarray | None = None, best: int = 50) -> DataFrame:
    """Documents worth scoring, by id: those with a bound that reaches an item's floor, or else the ``best`` bounds for each item."""
    sent = index.sparkSession.sparkContext.broadcast(question)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        question = sent.value
        codes = np.array([xxhash.xxh64_intdigest(t) for t in question.terms], np.uint64)
        ids = bounds = None
        for block in chain.from_iterable(b.itertuples() for b in batches):
            found = question.bounds(block, codes)
            if floors is not None:
                yield pd.DataFrame({"number": 0, "id": block.ids[(found >= floors[:, None]).any(axis=0)], "score": 0})
                continue
            own = np.broadcast_to(block.ids, found.shape)
            ids, bounds = (own, found) if ids is None else (np.hstack((ids, own)), np.hstack((bounds, found)))
            if bounds.shape[1] > best:
                top = np.argpartition(-bounds, best, axis=1)[:, :best]
                ids, bounds = np.take_along_axis(ids, top, axis=1), np.take_along_axis(bounds, top, axis=1)
        if ids is not None:
            number, place = np.nonzero(bounds)
            yield pd.DataFrame({"number": number, "id": ids[number, place], "score": bounds[number, place]})

    found = index.where("ids is not null").select("width", "ids", "sizes", "tops", "slices").mapInPandas(run, "number long, id long, score long")
    return (found if floors is not None else highest(found, best, "id")).select(F.col("id").alias("chosen")).distinct()


def scored(docs: DataFrame, chosen: DataFrame, question: Question, floors: np.ndarray) -> DataFrame:
    """Exact scores (number, doc, score) of the chosen documents, where they reach the item's floor."""
    chosen = materialize(chosen, "documents-to-score")
    sent = docs.sparkSession.sparkContext.broadcast((question, floors))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        question, floors = sent.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                scores = question.scores(text)
                rows += [(i, doc, scores[i]) for i in np.flatnonzero(scores >= floors)]
            yield pd.DataFrame(rows, columns=["number", "doc", "score"])

    own = F.broadcast(chosen) if chosen.count() <= MOST_SENT else chosen
    return docs.join(own, F.col("id") == F.col("chosen")).select("id", "text").mapInPandas(run, "number long, doc long, score long")


def highest(scores: DataFrame, best: int, doc: str = "doc") -> DataFrame:
    order = Window.partitionBy("number").orderBy(F.desc("score"), doc)
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id",
           best: int = 10, block_chars: int = 1 << 21) -> DataFrame:
    """The ``best`` documents for each item with a score above 0: (item, rank, doc, score).

    Scores add up, over an item's terms with their repeats, the term's weight times
    its impact in the document; rare terms weigh more, and a term counts less in a
    longer document. Equal scores go by ascending document id.

    Null and empty texts have no terms. Documents without an id count in the
    statistics, but aren't ranked; rows that share an id are ranked each by itself, and
    so are repeated items. Empty tables give an empty result. Items are taken in blocks
    of about ``block_chars`` characters, which the driver and every task receive.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    index = materialize(docs.mapInPandas(index_part, INDEX), "signatures")
    total = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where(F.length("text") > 0)
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    path, kind = scratch_path(spark, "ranked"), items.schema["item"].dataType.simpleString()
    shape = f"item {kind}, rank int, doc long, score long"
    spark.createDataFrame([], shape).write.parquet(path)
    for i in range(blocks if total[0] else 0):
        question = ask(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).toPandas().astype({"item": object}), index, *total)
        if question is None:
            continue
        least = np.ones(len(question.items), np.int64)
        first = highest(scored(docs, bounded(index, question), question, least), best).groupBy("number").agg(
            F.count("*").alias("n"), F.min("score").alias("score"))
        floors = least.copy()
        for r in first.where(F.col("n") == best).collect():
            floors[r["number"]] = r["score"]
        names = spark.createDataFrame([(n, None if pd.isna(item) else item) for n, item in enumerate(question.items)], f"number long, item {kind}")
        highest(scored(docs, bounded(index, question, floors), question, floors), best).join(F.broadcast(names), "number").select(
            "item", "rank", "doc", "score").write.mode("append").parquet(path)
    return spark.read.schema(shape).parquet(path)
