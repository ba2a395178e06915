"""What each filter of a chain removes, in every order the chain could have.

Filters overlap: what one removes, another would have removed too. Which filter is
to blame depends on their order, so all orders are looked at. A state is the set of
filters already applied; they form the lattice of subsets, and each step of an order
is an edge from one state to the next. For each edge, counting paths gives the
number of orders that reach its start and the number that go on from its end. Their
product is the number of orders that take this edge. So each edge's removals are
summed once, from counts of documents by the set of filters they fail, and serve all
orders: weighted by the paths they give a filter's Shapley value, and read along an
order they give its steps.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import permutations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import materialize

WORD_BREAKS = r"[\x20\x09-\x0D]+"


class Edge(NamedTuple):
    """The step from the state ``before`` (a bit per filter) by one more filter, and the orders that take it."""

    before: int
    filter: int
    orders: int


def lattice(filters: int) -> list[Edge]:
    """All steps between sets of filters."""
    bits, full = range(filters), (1 << filters) - 1

    @cache
    def reaching(state: int) -> int:
        return sum(reaching(state & ~(1 << b)) for b in bits if state >> b & 1) if state else 1

    @cache
    def leaving(state: int) -> int:
        return sum(leaving(state | 1 << b) for b in bits if not state >> b & 1) if state != full else 1

    return [Edge(s, b, reaching(s) * leaving(s | 1 << b)) for s in range(full + 1) for b in bits if not s >> b & 1]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text; a null text counts as empty.

    short: under 100 words; repetitive: under 80 % of the words are different ones;
    shouting: over 10 % of the characters are capitals A-Z; symbols: any of #$%&*|.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {"short": F.size(words) < 100, "repetitive": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "shouting": 100 * capitals > 10 * F.length(text), "symbols": text.rlike(r"[#$%&*|]")}


def measure(docs: DataFrame, filters: dict[str, Column], part: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document without its text: (key, part, own, digest), ``own`` with a bit for each filter it fails."""
    bits = (F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values()))
    return docs.select(F.col(key).alias("key"), part.alias("part"), reduce(add, bits).alias("own"),
                       F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))


def failures(measured: DataFrame, copies: int, marks: list[str]) -> DataFrame:
    """Documents counted by part and by the filters they fail: (part, failed, n, a count for each mark).

    ``measured`` comes from :func:`measure`, with a boolean column for each mark.
    ``copies`` is the bit of a last filter: texts identical to that of a smaller key.
    Whatever else a text fails, its copies fail too. So all documents are counted as
    copies at first, and then the first one of each text is moved over. No document
    meets its copies for that, however many there are.
    """
    measured = materialize(measured, "measured-documents")
    counted = [F.count_if(m).alias(m) for m in marks]
    firsts = measured.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "part", "own", *marks)).alias("first"))
    everyone = measured.groupBy("part", "own").agg(F.count("*").alias("n"), *counted).withColumn("failed", F.col("own") + copies)
    first = firsts.select("first.*").groupBy("part", "own").agg(F.count("*").alias("n"), *counted)
    moved = [first.withColumn("failed", F.col("own")),
             first.select("part", "own", *(F.negate(c).alias(c) for c in ("n", *marks)), (F.col("own") + copies).alias("failed"))]
    return reduce(DataFrame.unionByName, moved, everyone).groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", *marks)))


def walk(counts: DataFrame, filters: int, marks: list[str]) -> DataFrame:
    """Every step of every order, for each part.

    Returns part, order (the filters' numbers), step (from 1), kept (documents left
    after it), removed, redundant (those it would have removed, but an earlier filter
    did), unique_fails (those that fail this filter only), <mark>_lost for each mark,
    and shapley: what the filter removes, summed over all orders. There are as many
    orders as the factorial of ``filters``, so that number must stay small.
    """
    edges = F.explode(F.array(*(F.struct(F.lit(e.before).alias("before"), F.lit(e.filter).alias("filter"), F.lit(1 << e.filter).alias("bit"),
                                         F.lit(e.orders).cast("long").alias("orders")) for e in lattice(filters)))).alias("edge")
    failed, total = F.col("failed"), lambda c, where: F.sum(F.when(where, F.col(c)).otherwise(0))
    taken = counts.select("*", edges).select("*", "edge.*").withColumns({
        "fails": failed.bitwiseAND(F.col("bit")) != 0, "open": failed.bitwiseAND(F.col("before")) == 0, "only": failed == F.col("bit")}).groupBy(
        "part", "before", "filter", "orders").agg(
        total("n", ~F.col("fails") & F.col("open")).alias("kept"), total("n", F.col("fails") & F.col("open")).alias("removed"),
        total("n", F.col("fails") & ~F.col("open")).alias("redundant"), total("n", F.col("only")).alias("unique_fails"),
        *(total(m, F.col("fails") & F.col("open")).alias(f"{m}_lost") for m in marks))
    shares = taken.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "filter")))
    steps = [(list(order), i + 1, sum(1 << b for b in order[:i]), order[i]) for order in permutations(range(filters)) for i in range(filters)]
    table = counts.sparkSession.createDataFrame(steps, "order array<int>, step int, before int, filter int")
    return shares.join(F.broadcast(table), ["before", "filter"]).select(
        "part", "order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in marks), "shapley")


def audit(docs: DataFrame, filters: dict[str, Column], labels: DataFrame, part: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """:func:`walk` over the documents, for ``filters`` and a last one that removes copies.

    ``labels`` has the key and boolean columns to count losses by; documents it lacks
    count as false, and keys it repeats as true if any of their rows are. A null text
    is an empty one, and empty texts are copies of each other. Of rows that share text
    and key one counts as the first, and a row without a key comes after all others.
    An empty table gives an empty result.
    """
    marks = [c for c in labels.columns if c != key]
    known = labels.groupBy(F.col(key).alias("labelled")).agg(*(F.coalesce(F.bool_or(m), F.lit(False)).alias(m) for m in marks))
    measured = measure(docs, filters, part, text, key).join(known, F.col("key") == F.col("labelled"), "left").drop("labelled").fillna(False, marks)
    return walk(failures(measured, 1 << len(filters), marks), len(filters) + 1, marks)
