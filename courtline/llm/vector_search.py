"""Nearest vectors by cosine, with an adaptive scan of the dimensions.

Vectors are turned by one random rotation and dealt out to lists around
centroids. A query looks into the lists nearest to it. There, distances are added
up over blocks of columns: after a random rotation the share of a squared
distance that lies in the first columns follows a beta distribution, so a
candidate whose partial distance is too large for it to be among the nearest is
given up early. What is left is measured exactly, on the original vectors.

How many lists a query must look into depends on the vectors. It is measured: a
sample of the queries is first compared with every vector, and the number of lists
is chosen that holds nearly all of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.sampling import hashed_share
from courtline.session import materialize, scratch_path

#: Queries that a task compares with a list at a time.
TOGETHER = 4096


def beta_limit(seen: int, dims: int, risk: float) -> float:
    """The share of a squared length that ``seen`` of ``dims`` randomly rotated dimensions exceed with probability ``risk``."""
    if seen >= dims:
        return 1.0
    x = np.linspace(0, 1, 20_001)[1:-1]
    density = (seen / 2 - 1) * np.log(x) + ((dims - seen) / 2 - 1) * np.log1p(-x)
    chance = np.exp(density - density.max()).cumsum()
    return float(x[min(np.searchsorted(chance, (1 - risk) * chance[-1]), len(x) - 1)])


def rotation(dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def scaled(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows, multiplied by powers of two so that squares neither overflow nor vanish."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def centroids_of(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 42) -> np.ndarray:
    """Spherical k-means: unit vectors in whose direction the sample crowds."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        near = np.concatenate([(sample[i:i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(sample), 4096)])
        order = np.argsort(near, kind="stable")
        used, starts = np.unique(near[order], return_index=True)
        sums = np.add.reduceat(sample[order], starts, axis=0)
        length = np.sqrt((sums * sums).sum(axis=1))
        centres = centres.copy()
        centres[used[length > 0]] = (sums[length > 0] / length[length > 0, None]).astype(centres.dtype)
    return centres


@dataclass
class Index:
    """Stored vectors (list, id, vector) and what is needed to search them."""

    rows: DataFrame
    centroids: np.ndarray
    turn: np.ndarray


def usable(vectors: DataFrame, vector: str, key: str) -> DataFrame:
    """(id, vector) of the vectors that have an id and a direction."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), v.alias("vector"))


def build_index(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", sample_rows: int = 20_000,
                most_lists: int = 1024, seed: int = 42) -> Index | None:
    """Deals all vectors out to lists; there is none if no vector has a direction.

    Centroids are fitted on at most about ``sample_rows`` vectors, which the driver
    receives. Where lengths differ, the vectors of the commonest length are kept.
    Rows are stored in ranges of (list, id), so that a crowded list is spread over
    several tasks.
    """
    rows = usable(vectors, vector, key)
    common = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return None
    dims, count = common["dims"], common["count"]
    rows = rows.where(F.size("vector") == dims)
    turn = rotation(dims, seed)
    sample = unit(scaled(hashed_share(rows, "id", sample_rows, count).toPandas().sort_values("id")["vector"])).astype(np.float32) @ turn
    centres = centroids_of(sample, min(most_lists, max(1, round(count ** 0.5))), seed=seed)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                turned = unit(scaled(batch["vector"])).astype(np.float32) @ turn
                yield batch.assign(list=(turned @ centres.T).argmax(axis=1))[["list", "id", "vector"]]

    dealt = rows.mapInPandas(deal, f"list long, id long, vector {rows.schema['vector'].dataType.simpleString()}")
    return Index(materialize(dealt.repartitionByRange("list", "id").sortWithinPartitions("list", "id"), "vectors"), centres, turn)


class Scan:
    """The nearest vectors to each query among those that one task has seen."""

    def __init__(self, index: tuple[np.ndarray, np.ndarray], ids: np.ndarray, rows: np.ndarray, nearest: int, lists: int, risk: float):
        self.centres, self.turn = index
        self.ids, self.rows, self.lengths = ids, rows, np.sqrt((rows * rows).sum(axis=1))
        self.turned = unit(rows).astype(np.float32) @ self.turn
        dims = len(self.turn)
        edges = np.unique(np.linspace(0, dims, 5).astype(int))
        self.blocks = [(a, b, beta_limit(b, dims, risk)) for a, b in zip(edges[:-1], edges[1:])]
        # A query looks into a list if the list's centroid is among its ``lists`` nearest.
        self.cut = np.full(len(ids), -np.inf, np.float32)
        if lists < len(self.centres):
            for i in range(0, len(ids), TOGETHER):
                near = self.turned[i:i + TOGETHER] @ self.centres.T
                self.cut[i:i + TOGETHER] = np.partition(near, -lists, axis=1)[:, -lists] - 1e-6
        self.score = np.full((len(ids), nearest), -np.inf)
        self.found = np.full((len(ids), nearest), np.iinfo(np.int64).max)

    def add(self, lists: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Takes in candidates, sorted by their list."""
        lengths = np.sqrt((rows * rows).sum(axis=1))
        turned = unit(rows).astype(np.float32) @ self.turn
        for own in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(lists)) + 1):
            asking = np.flatnonzero(self.turned @ self.centres[lists[own[0]]] >= self.cut)
            for i in range(0, len(asking), TOGETHER):
                some = asking[i:i + TOGETHER]
                q, c = self._left(some, turned[own])
                q, c = some[q], own[c]
                other = self.ids[q] != ids[c]
                q, c = q[other], c[other]
                if len(q):
                    score = (self.rows[q] * rows[c]).sum(axis=1) / (self.lengths[q] * lengths[c])
                    self._keep(q, ids[c], score)

    def _left(self, asking: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in asking, in turned) that no block of columns rules out."""
        queries = self.turned[asking]
        limit = (2 - 2 * self.score[:, -1][asking]).astype(np.float32) + np.float32(1e-5)
        (a, b, share), *rest = self.blocks
        first, own = queries[:, a:b], turned[:, a:b]
        so_far = (first * first).sum(axis=1)[:, None] + (own * own).sum(axis=1) - 2 * first @ own.T
        q, c = np.nonzero(so_far <= (limit * share)[:, None])
        so_far = so_far[q, c]
        for a, b, share in rest:
            apart = queries[q, a:b] - turned[c, a:b]
            so_far = so_far + (apart * apart).sum(axis=1)
            stays = so_far <= limit[q] * share
            q, c, so_far = q[stays], c[stays], so_far[stays]
        return q, c

    def _keep(self, q: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Merges new pairs into the best of their queries; of equal scores the smaller id counts."""
        touched = np.unique(q)
        k = self.score.shape[1]
        q = np.concatenate((np.repeat(touched, k), q))
        ids = np.concatenate((self.found[touched].ravel(), ids))
        score = np.concatenate((self.score[touched].ravel(), score))
        order = np.lexsort((ids, -score, q))
        q, ids, score = q[order], ids[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = place < k
        self.score[q[best], place[best]], self.found[q[best], place[best]] = score[best], ids[best]

    def result(self) -> pd.DataFrame:
        q, place = np.nonzero(self.score > -np.inf)
        return pd.DataFrame({"query": self.ids[q], "found": self.found[q, place], "score": self.score[q, place]})


def scan(index: Index, queries: pd.DataFrame, nearest: int, lists: int, risk: float) -> DataFrame:
    """The nearest vectors (query, found, score) that each task has, to queries that are sent to every task."""
    spark = index.rows.sparkSession
    sent = spark.sparkContext.broadcast((index.centroids, index.turn, queries["id"].to_numpy("int64"), scaled(queries["vector"])))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, turn, ids, rows = sent.value
        found = None
        for batch in batches:
            if len(batch):
                found = found or Scan((centres, turn), ids, rows, nearest, lists, risk)
                found.add(batch["list"].to_numpy(), batch["id"].to_numpy(), scaled(batch["vector"]))
        if found:
            yield found.result()

    return index.rows.mapInPandas(run, "query long, found long, score double")


def ranked(found: DataFrame, nearest: int) -> DataFrame:
    """The best of all tasks' finds for each query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    return found.groupBy("query", "found").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query", "rank", "found", "score")


def lists_needed(index: Index, queries: pd.DataFrame, nearest: int, recall: float) -> int:
    """How many lists hold a share of ``recall`` of these queries' true neighbours, by comparing them with all vectors."""
    true = ranked(scan(index, queries, nearest, len(index.centroids), 0.0), nearest)
    homes = true.join(index.rows.select(F.col("id").alias("found"), "list").distinct(), "found").select("query", "list").toPandas()
    if not len(homes):
        return len(index.centroids)
    turned = unit(scaled(queries["vector"])).astype(np.float32) @ index.turn
    near = turned @ index.centroids.T
    at = pd.Series(np.arange(len(queries)), index=queries["id"]).groupby(level=0).first()[homes["query"]].to_numpy()
    before = (near[at] > near[at, homes["list"].to_numpy()][:, None]).sum(axis=1)
    return int(np.quantile(before, recall, method="higher")) + 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, vector: str = "embedding", key: str = "vec_id", nearest: int = 5,
                    recall: float = 0.98, risk: float = 0.002, tried: int = 256, block: int = 50_000) -> DataFrame:
    """The ``nearest`` vectors by cosine to each query: (query, rank, found, score).

    ``queries`` has the columns of ``vectors``; a query's own id is no answer to it.
    Equal scores go by ascending id. Vectors that are null, empty, zero or hold null
    or non-finite components take no part, nor do rows without an id; an empty table
    gives an empty result. Rows that share an id are one item with several vectors,
    as near as the nearest of them. Queries are sent to the tasks in blocks of about
    ``block``, and each block's finds are stored.

    ``recall`` is the share of true neighbours in the lists looked into, measured on
    ``tried`` of the queries, and ``risk`` the chance that a test gives up a neighbour.
    """
    spark = vectors.sparkSession
    shape = "query long, rank int, found long, score double"
    index = build_index(vectors, vector, key)
    asked = usable(queries, vector, key).where(F.size("vector") == len(index.turn)) if index else None
    count = asked.count() if index else 0
    if not count:
        return spark.createDataFrame([], shape)
    lists = lists_needed(index, hashed_share(asked, "id", tried, count).toPandas(), nearest, recall)
    path, blocks = scratch_path(spark, "neighbours"), -(-count // block)
    for i in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toPandas()
        if len(part):
            scan(index, part, nearest, lists, risk).write.mode("append").parquet(path)
    return ranked(spark.read.schema("query long, found long, score double").parquet(path), nearest)
