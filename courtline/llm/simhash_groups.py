"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

A fingerprint has one bit per position that is set in over half of the hashes
of a text's word shingles. Texts are linked when their fingerprints differ in
at most ``distance`` bits, and groups are the connected components of the links.

All links are found without comparing everything with everything:

1. Fingerprints are cut into ``distance + 2`` segments. Two linked ones agree on
   two segments at least, so each fingerprint is compared within the groups that
   share a pair of its segments.
2. Where fingerprints crowd together, a vantage-point tree divides the groups
   into shards: at each node, those within a cut of the vantage point go one
   way and the others the other way. By the triangle bound, a fingerprint whose
   distance from the vantage point is less than ``distance`` above the cut may
   have links on the other side, or the other way round, so one side also
   takes this boundary and no link is lost. A cut is made only where the sample
   shows that it saves comparisons: fingerprints spread evenly over all bits
   lie about equally far from any vantage point, and no cut would prune there.
3. A shard returns each linked fingerprint once, with a representative of its
   group in the shard; pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.session import materialize

BITS = 64
#: Shingles hashed before their bits are added up.
BLOCK = 1 << 15
#: A group up to this size is compared directly.
DIRECT = 1024
#: Groups up to this size are looked through for links together.
SMALL = 32


def fingerprint(text: str | None, words: int = 4) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A-Z are lower-cased; words are separated by ASCII white space. A text with
    fewer words than a shingle has one shingle; without a word it has the
    fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = memoryview(b" ".join(parts))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    first, last = starts[:n].tolist(), ends[min(words, len(parts)) - 1:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(first[at:at + BLOCK], last[at:at + BLOCK])],
                          dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprint_column(text: Column, words: int = 4) -> Column:
    """Column of the texts' fingerprints."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return of(text)


@dataclass
class Node:
    """A vantage point with its cut, or a leaf (no vantage point)."""

    leaf: int = 0
    vantage: int | None = None
    cut: int = 0
    near: Node | None = None
    far: Node | None = None


def build_tree(sample: np.ndarray, distance: int, leaf_size: int = 64, saving: float = 0.8, tries: int = 8) -> Node:
    """A vantage-point tree over unsigned fingerprints.

    A node is cut where the squares of both sides, boundary included, come to
    at most ``saving`` of the whole's; else it stays a leaf.
    """
    leaves = iter(range(1 << 62))

    def grow(points: np.ndarray) -> Node:
        best = (saving * len(points) ** 2, None, 0)
        if len(points) > leaf_size:
            for vantage in points[:: max(1, len(points) // tries)]:
                within = np.bincount(np.bitwise_count(points ^ vantage), minlength=BITS + 1).cumsum()
                beyond = len(points) - np.concatenate((np.zeros(distance, np.int64), within[:-distance or None]))
                cost = within.astype(float) ** 2 + beyond.astype(float) ** 2
                cut = int(cost[:-1].argmin())
                best = min(best, (cost[cut], vantage, cut), key=lambda x: x[0])
        if best[1] is None:
            return Node(leaf=next(leaves))
        away = np.bitwise_count(points ^ best[1]).astype(int)
        return Node(vantage=best[1], cut=best[2], near=grow(points[away <= best[2]]), far=grow(points[away > best[2] - distance]))

    return grow(sample)


def route(tree: Node, points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions of the points in it); points on a boundary are in several leaves.

    Any two points within ``distance`` of each other share a leaf.
    """
    waiting = [(tree, np.arange(len(points)))]
    while waiting:
        node, at = waiting.pop()
        if node.vantage is None:
            yield node.leaf, at
        elif len(at):
            away = np.bitwise_count(points[at] ^ node.vantage).astype(int)
            waiting += [(node.near, at[away <= node.cut]), (node.far, at[away > node.cut - distance])]


def _grouped(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked points and, for each, that of its group's first point."""
    linked = np.zeros(len(points), bool)
    for at in range(0, len(points), 256):
        near = np.bitwise_count(points[at:at + 256, None] ^ points[None, :]) <= distance
        linked[at:at + 256] = near.sum(axis=1) > 1
    rest, members, firsts = np.flatnonzero(linked), [], []
    while len(rest):
        first, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached):
            members.append(reached[:256])
            firsts.append(np.full(len(members[-1]), first))
            hit = (np.bitwise_count(points[members[-1], None] ^ points[None, rest]) <= distance).any(axis=0)
            reached, rest = np.concatenate((reached[256:], rest[hit])), rest[~hit]
    return (np.concatenate(members), np.concatenate(firsts)) if members else (rest, rest)


def _links_in(points: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (point, representative) that connect what is connected in one shard."""
    points = np.unique(points)
    leaves = [(0, np.arange(len(points)))]
    if len(points) > DIRECT:
        leaves = route(build_tree(points[:: len(points) // DIRECT], distance), points, distance)
    for _, at in leaves:
        members, firsts = _grouped(points[at], distance)
        yield points[at][members], points[at][firsts]


def _may_link(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, distance: int) -> np.ndarray:
    """Which groups of points hold a link; true for all large groups."""
    found = ends - starts > SMALL
    group = np.repeat(np.arange(len(starts)), ends - starts)
    at = np.flatnonzero(~found[group])
    for step in range(1, SMALL):
        at = at[at + step < ends[group[at]]]
        if not len(at):
            break
        found[group[at[np.bitwise_count(points[at] ^ points[at + step]) <= distance]]] = True
    return found


def near_links(prints: DataFrame, distance: int = 4, sample_rows: int = 4096, seed: int = 42) -> DataFrame:
    """Links (node, other) that connect all fingerprints within ``distance`` bits.

    ``prints`` has a long column ``print`` of distinct fingerprints. The shared
    tree is built from ``sample_rows`` of them at most; all are routed through it.
    """
    sampled = prints.orderBy(F.xxhash64("print", F.lit(seed))).limit(sample_rows).toPandas()["print"]
    tree = build_tree(sampled.to_numpy("int64").view(np.uint64), distance, leaf_size=sample_rows // 16)
    edges = np.linspace(0, BITS, distance + 3).astype(int)
    segments = [np.uint64(((1 << int(b - a)) - 1) << int(a)) for a, b in zip(edges[:-1], edges[1:])]

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["print"].to_numpy("int64").view(np.uint64)
            for leaf, at in route(tree, points, distance):
                for k, (a, b) in enumerate(combinations(segments, 2)):
                    yield pd.DataFrame({"leaf": (leaf << 16) + k, "part": (points[at] & (a | b)).view(np.int64),
                                        "print": points[at].view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            keys = rows[["leaf", "part"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            points = rows["print"].to_numpy("int64").view(np.uint64)
            ends = np.r_[starts[1:], len(points)]
            for at in np.flatnonzero(_may_link(points, starts, ends, distance)):
                for a, b in _links_in(points[starts[at]:ends[at]], distance):
                    yield pd.DataFrame({"node": a.view(np.int64), "other": b.view(np.int64)})

        held: list[pd.DataFrame] = []  # the rows of a group that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            last = (batch["leaf"] == batch["leaf"].iat[-1]) & (batch["part"] == batch["part"].iat[-1])
            if last.all() and held and tuple(held[0].iloc[0, :2]) == tuple(batch.iloc[0, :2]):
                held.append(batch)
                continue
            yield from _joined(links(pd.concat([*held, batch[~last]])))
            held = [batch[last]]
        if held:
            yield from _joined(links(pd.concat(held)))

    return (prints.select("print").mapInPandas(shards, "leaf long, part long, print long")
            .repartition("leaf", "part").sortWithinPartitions("leaf", "part")
            .mapInPandas(compare, "node long, other long").where("node != other"))


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = [f for f in frames if len(f)]
    if found:
        yield pd.concat(found)


def group_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 4,
                          distance: int = 4, carry: list[str] | None = None) -> DataFrame:
    """Each document with its fingerprint and group.

    Returns ``document`` (a struct of the columns in ``carry``, all by default),
    ``print`` (the fingerprint as a signed number), component_id (the smallest
    doc_id of the group) and ``first`` (true for one document of each group, one
    with that id). Empty and null texts have the fingerprint 0 and are linked
    like any others. A document without an id is grouped, but is the first only
    in a group without ids, whose component_id is null.
    """
    rows = materialize(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("document"), F.col(doc_id).alias("id"),
        F.monotonically_increasing_id().alias("row"), fingerprint_column(F.col(text), words).alias("print")), "fingerprints")
    # Structs compare by their fields in turn: rows with an id come first.
    firsts = materialize(rows.groupBy("print").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("best")),
                         "distinct-fingerprints")
    groups = connected_components(near_links(firsts, distance))
    # Only groups of several fingerprints have rows in ``groups``.
    named = firsts.join(groups, F.col("print") == F.col("node"), "left").withColumn("group", F.coalesce("component", "print"))
    best = named.groupBy("group").agg(F.min("best").alias("best"))
    named = named.select(F.col("print").alias("known"), "group").join(best, "group").select("known", "best")
    return (rows.join(named, F.col("print") == F.col("known"))
            .select("document", "print", F.col("best.id").alias("component_id"), (F.col("row") == F.col("best.row")).alias("first")))
