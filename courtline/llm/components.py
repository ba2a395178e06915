"""Connected components of a link table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import materialize


def _towards_minimum(pairs: DataFrame) -> DataFrame:
    """For rows (node, other): each node, its others and the smallest of all of them."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.select(F.col("node").alias("centre"), F.least("node", "least").alias("least")),
                      F.col("node") == F.col("centre")).drop("centre")


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of ``links`` (long columns node, other).

    The component is its smallest node. Links are turned towards the smallest
    neighbour, first those to larger nodes, then those to smaller ones, until
    each component is a star around its smallest node; this takes a number of
    rounds that grows with the logarithm of the longest path. Every round is
    written to the checkpoint folder, so a lost executor repeats one round at
    most. A node without any link to another node has no row.
    """
    links = materialize(_links(links), "links")
    before = None
    while True:
        both = links.select("node", "other").union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_towards_minimum(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")))
        # A star's centre keeps its leaves; every leaf then looks at its smaller neighbours.
        turned = larger.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        smaller = _towards_minimum(_links(turned))
        links = materialize(_links(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(smaller.select("node", F.col("least").alias("other")))), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("other").alias("component"))
        before = now
