"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of the links ``a``, ``b``.

    Nodes are pointed at ever smaller neighbours in turns: first every node's larger
    neighbours, then its smaller ones, are tied to the smallest it knows.  This keeps the number
    of links within its first size and ends when nothing moves; each turn is stored under the session's
    checkpoint folder.  Links from a node to itself add a component of their own.
    """
    pairs = _pairs(links.select("a", "b")).checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")) \
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _pairs(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        pairs = _pairs(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(least.select("a", F.col("m").alias("b")))).checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    ends = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    return nodes.join(ends, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def _pairs(links: DataFrame) -> DataFrame:
    """Distinct links, the larger node first, without links from a node to itself."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a <> b").distinct()
