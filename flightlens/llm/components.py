"""Connected components of a table of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on each node's smallest neighbour: the larger ones
    (``large``) or the smaller ones and the node itself."""
    if large:
        near = links.union(links.select("b", "a"))
        lowest = near.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = near.where("b > a")
    else:
        moved = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = moved.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        moved = moved.union(lowest.select("node", F.col("node").alias("b")))
    return (moved.join(lowest, moved.a == lowest.node).where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named
    by its smallest node. Alternates the two star steps until nothing moves;
    each round is cut off from the last by a checkpoint."""
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
