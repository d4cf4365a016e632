"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of all nodes in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones, which turns
    each component into a star around its smallest node in a few rounds even
    if it is a long chain.  Minima are combined before the shuffle, and the
    links are written to the shared checkpoint folder after each round.
    Null ends and links of a node to itself say nothing and are ignored.
    """
    down = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # To the larger neighbours: each gets the smallest neighbour of the node between.
        down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # To the smaller neighbours and the node itself.
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        near = down.join(least, "a")
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", "least"))
        down = saved(near.where("a <> b").distinct())
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct()
            )
        before = now
