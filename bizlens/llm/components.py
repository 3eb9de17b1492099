"""Connected components of a large graph by alternating stars.

Every round hangs the larger neighbours of a node, then its smaller ones, on
the smallest of them.  The number of rounds grows with the logarithm of the
longest path.  Each round is written out, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.tables import save


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """links: a > b.  Hang the neighbours of each node on the smallest of them and itself."""
    both = links.select("a", "b")
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("top"))
    moved = both.join(least, "a")
    hung = moved.where("b > a" if larger else "b != top").select(F.col("b").alias("a"), F.col("top").alias("b"))
    if not larger:
        hung = hung.unionByName(least.select("a", F.col("top").alias("b")))
    return hung.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) of integer nodes: node, component (its smallest node).

    Nodes without links do not appear; links from a node to itself are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = save(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = save(_star(save(_star(links, True), "stars"), False), "links")
    tops = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
