"""How closely the nodes of a graph are knit: core numbers and shared neighbours.

Both take ``links``, distinct rows of ``a`` and ``b`` in which each link between two
different nodes stands in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.sources.stored import settled


def core_numbers(links: DataFrame) -> DataFrame:
    """For each ``node`` the largest k, its ``core``, such that it is in a set whose members each have k neighbours in it.

    Each node starts from its number of neighbours. Then it takes, round by round, the largest k
    for which k neighbours have at least k, until nothing changes. Neighbours are counted by their value
    first, so that no task holds all neighbours of a popular node. Rounds are stored, which
    lets a lost executor cost one round at most. A long chain that hangs on the graph takes a round per link.
    """
    cores = settled(links.groupBy(F.col("a").alias("node")).agg(F.count("*").cast("int").alias("core")), "cores")
    down = Window.partitionBy("node").orderBy(F.desc("value"))
    while True:
        own, other = cores.select(F.col("node").alias("a"), "core"), cores.select(F.col("node").alias("b"), F.col("core").alias("near"))
        # More than its own value can't matter to a node, which keeps the distinct values few.
        known = links.join(other, "b").join(own, "a").select(F.col("a").alias("node"), "core", F.least("near", "core").alias("value"))
        counted = known.groupBy("node", "core", "value").agg(F.count("*").alias("n")).withColumn("reached", F.sum("n").over(down))
        lower = counted.groupBy("node", "core").agg(F.max(F.least("value", "reached")).cast("int").alias("next"))
        after = settled(lower, "cores")
        cores = after.select("node", F.col("next").alias("core"))
        if after.where("next < core").isEmpty():
            return cores


def shared_neighbours(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """For distinct ``pairs`` of different nodes ``a`` and ``b``: how many nodes are linked with both, as ``shared``; none give no row.

    Only the neighbours of the node that has fewer are looked up among the other's, so a
    popular node costs no more than its partners.
    """
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("degree"))
    of = lambda end: degrees.select(F.col("node").alias(end), F.col("degree").alias(f"_{end}"))
    fewer = F.col("_a") <= F.col("_b")
    sized = pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").select(
        "a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("small"),
        F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("large"),
    )
    near = sized.join(links.select(F.col("a").alias("small"), F.col("b").alias("middle")), "small")
    both = near.join(links.select(F.col("a").alias("large"), F.col("b").alias("middle")), ["large", "middle"])
    return both.groupBy("a", "b").agg(F.count("*").alias("shared"))
