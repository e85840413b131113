"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import settle


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (columns ``a`` and ``b``): ``node`` and ``component``, its smallest node.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours, then its smaller ones, to the smallest. Links stay as many as
    they were at most, and the number of rounds grows with the logarithm of the
    longest path. Each round is checkpointed. Nodes without links aren't returned.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = settle(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_lowest(large), "a")
        tied = small.select("a", F.col("low").alias("b")).union(small.where("b != low").select("b", "low"))
        links = settle(tied.distinct())
