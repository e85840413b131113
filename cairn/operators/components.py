"""Groups of a graph whose links may form chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources.stored import settled


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of each node of ``links`` (columns ``a`` and ``b``): ``node`` and ``group``, its smallest node.

    Each round ties every node to the smallest one that it knows of, then every
    tie to where its end was tied itself, which doubles the distance covered. Links
    whose ends have met go. Links to themselves only name their node. Rounds are
    stored, so that a lost executor costs one round at most.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    ties = settled(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("group")), "groups")
    open_ = both.where("a < b")
    while True:
        # Shorten: follow each tie to its end's own tie, until all ends are tied to themselves.
        while True:
            ends = ties.select(F.col("node").alias("_end"), F.col("group").alias("_next"))
            longer = ties.join(ends, F.col("group") == F.col("_end")).where("_next != group")
            if longer.isEmpty():
                break
            ties = settled(
                ties.join(ends, F.col("group") == F.col("_end")).select("node", F.col("_next").alias("group")), "groups"
            )
        tied = lambda end: ties.select(F.col("node").alias(end), F.col("group").alias(f"_{end}"))
        met = open_.join(tied("a"), "a").join(tied("b"), "b").where("_a != _b")
        open_ = settled(met.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
        if open_.isEmpty():
            return ties
        # Between groups, the larger is tied to the smallest that it has a link with.
        lower = open_.groupBy(F.col("b").alias("_b")).agg(F.min("a").alias("_a"))
        ties = settled(
            ties.join(lower, F.col("group") == F.col("_b"), "left").select("node", F.coalesce("_a", "group").alias("group")), "groups"
        )
