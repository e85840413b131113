"""How the questions of a pair are linked with others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.links import core_numbers, shared_neighbours
from cairn.plans.questions.text import pairs
from cairn.sources.stored import settled


def question_link_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pair, how often its questions are asked, how closely they are knit with others, and how many they share.

    Questions that often stand in pairs with the same others tend to be duplicates. Questions are
    told apart by their exact text; a missing or empty one has no features.
    """
    text = lambda side: F.when(F.col(f"question{side}") != "", F.unhex(F.md5(f"question{side}")))
    ends = settled(pairs(spark, base_dir).select("id", text(1).alias("a"), text(2).alias("b")), "ends")
    asked = ends.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("node")).dropna()
    counts = asked.groupBy("node").agg(F.count("*").alias("pairs"))
    different = ends.where("a != b")
    links = settled(different.select("a", "b").union(different.select("b", "a")).distinct(), "links")
    nodes = settled(counts.join(core_numbers(links), "node", "left").select("node", "pairs", F.coalesce("core", F.lit(0)).alias("core")), "nodes")
    # A question paired with itself shares all of its neighbours.
    itself = links.groupBy("a").agg(F.count("*").alias("shared")).select("a", F.col("a").alias("b"), "shared")
    shared = shared_neighbours(different.select("a", "b").distinct(), links).union(itself)
    of = lambda end, side: nodes.select(F.col("node").alias(end), F.col("pairs").alias(f"pairs{side}"), F.col("core").alias(f"core{side}"))
    out = ends.join(shared, ["a", "b"], "left").join(of("a", 1), "a", "left").join(of("b", 2), "b", "left")
    known = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.coalesce("shared", F.lit(0)))
    return out.select("id", "pairs1", "pairs2", "core1", "core2", known.alias("shared"))
