"""Groups of questions that ask the same thing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.components import linked_groups
from cairn.plans.questions.text import pairs


def question_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled question's group of duplicates, led by the smallest id, with the labels that contradict it.

    A chain of duplicate labels of any length makes a group. ``conflicts``
    counts the pairs labelled as different whose questions are both in it.
    """
    used = pairs(spark, base_dir).select("qid1", "qid2", "is_duplicate").dropna()
    itself = used.select(F.col("qid1").alias("a"), F.col("qid1").alias("b")).union(used.select("qid2", "qid2"))
    groups = linked_groups(used.where("is_duplicate = 1").select(F.col("qid1").alias("a"), F.col("qid2").alias("b")).union(itself))
    of = lambda side: groups.select(F.col("node").alias(f"qid{side}"), F.col("group").alias(f"group{side}"))
    against = used.where("is_duplicate = 0").join(of(1), "qid1").join(of(2), "qid2").where("group1 = group2")
    conflicts = against.groupBy(F.col("group1").alias("group")).agg(F.count("*").alias("conflicts"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("questions")).join(conflicts, "group", "left")
    return groups.join(sizes, "group").select(
        F.col("node").alias("qid"), F.col("group").alias("group_id"), "questions",
        F.coalesce("conflicts", F.lit(0)).alias("conflicts"),
    )
