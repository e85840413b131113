"""Products that a customer has never bought, suggested by those that they do buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.plans.baskets.affinity import product_affinity
from cairn.plans.baskets.history import dealt, history_of, orders
from cairn.sources import read_table
from cairn.sources.stored import settled


def suggestions(owned: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """The ``k`` products of highest confidence that each user lacks: ``user_id``, ``rank``, ``product_id``, ``because_id``, ``confidence``.

    ``owned`` has distinct rows of ``user_id`` and ``product_id``; ``rules``
    has ``because_id``, ``product_id`` and ``confidence``. Smaller products go first among
    equal confidences, and the smallest product that suggests one is named.

    Of a product's rules, ordered by confidence, a user who owns n products needs only the
    first n + k: at most n of them lead to products that the user owns, and
    the k others come before any later one.

    Each task gets all rules, so that ``owned`` stays dealt by user throughout, if it is.
    """
    best = Window.partitionBy("because_id").orderBy(F.desc("confidence"), "product_id")
    ranked = rules.withColumn("place", F.row_number().over(best))
    sizes = owned.groupBy("user_id").agg(F.count("*").alias("n"))
    holds = owned.join(sizes, "user_id").select("user_id", F.col("product_id").alias("because_id"), "n")
    led = holds.join(F.broadcast(ranked), (holds["because_id"] == ranked["because_id"]) & (ranked["place"] <= holds["n"] + k)).select(
        "user_id", "product_id", "confidence", holds["because_id"].alias("because_id")
    )
    # Products that the user owns are marked instead of joined, since a join by both keys would deal all rows anew.
    marked = led.unionByName(owned.select("user_id", "product_id", F.lit(1).alias("owned")), allowMissingColumns=True)
    strongest = marked.groupBy("user_id", "product_id").agg(
        F.max(F.struct("confidence", -F.col("because_id"))).alias("top"), F.count("owned").alias("owned")
    )
    new = strongest.where("owned = 0").select(
        "user_id", "product_id", (-F.col("top.col2")).alias("because_id"), "top.confidence"
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("confidence"), "product_id")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "user_id", "rank", "product_id", "because_id", "confidence"
    )


def product_recommendations(spark: SparkSession, base_dir: str, k: int = 10, min_support: float = 0.001) -> DataFrame:
    """Up to ``k`` new products for each user, from pairs of products in at least ``min_support`` of all history baskets.

    The number of such pairs doesn't grow with the baskets: it is at most the mean number of pairs in one,
    divided by ``min_support``.
    """
    lines = read_table(spark, base_dir, "order_lines")
    owned = settled(history_of(lines, orders(spark, base_dir), by_user=True).select("user_id", "product_id").distinct(), "owned")
    pairs = settled(product_affinity(spark, base_dir, min_support), "affinity")
    rule = lambda q, p, confidence: pairs.select(
        F.col(q).alias("because_id"), F.col(p).alias("product_id"), F.col(confidence).alias("confidence")
    )
    rules = rule("product_a", "product_b", "confidence_ab").union(rule("product_b", "product_a", "confidence_ba"))
    return suggestions(dealt(owned, lines, "user_id"), rules, k)
