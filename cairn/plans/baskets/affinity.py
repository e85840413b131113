"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.affinity import frequent_pairs
from cairn.plans.baskets.history import history


def product_affinity(spark: SparkSession, base_dir: str, min_support: float = 0.001) -> DataFrame:
    """Pairs of products in at least ``min_support`` of all history baskets, and how much more often than chance."""
    baskets = history(spark, base_dir).select(F.col("order_id").alias("basket"), F.col("product_id").alias("item")).distinct()
    both, a, b, n = (F.col(c) for c in ("both", "n_a", "n_b", "n"))
    return frequent_pairs(baskets, min_support).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), both.alias("orders"), (both / n).alias("support"),
        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"), (both * n / (a.cast("double") * b)).alias("lift"),
    )
