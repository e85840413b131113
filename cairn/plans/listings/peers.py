"""Listings next to their peers, and managers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.grouping import group_quantile, group_stats
from cairn.plans.listings.features import calendar_columns, listings

#: Columns that peers share, one kind of peers each.
PEERS = (["manager_id"], ["building_id"], ["bedrooms", "bathrooms"])
LEVELS = ("low", "medium", "high")


def listing_peer_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's price with the count, mean and median price of its manager's, its building's and equally large listings.

    A listing that asks more than its peers draws less interest. It counts among its own peers.
    """
    rows = listings(spark, base_dir).select("listing_id", "price", "manager_id", "building_id", "bedrooms", "bathrooms")
    out = rows
    for keys in PEERS:
        stats = group_stats(rows, keys, "price", ["count", "mean", "median"])
        # Column names hold the shared columns' names without a separator between them.
        named = [F.col(c).alias(c.replace("_".join(keys), "".join(keys))) for c in stats.columns if c not in keys]
        out = out.join(stats.select(*keys, *named), keys, "left")
    return out.drop(*{k for keys in PEERS for k in keys})


def listing_manager_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each manager's listings, median price and shares of interest levels per month of creation."""
    keys = ["manager_id", "year_month"]
    rows = listings(spark, base_dir).select("manager_id", "price", "interest_level", *calendar_columns(F.col("created")))
    of = lambda level: F.count_if(F.col("interest_level") == level)
    labelled = F.count_if(F.col("interest_level").isin(*LEVELS))
    share = lambda level: F.when(labelled > 0, of(level) / labelled).alias(f"{level}_share")
    counts = rows.groupBy(*keys).agg(F.count("*").alias("listings"), labelled.alias("labelled"), *map(share, LEVELS))
    return counts.join(group_quantile(rows, keys, "price", out="median_price"), keys, "left").select(
        *keys, "listings", "median_price", "labelled", *[f"{level}_share" for level in LEVELS]
    )
