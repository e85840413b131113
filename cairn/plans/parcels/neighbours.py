"""Valuation errors of parcels as their surroundings suggest them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.nearest import nearest
from cairn.sources import read_table


def _finite(name: str) -> Column:
    value = F.col(name)
    return value.isNotNull() & ~F.isnan(name) & (F.abs(value) != float("inf"))


def parcel_neighbour_errors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each parcel's mean log error over the ``k`` nearest sales of other parcels, and how far the farthest of them lies."""
    parcels = read_table(spark, base_dir, "parcels").select("parcelid", "latitude", "longitude")
    places = parcels.where(_finite("latitude") & _finite("longitude")).select(
        F.col("parcelid").alias("owner"), F.col("latitude").cast("double").alias("x"), F.col("longitude").cast("double").alias("y")
    )
    sales = read_table(spark, base_dir, "parcel_sales").distinct().withColumnRenamed("parcelid", "owner").join(places, "owner")
    found = nearest(places, sales, k, ["owner", "transactiondate", "logerror"])
    stats = found.groupBy(F.col("owner").alias("parcelid")).agg(
        F.count("*").cast("int").alias("neighbours"), F.avg("near_logerror").alias("mean_logerror"), F.max("distance").alias("farthest")
    )
    return parcels.select("parcelid").join(stats, "parcelid", "left").select(
        "parcelid", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "mean_logerror", "farthest"
    )
