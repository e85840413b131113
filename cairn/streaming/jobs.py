"""Streaming versions of product popularity and monthly valuation-error statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources import SCHEMAS, table_path
from cairn.streaming.incremental import (
    distinct_rows,
    latest_result,
    read_stream,
    run_until_caught_up,
    stream_dir,
)

POPULARITY_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("reorders", T.LongType()),
        T.StructField("reorder_rate", T.DoubleType()),
    ]
)

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("mean_logerror", T.DoubleType()),
        T.StructField("mean_abs_logerror", T.DoubleType()),
        T.StructField("min_logerror", T.DoubleType()),
        T.StructField("max_logerror", T.DoubleType()),
    ]
)

PARCELS_SCHEMA = T.StructType([T.StructField("month", T.StringType()), T.StructField("parcels", T.LongType())])

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
SALE_COLUMNS = ["parcelid", "logerror", "transactiondate"]


def product_popularity_stream(
    spark: SparkSession, base_dir: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running purchases and reorders per product while order lines stream in.

    Exact repeats count once; the results table is refreshed every batch
    and a restart resumes from the checkpoint.
    """
    source = table_path(base_dir, "order_lines")
    root = state or stream_dir(spark, "product_popularity", source)
    lines = distinct_rows(read_stream(spark, source, SCHEMAS["order_lines"], files_per_batch), LINE_COLUMNS)
    counts = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("reordered") == 1).alias("reorders"),
    )
    run_until_caught_up(counts, root)
    result = latest_result(spark, root, T.StructType(POPULARITY_SCHEMA.fields[:3]))
    return result.select(
        "product_id",
        "purchases",
        "reorders",
        F.try_divide(F.col("reorders").cast("double"), F.col("purchases").cast("double")).alias("reorder_rate"),
    )


def parcel_sales_monthly_stream(
    spark: SparkSession, base_dir: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Monthly valuation-error statistics while sales stream in, late sales in their own month.

    There is no watermark: every month keeps its state, so a sale arriving
    long after later-dated ones still lands in its month. Two streams share
    the source: one de-duplicates whole rows for the error statistics, the
    other de-duplicates (month, parcel) pairs to count distinct parcels.
    """
    source = table_path(base_dir, "parcel_sales")
    root = state or stream_dir(spark, "parcel_sales_monthly", source)
    sales = read_stream(spark, source, SCHEMAS["parcel_sales"], files_per_batch)
    month = F.date_format("transactiondate", "yyyy-MM").alias("month")
    rows = distinct_rows(sales, SALE_COLUMNS)
    stats = rows.groupBy(month).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg(F.abs("logerror")).alias("mean_abs_logerror"),
        F.min("logerror").alias("min_logerror"),
        F.max("logerror").alias("max_logerror"),
    )
    pairs = distinct_rows(sales.select(month, "parcelid"), ["month", "parcelid"])
    parcels = pairs.groupBy("month").agg(F.count(F.lit(1)).alias("parcels"))
    run_until_caught_up(stats, f"{root}/stats")
    run_until_caught_up(parcels, f"{root}/parcels")
    s = latest_result(spark, f"{root}/stats", MONTHLY_SCHEMA)
    p = latest_result(spark, f"{root}/parcels", PARCELS_SCHEMA)
    return s.join(p, "month", "left").select(
        "month", "sales", F.coalesce("parcels", F.lit(0)).alias("parcels"),
        "mean_logerror", "mean_abs_logerror", "min_logerror", "max_logerror",
    )
