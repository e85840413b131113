"""Parcel records and sales: training rows, engineered columns, bins, flags,
splits, profiles and the stored parcel table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.columns import safe_ratio
from cairn.operators.binning import (
    approx_edges,
    bin_of,
    count_below,
    equal_width_bin,
    equal_width_edges,
    quantile_edges,
)
from cairn.operators.ranking import dense_codes
from cairn.operators.splits import balanced_folds, first_n
from cairn.sources import SCHEMAS, read_table

# Log-error bounds for training rows (both strict).
LOGERROR_LOW, LOGERROR_HIGH = -0.21, 0.27
# Submission months: first day of each.
HORIZONS = [dt.date(2016, 10, 1), dt.date(2016, 11, 1), dt.date(2016, 12, 1),
            dt.date(2017, 10, 1), dt.date(2017, 11, 1), dt.date(2017, 12, 1)]
# Texts read as true by the string flags (after trimming and lower-casing).
TRUE_TEXTS = ["true", "t", "yes", "y", "1"]


def horizon_name(d: dt.date) -> str:
    return f"{d.year}{d.month:02d}"


def parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "parcels")


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with exact repeats removed; a parcel sold twice keeps both sales."""
    return read_table(spark, base_dir, "parcel_sales").distinct()


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def date_parts(date: Column) -> list[Column]:
    return [
        F.year(date).alias("transaction_year"),
        F.month(date).alias("transaction_month"),
        F.quarter(date).alias("transaction_quarter"),
    ]


def trim_outliers(df: DataFrame, max_bedrooms: float | None = None) -> DataFrame:
    """Keep rows with LOGERROR_LOW < logerror < LOGERROR_HIGH (and fewer bedrooms when given)."""
    kept = df.where((F.col("logerror") > LOGERROR_LOW) & (F.col("logerror") < LOGERROR_HIGH))
    if max_bedrooms is not None:
        kept = kept.where(F.col("bedroomcnt") < max_bedrooms)
    return kept


def joined_sales(spark: SparkSession, base_dir: str, parcel_table: DataFrame | None = None) -> DataFrame:
    """Every distinct sale left-joined to its parcel record, with date parts."""
    p = parcel_table if parcel_table is not None else parcels(spark, base_dir)
    s = sales(spark, base_dir)
    cols = [c for c in p.columns if c != "parcelid"]
    return s.join(p, "parcelid", "left").select(
        "parcelid", "logerror", "transactiondate", *date_parts(F.col("transactiondate")), *cols
    )


def parcel_training_set(spark: SparkSession, base_dir: str, max_bedrooms: float | None = None) -> DataFrame:
    """Sales joined to parcels, outliers dropped, sale date parts added."""
    return trim_outliers(joined_sales(spark, base_dir), max_bedrooms)


def engineered(df: DataFrame, bins: int = 20) -> DataFrame:
    """Bed-bath ratio, city prefix, location cell and dense codes (null ranks first)."""
    lon_edges = quantile_edges(df, "longitude", bins)
    lat_edges = quantile_edges(df, "latitude", bins)
    lon_bin = bin_of(F.col("longitude").cast("double"), lon_edges)
    lat_bin = bin_of(F.col("latitude").cast("double"), lat_edges)
    out = df.select(
        "*",
        safe_ratio(F.col("bedroomcnt"), F.col("bathroomcnt")).alias("bedbathratio"),
        F.substring("rawcensustractandblock", 1, 4).alias("city"),
        F.concat(F.chr(F.lit(97) + lon_bin), F.chr(F.lit(97) + lat_bin)).alias("cell"),
    )
    out = dense_codes(out, "city", out="city_code", nulls="first")
    out = dense_codes(out, "cell", out="grid_code", nulls="first")
    out = dense_codes(out, "regionidcity", out="regionidcity_code", nulls="first")
    return dense_codes(out, "yearbuilt", out="yearbuilt_code", nulls="first")


def parcel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engineered parcel columns with dense codes."""
    return engineered(parcels(spark, base_dir)).select(
        "parcelid", "bedbathratio", "city", "cell", "city_code", "grid_code",
        "regionidcity_code", "yearbuilt_code",
    )


def parcel_equal_width_bins(spark: SparkSession, base_dir: str, column: str = "taxamount", n: int = 10) -> DataFrame:
    """Equal-width, right-closed bins of one parcel column across its range."""
    df = parcels(spark, base_dir)
    lo, hi = equal_width_edges(df, column)
    return df.select("parcelid", equal_width_bin(F.col(column).cast("double"), lo, hi, n).alias("bin"))


def truth_flag(col: str) -> Column:
    return F.coalesce(F.lower(F.trim(F.col(col))).isin(TRUE_TEXTS), F.lit(False))


def parcel_string_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text column of parcels as a true/false flag."""
    df = parcels(spark, base_dir)
    return df.select("parcelid", *[truth_flag(c).alias(c) for c in string_columns(df)])


def horizon_rows(df: DataFrame) -> DataFrame:
    """Each row repeated for every submission month, with that month's date parts."""
    dates = F.array(*[F.lit(d) for d in HORIZONS])
    return df.withColumn("_date", F.explode(dates)).select(
        "*",
        F.date_format("_date", "yyyyMM").alias("horizon"),
        *date_parts(F.col("_date")),
    ).drop("_date")


def parcel_horizon_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parcel repeated for the six submission dates."""
    return horizon_rows(parcels(spark, base_dir).select("parcelid")).select(
        "parcelid", "horizon", "transaction_year", "transaction_month", "transaction_quarter"
    )


SALE_ORDER = ["transactiondate", "parcelid", "logerror"]


def parcel_ordered_split(spark: SparkSession, base_dir: str, n: int = 80000) -> DataFrame:
    """The earliest ``n`` distinct sales train; the rest validate."""
    return first_n(sales(spark, base_dir), SALE_ORDER, n).select("parcelid", "transactiondate", "logerror", "part")


def parcel_kfold(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five repeatable shuffled folds of distinct sales, sizes within one of each other."""
    folds = balanced_folds(sales(spark, base_dir), ["parcelid", "transactiondate", "logerror"], k, seed)
    return folds.select("parcelid", "transactiondate", "logerror", "fold")


def parcel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, nulls, non-finite values and distinct values of every parcels column.

    Cells are unpivoted to (column, value text) so one shuffle counts the
    distinct values of every column, instead of one distinct aggregate each.
    """
    df = parcels(spark, base_dir)
    floats = set(float_columns(df))
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f.name).cast("string").alias("value"),
                    (
                        (F.isnan(f.name) | (F.abs(F.col(f.name)) == F.lit(float("inf"))))
                        if f.name in floats
                        else F.lit(False)
                    ).alias("nonfinite"),
                )
                for f in df.schema.fields
            ]
        )
    )
    long = df.select(cells.alias("c")).select("c.*")
    per_value = long.groupBy("column_name", "data_type", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("nonfinite")).alias("_nf")
    )
    return per_value.groupBy("column_name", "data_type").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum("_nf").alias("nonfinite"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_values"),
    )


def parcel_grid_approx(spark: SparkSession, base_dir: str, bins: int = 20, accuracy: int = 10000) -> DataFrame:
    """20 by 20 location cell from approximate quantiles (rank error at most n / accuracy)."""
    df = parcels(spark, base_dir)
    lon = count_below(F.col("longitude").cast("double"), approx_edges(df, "longitude", bins, accuracy))
    lat = count_below(F.col("latitude").cast("double"), approx_edges(df, "latitude", bins, accuracy))
    return df.select("parcelid", F.concat(F.chr(F.lit(97) + lon), F.chr(F.lit(97) + lat)).alias("cell"))


def narrowed(df: DataFrame) -> DataFrame:
    """Doubles stored as floats; other types unchanged."""
    return df.select(
        *[
            F.col(f.name).cast("float").alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def parcel_schema() -> T.StructType:
    return SCHEMAS["parcels"]


def parcel_error_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valuation error per county code and sale month: where and when estimates drift.

    Distinct sales are left-joined to parcels; the county code is the first
    4 characters of the census block (null for unknown parcels or blocks).
    """
    rows = joined_sales(spark, base_dir)
    return rows.groupBy(
        F.substring("rawcensustractandblock", 1, 4).alias("region"),
        F.date_format("transactiondate", "yyyy-MM").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg(F.abs("logerror")).alias("mean_abs_logerror"),
    )
