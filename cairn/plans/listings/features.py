"""Per-listing features: rooms, text, calendar, location, bins and grid cells.

Fitted quantities (medians, bin edges) come from distributed sorts and are
reduced to a handful of numbers on the driver before being applied as
literal expressions, so applying them never needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import (
    LANDMARKS,
    POLAR_CENTRE,
    char_count,
    epoch_to_timestamp_ntz,
    flag,
    has_tag,
    month_third,
    nautical_miles,
    rotated,
    safe_ratio,
    uppercase_count,
    word_pieces,
)
from cairn.operators.binning import (
    approx_edges,
    bin_of,
    count_below,
    exact_quantiles,
    quantile_edges,
)
from cairn.operators.grouping import group_quantile, mode_by
from cairn.operators.ranking import dense_codes
from cairn.sources import read_table

# Image times before this epoch second (2016-07-01 UTC) are stray values ...
STRAY_BEFORE = 1467331200
# ... and are replaced by this epoch second.
STRAY_REPLACEMENT = 1478129766


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings")


def is_training() -> Column:
    return F.col("interest_level").isNotNull()


def price_per_bedroom() -> Column:
    return safe_ratio(F.col("price"), F.col("bedrooms"))


def basic_columns() -> list[Column]:
    d = F.col("description")
    chars = F.length(d)
    exclaim = char_count(d, "!")
    upper = uppercase_count(d)
    return [
        price_per_bedroom().alias("price_t"),
        (F.col("bedrooms") + F.col("bathrooms")).cast("double").alias("room_sum"),
        flag(F.col("bathrooms") != F.floor("bathrooms")).alias("halfbr"),
        flag(F.col("bedrooms") > 4).alias("toobig"),
        chars.alias("chars"),
        word_pieces(d).alias("words"),
        exclaim.alias("exclaim"),
        safe_ratio(100 * exclaim, chars).alias("shock"),
        char_count(d, "<br /><br />").alias("num_lines"),
        flag(d.contains("@")).alias("num_email"),
        upper.alias("upper_case"),
        safe_ratio(100 * upper, chars).alias("upper_percent"),
        F.levenshtein("street_address", "display_address").alias("address_distance"),
        F.size("photos").alias("num_photos"),
        F.size("features").alias("num_features"),
        flag(F.size("photos") == 0).alias("nophoto"),
        flag(has_tag(F.col("features"), "elevator")).alias("elevator"),
    ]


def listing_basic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room, text, address and list features of every listing."""
    return listings(spark, base_dir).select("listing_id", *basic_columns())


def calendar_columns(ts: Column) -> list[Column]:
    wd = F.weekday(ts)
    return [
        F.month(ts).alias("month"),
        F.concat_ws("_", F.year(ts).cast("string"), F.month(ts).cast("string")).alias("year_month"),
        wd.alias("weekday"),
        flag(wd >= 5).alias("weekend"),
        flag(wd == 4).alias("friday"),
    ]


def listing_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month, year-month, weekday (Monday 0), weekend and Friday flags from the creation time."""
    return listings(spark, base_dir).select("listing_id", *calendar_columns(F.col("created")))


def median_point(train: DataFrame) -> tuple[float | None, float | None]:
    lat = exact_quantiles(train, "latitude", [0.5])
    lon = exact_quantiles(train, "longitude", [0.5])
    return (lat[0] if lat else None), (lon[0] if lon else None)


def geo_columns(medlat: float | None, medlon: float | None) -> list[Column]:
    lat, lon = F.col("latitude"), F.col("longitude")
    centre = F.sqrt(F.pow(lon - F.lit(medlon), 2) + F.pow(lat - F.lit(medlat), 2))
    return [centre.cast("double").alias("distance")] + [
        nautical_miles(lat, lon, la, lo).alias(f"distance_{name}") for name, la, lo in LANDMARKS
    ]


def listing_geo_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance from the training median point and from five landmarks."""
    df = listings(spark, base_dir)
    medlat, medlon = median_point(df.where(is_training()))
    return df.select("listing_id", *geo_columns(medlat, medlon))


def polar_columns() -> list[Column]:
    lat, lon = F.col("latitude"), F.col("longitude")
    x = lat - F.lit(POLAR_CENTRE[0])
    y = lon - F.lit(POLAR_CENTRE[1])
    cols = [F.sqrt(x * x + y * y).alias("rho"), F.atan2(y, x).alias("phi")]
    for a in (15, 30, 45, 60):
        rx, ry = rotated(lat, lon, a)
        cols += [rx.alias(f"rot{a}_x"), ry.alias(f"rot{a}_y")]
    return cols


def listing_polar_rotation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polar radius and angle about a fixed centre, and axes rotated by 15, 30, 45 and 60 degrees."""
    return listings(spark, base_dir).select("listing_id", *polar_columns())


def image_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image epoch times with stray early values replaced."""
    ts = F.col("time_stamp")
    return read_table(spark, base_dir, "listing_images").select(
        "listing_id",
        F.when(ts < STRAY_BEFORE, F.lit(STRAY_REPLACEMENT).cast("long")).otherwise(ts).alias("time_stamp"),
    )


def listing_image_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar features of the image time and whole days before the latest image."""
    images = image_times(spark, base_dir)
    latest = images.agg(F.max("time_stamp").alias("_latest"))
    img = epoch_to_timestamp_ntz(F.col("time_stamp"))
    day = F.dayofmonth(img)
    return images.crossJoin(F.broadcast(latest)).select(
        "listing_id",
        "time_stamp",
        img.alias("img_date"),
        F.floor((F.col("_latest") - F.col("time_stamp")) / 86400).cast("int").alias("days_passed"),
        F.month(img).alias("month"),
        F.weekofyear(img).alias("iso_week"),
        day.alias("day"),
        F.weekday(img).alias("dayofweek"),
        F.dayofyear(img).alias("dayofyear"),
        F.hour(img).alias("hour"),
        month_third(day).alias("month_part"),
    )


def bedroom_price_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median price per bedroom count over all listings, and that median minus the price."""
    df = listings(spark, base_dir)
    med = group_quantile(df, ["bedrooms"], "price", 0.5, out="bedrooms_med")
    return df.join(med, "bedrooms", "left").select(
        "listing_id",
        "bedrooms",
        "bedrooms_med",
        (F.col("bedrooms_med") - F.col("price")).alias("bedrooms_value"),
    )


def listing_quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-frequency bins of longitude, price per bedroom and image time."""
    df = listings(spark, base_dir).withColumn("price_t", price_per_bedroom())
    df = df.join(image_times(spark, base_dir), "listing_id", "left")
    train = df.where(is_training())
    scored = df.where(~is_training())
    lon_edges = quantile_edges(train, "longitude", 20)
    time_edges = quantile_edges(train, "time_stamp", 20)
    price_train = quantile_edges(train, "price_t", 7)
    price_scored = quantile_edges(scored, "price_t", 7)
    return df.select(
        "listing_id",
        bin_of(F.col("longitude"), lon_edges).alias("longitude_bin"),
        F.when(is_training(), bin_of(F.col("price_t"), price_train))
        .otherwise(bin_of(F.col("price_t"), price_scored))
        .alias("price_t_bin"),
        bin_of(F.col("time_stamp").cast("double"), time_edges).alias("time_stamp_bin"),
    )


def grid_cells(df: DataFrame, fit: DataFrame, bins: int, lon: str = "longitude", lat: str = "latitude") -> Column:
    """Two-letter cell from equal-frequency longitude and latitude bins fitted on ``fit``."""
    lon_bin = bin_of(F.col(lon).cast("double"), quantile_edges(fit, lon, bins))
    lat_bin = bin_of(F.col(lat).cast("double"), quantile_edges(fit, lat, bins))
    return F.concat(F.chr(F.lit(97) + lon_bin), F.chr(F.lit(97) + lat_bin))


def with_grid(df: DataFrame, fit: DataFrame, bins: int = 12) -> DataFrame:
    cells = df.withColumn("cell", grid_cells(df, fit, bins))
    return dense_codes(cells, "cell", out="grid")


def listing_quantile_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """12 by 12 equal-frequency location cell per listing, coded densely."""
    df = listings(spark, base_dir)
    return with_grid(df, df.where(is_training())).select("listing_id", "cell", "grid")


# Keys for the typical-price estimate, most specific first; the last is dropped in turn.
EXPECTED_PRICE_KEYS = ["bedrooms", "bathrooms", "num_features", "grid"]


def listing_expected_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent training price among similar listings, backing off to fewer keys."""
    df = listings(spark, base_dir)
    df = with_grid(df, df.where(is_training())).withColumn("num_features", F.size("features"))
    train = df.where(is_training())
    out = df.select("listing_id", "price", *EXPECTED_PRICE_KEYS)
    estimates = []
    for depth in range(len(EXPECTED_PRICE_KEYS), -1, -1):
        keys = EXPECTED_PRICE_KEYS[:depth]
        name = f"_mode{depth}"
        if keys:
            modes = mode_by(train, keys, "price", out=name)
            modes = modes.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], name)
            cond = [out[k].eqNullSafe(modes[f"_k{i}"]) for i, k in enumerate(keys)]
            out = out.join(modes, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])
        else:
            modes = mode_by(train.withColumn("_all", F.lit(0)), ["_all"], "price", out=name).drop("_all")
            out = out.crossJoin(F.broadcast(modes))
        estimates.append(F.col(name))
    exp_price = F.coalesce(*estimates)
    return out.select(
        "listing_id",
        exp_price.cast("long").alias("exp_price"),
        (F.col("price") - exp_price).cast("long").alias("overprice"),
    )


def listing_price_bins_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Seven equal-frequency bins of price per bedroom from approximate quantiles."""
    df = listings(spark, base_dir).withColumn("price_t", price_per_bedroom())
    edges = approx_edges(df, "price_t", 7, accuracy)
    return df.select("listing_id", count_below(F.col("price_t"), edges).alias("price_t_bin"))
