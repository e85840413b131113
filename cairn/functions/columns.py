"""Column builders: arithmetic, text, calendar and geometry features.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 otherwise (null stays null)."""
    return cond.cast("int")


def char_count(text: Column, literal: str) -> Column:
    """Non-overlapping occurrences of ``literal`` in ``text``."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(literal), F.lit("")))
    return (removed / F.lit(len(literal))).cast("int")


def word_pieces(text: Column) -> Column:
    """Pieces of ``text`` split on single spaces, empty pieces counted ('' gives 1)."""
    return F.size(F.split(text, " ", -1))


def uppercase_count(text: Column) -> Column:
    """Unicode upper-case letters in ``text``."""
    return F.regexp_count(text, F.lit(r"\p{Lu}"))


def has_tag(tags: Column, tag: str) -> Column:
    """Whether some element, lower-cased, equals ``tag`` exactly."""
    return F.exists(tags, lambda x: F.lower(x) == F.lit(tag))


def tags_text(tags: Column) -> Column:
    """Tags joined by spaces, each inner space replaced by '_'."""
    return F.array_join(F.transform(tags, lambda x: F.replace(x, F.lit(" "), F.lit("_"))), " ")


def circular_distance(a: Column, b: Column, period: int = 24) -> Column:
    d = F.abs(a - b)
    return F.least(d, F.lit(period) - d)


# Landmarks used for listing distances: (name, latitude, longitude).
LANDMARKS = [
    ("manhattan", 40.728333, -73.994167),
    ("brooklyn", 40.67822, -73.952222),
    ("bronx", 40.837222, -73.886111),
    ("queens", 40.75, -73.866667),
    ("staten", 40.576281, -74.144839),
]

# Reference latitude (degrees) for the longitude scale of landmark distances.
REFERENCE_LATITUDE = 41.0

# Centre of the polar coordinates (latitude, longitude).
POLAR_CENTRE = (40.78222222, -73.96527777)


def nautical_miles(lat: Column, lon: Column, to_lat: float, to_lon: float) -> Column:
    """60 * sqrt(dlat^2 + (dlon * cos 41 deg)^2): flat-earth nautical miles."""
    scale = math.cos(math.radians(REFERENCE_LATITUDE))
    return F.lit(60.0) * F.sqrt(
        F.pow(F.lit(to_lat) - lat, 2) + F.pow((F.lit(to_lon) - lon) * F.lit(scale), 2)
    )


def rotated(lat: Column, lon: Column, degrees: float) -> tuple[Column, Column]:
    a = math.radians(degrees)
    c, s = math.cos(a), math.sin(a)
    return lat * F.lit(c) + lon * F.lit(s), lon * F.lit(c) - lat * F.lit(s)


def epoch_to_timestamp_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp without zone (independent of session zone)."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def month_third(day: Column) -> Column:
    return F.when(day < 10, 1).when(day < 20, 2).otherwise(3)


def fill_missing(value, fill) -> Column:
    """``value`` with null and NaN replaced by ``fill``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.nanvl(v.cast("double"), F.lit(None).cast("double")), F.lit(fill))


def sanitize_numeric(value, nan_to: float = 0.0, largest: float = 1.7976931348623157e308) -> Column:
    """NaN (and null) become ``nan_to``; +/- infinity become +/- the largest finite double."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(nan_to))
        .when(v == float("inf"), F.lit(largest))
        .when(v == float("-inf"), F.lit(-largest))
        .otherwise(v)
    )


def patch_value(column: str, key: str, key_value, new_value) -> Column:
    """``column`` with the cell of the row whose ``key`` equals ``key_value`` replaced."""
    return F.when(F.col(key) == F.lit(key_value), F.lit(new_value)).otherwise(F.col(column))


def offset(column: str, by: float) -> Column:
    """``column`` minus ``by`` (add it back with a negative ``by``)."""
    return F.col(column) - F.lit(by)


def f_beta(tp: Column, fp: Column, fn: Column, beta: float = 1.0) -> Column:
    """(1 + b^2) tp / ((1 + b^2) tp + fp + b^2 fn); null when the denominator is 0."""
    b2 = beta * beta
    num = F.lit(1 + b2) * tp.cast("double")
    return F.try_divide(num, num + fp.cast("double") + F.lit(b2) * fn.cast("double"))
