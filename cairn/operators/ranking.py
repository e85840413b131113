"""Global ranks without a single-task window.

``Window.orderBy(...)`` with no partition moves every row to one task. The
operators here range-partition the rows instead, sort each partition, read
each row's position inside its partition from ``monotonically_increasing_id``
(partition index in the upper 31 bits, record number in the lower 33), and
add the row count of all earlier partitions. The per-partition count table
has one row per partition, so broadcasting it is bounded by the partition
count, not by the data.

Rows that are equal in all ordering columns always land in one range.
``row_numbers`` therefore asks for a key as a tie breaker, and
``running_counts`` counts equal rows before it sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the global ``order``.

    ``order`` should identify rows uniquely (add a key as a tie breaker);
    rows that tie get distinct, arbitrary positions among themselves.
    """
    cols = _as_columns(order)
    n = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    # The sorted partitions are written once (reliable checkpoint in the shared
    # folder): range boundaries come from a seeded sample, and two separate
    # evaluations of the range shuffle could cut different boundaries, so the
    # per-partition counts and the positions must come from the same data.
    ranked = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_cairn_id", F.monotonically_increasing_id())
        .withColumn("_cairn_part", F.shiftright("_cairn_id", 33))
        .withColumn("_cairn_local", F.col("_cairn_id").bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_cairn_part").agg(F.count(F.lit(1)).alias("_cairn_n"))
    before = Window.orderBy("_cairn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_cairn_part", F.coalesce(F.sum("_cairn_n").over(before), F.lit(0)).alias("_cairn_offset")
    )
    return (
        ranked.join(F.broadcast(offsets), "_cairn_part")
        .withColumn(out, F.col("_cairn_offset") + F.col("_cairn_local"))
        .drop("_cairn_id", "_cairn_part", "_cairn_local", "_cairn_offset")
    )


def running_counts(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Each distinct combination of the ``order`` columns, with its number of ``rows`` and of rows ``before`` it.

    Equal rows are counted before the sort, so a value that fills half the
    table is one row of it. Every position of the sorted table lies in exactly
    one result row: ``before <= position < before + rows``.
    """
    cols = _as_columns(order)
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.groupBy(*order).agg(F.count(F.lit(1)).alias("rows"))
    # Written once, for the same reason as in row_numbers.
    sorted_values = (
        counted.repartitionByRange(_partitions(df, partitions), *cols)
        .withColumn("_cairn_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.orderBy("_cairn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sorted_values.groupBy("_cairn_part").agg(F.sum("rows").alias("_cairn_n")).select(
        "_cairn_part", F.coalesce(F.sum("_cairn_n").over(earlier), F.lit(0)).alias("_cairn_offset")
    )
    within = Window.partitionBy("_cairn_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sorted_values.withColumn("before", F.coalesce(F.sum("rows").over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_cairn_part")
        .select(*order, "rows", (F.col("before") + F.col("_cairn_offset")).alias("before"))
    )


def dense_codes(
    df: DataFrame,
    column: str,
    out: str | None = None,
    nulls: str = "keep",
    partitions: int | None = None,
) -> DataFrame:
    """Replace nothing; add ``out`` = 0-based rank of ``column`` among its distinct values.

    Strings rank by code point (UTF-8 byte order), numbers numerically.
    ``nulls="keep"`` leaves null values uncoded; ``nulls="first"`` treats
    null as a value below all others, so it takes code 0 when present.
    """
    out = out or f"{column}_code"
    values = df.select(F.col(column).alias("_cairn_value")).distinct()
    if nulls == "keep":
        values = values.where(F.col("_cairn_value").isNotNull())
    coded = row_numbers(values, ["_cairn_value"], out="_cairn_code", partitions=partitions)
    coded = coded.select("_cairn_value", F.col("_cairn_code").cast("int").alias(out))
    joined = df.join(coded, df[column].eqNullSafe(coded["_cairn_value"]), "left")
    return joined.drop("_cairn_value")
