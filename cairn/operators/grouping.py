"""Grouped statistics that stay balanced when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ranking import running_counts


def group_quantile(
    df: DataFrame, keys: Sequence[str], column: str, q: float = 0.5, out: str = "quantile"
) -> DataFrame:
    """Interpolated quantile ``q`` of ``column`` per group of ``keys``.

    ``percentile``/``median`` buffer a whole group in one task. Here equal
    values of a group are counted first, and the counts are summed up in the
    order of ``(keys, column)`` over many tasks, so neither a group that holds
    a third of the table nor a value that fills a group overloads one. Each
    group's quantile lies in at most two of its values. Returns one row per
    group with a non-null value: ``keys`` and ``out``.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(column).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    counted = running_counts(values, [*keys, "_v"])
    at = (F.col("_n") - 1) * F.lit(q)
    groups = counted.groupBy(*keys).agg(F.min("before").alias("_start"), F.sum("rows").alias("_n")).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        (F.col("_start") + F.floor(at)).alias("_lo"),
        (F.col("_start") + F.ceil(at)).alias("_hi"),
        (at - F.floor(at)).alias("_frac"),
    )
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    holds = lambda position: (F.col("before") <= position) & (position < F.col("before") + F.col("rows"))
    found = counted.join(groups, same).where(holds(F.col("_lo")) | holds(F.col("_hi")))
    low, high = (F.max(F.when(holds(F.col(p)), F.col("_v"))) for p in ("_lo", "_hi"))
    return found.groupBy(*keys).agg((low + (high - low) * F.max("_frac")).alias(out))


def mode_by(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "mode"
) -> DataFrame:
    """Most frequent ``value`` per group, the lowest value on ties.

    Counting ``(keys, value)`` first is a partial aggregate, so hot groups are
    combined map-side before the shuffle.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*keys).agg(
        F.max(F.struct(F.col("_c"), (-F.col(value)).alias("_neg"), F.col(value).alias("_v"))).alias("_m")
    )
    return best.select(*keys, F.col("_m._v").alias(out))


# Aggregate builders by method name, for named grouped statistics; "median" is known besides.
METHODS = {
    "count": F.count,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "std": F.stddev_samp,
    "nunique": F.count_distinct,
}


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    methods: Sequence[str],
    attach: bool = False,
) -> DataFrame:
    """Named statistics of ``target`` per group: ``_{keys}_{method}_by_{target}``.

    Rows with a null key are left out of the groups. With ``attach`` the
    statistics are joined back to every row of ``df`` (rows with null keys get
    nulls); otherwise one row per group is returned. ``median`` leaves out NaN
    and is taken by :func:`group_quantile`, so groups may be huge.
    """
    keys = list(keys)
    names = {m: f"_{'_'.join(keys)}_{m}_by_{target}" for m in methods}
    rows = df.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), *[METHODS[m](F.col(target)).alias(n) for m, n in names.items() if m != "median"]
    )
    if "median" in names:
        stats = stats.join(group_quantile(rows, keys, target, out=names["median"]), keys, "left")
    stats = stats.select(*keys, *names.values())
    if not attach:
        return stats
    return df.join(stats, keys, "left")

