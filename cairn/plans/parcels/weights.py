"""How much each outside model deserves in the blend of valuation-error predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.blending import lowest_error_weights
from cairn.operators.correlation import to_long
from cairn.plans.parcels.features import sales
from cairn.plans.parcels.submissions import BASELINE, MONTHS, submissions
from cairn.sources.stored import settled

RESULT = "model string, weight double, sales bigint, own_mae double, blend_mae double"


def _finite(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column) & (F.abs(column) != float("inf"))


def judged_sales(spark: SparkSession, base_dir: str, models: list[str]) -> DataFrame:
    """Each sale's log error (``actual``) and what every model said for its month (``predicted``, in the order of ``models``).

    Sales for which a model has no finite prediction are left out.
    """
    month = F.date_format("transactiondate", "yyyyMM")
    known = sales(spark, base_dir).where(_finite("logerror") & month.isin(MONTHS)).withColumn("series", month)
    said = to_long(submissions(spark, base_dir), "parcelid", "model", [f"m{m}" for m in MONTHS], MONTHS).where(_finite("value"))
    each = known.join(said, ["parcelid", "series"]).groupBy("parcelid", "transactiondate", "logerror").agg(
        F.map_from_entries(F.collect_list(F.struct("model", "value"))).alias("said")
    )
    return each.where(F.size("said") == len(models)).select(
        F.col("logerror").alias("actual"), F.array(*[F.col("said")[m] for m in models]).alias("predicted")
    )


def parcel_blend_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weights with which all models and a constant, blended, come nearest to actual sales.

    One row per model and one for the constant (``constant``): its weight, the number of sales
    judged by, its own mean absolute error, and that of the blend. No rows without such sales.
    """
    models = [r.model for r in submissions(spark, base_dir).select("model").distinct().orderBy("model").collect()]
    judged = judged_sales(spark, base_dir, models).withColumn("predicted", F.concat("predicted", F.array(F.lit(BASELINE))))
    judged = settled(judged, "judged-sales")
    count = judged.count()
    if not count:
        return spark.createDataFrame([], RESULT)
    weights, own, blended = lowest_error_weights(judged, len(models) + 1)
    rows = zip([*models, "constant"], weights, own, strict=True)
    return spark.createDataFrame([(m, float(w), count, float(e), blended) for m, w, e in rows], RESULT)
