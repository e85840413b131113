"""Parcel log-error models: least squares over all sales, boosted regressors with
date-ordered or k-fold validation, and the six-month blended submission."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.binning import exact_quantiles
from cairn.operators.boosting import Booster, Boosting, boost
from cairn.operators.models import assemble, fit_ols
from cairn.operators.ranking import row_numbers
from cairn.operators.splits import balanced_folds
from cairn.plans.parcels.features import (
    HORIZONS,
    engineered,
    float_columns,
    horizon_name,
    joined_sales,
    parcels,
    string_columns,
    trim_outliers,
    truth_flag,
)
from cairn.plans.parcels.submissions import MONTHS, blend, parcel_materialize
from cairn.sources.files import submit

log = logging.getLogger(__name__)

DATE_FEATURES = ["transaction_year", "transaction_month", "transaction_quarter"]


#: The model of greatest weight in the blend learns from parcels with fewer bedrooms than this.
SECOND_MODEL_BEDROOMS = 8.0


def ols_features(df: DataFrame) -> list[str]:
    return [c for c in float_columns(df) if c not in ("logerror",)]


def ols_fit_table(rows: DataFrame, features: list[str]) -> tuple[dict[str, float], float]:
    data = assemble(rows, features).select("features", "logerror").persist(StorageLevel.MEMORY_AND_DISK)
    coefs, intercept = fit_ols(data, "logerror")
    return dict(zip(features, coefs)), intercept


def ols_prediction(coefs: dict[str, float], intercept: float, overrides: dict[str, Column] | None = None) -> Column:
    """intercept + sum of coefficient * feature (null as -1); ``overrides`` replaces feature columns."""
    overrides = overrides or {}
    total = F.lit(intercept)
    for name, c in coefs.items():
        x = overrides.get(name, F.coalesce(F.col(name).cast("double"), F.lit(-1.0)))
        total = total + F.lit(c) * x
    return total


def _ols_model(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str], dict[str, float], float]:
    rows = joined_sales(spark, base_dir)
    features = ols_features(parcels(spark, base_dir)) + DATE_FEATURES
    coefs, intercept = ols_fit_table(rows, features)
    return rows, features, coefs, intercept


def parcel_ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of log error on parcel floats and sale date parts, with MAE."""
    rows, features, coefs, intercept = _ols_model(spark, base_dir)
    mae = rows.agg(F.avg(F.abs(F.col("logerror") - ols_prediction(coefs, intercept)))).first()[0]
    table = [(f, coefs[f]) for f in features] + [("intercept", intercept)]
    return spark.createDataFrame(table, "feature string, coefficient double").withColumn("mae", F.lit(float(mae)))


def horizon_overrides(date) -> dict[str, Column]:
    return {
        "transaction_year": F.lit(float(date.year)),
        "transaction_month": F.lit(float(date.month)),
        "transaction_quarter": F.lit(float((date.month - 1) // 3 + 1)),
    }


def parcel_ols_horizon_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares score of every parcel at each of the six submission dates."""
    _, _, coefs, intercept = _ols_model(spark, base_dir)
    return parcels(spark, base_dir).select(
        F.col("parcelid").alias("ParcelId"),
        *[ols_prediction(coefs, intercept, horizon_overrides(d)).alias(horizon_name(d)) for d in HORIZONS],
    )


PARCEL_STRINGS = [
    "hashottuborspa", "fireplaceflag", "taxdelinquencyflag", "rawcensustractandblock",
    "propertyzoningdesc", "propertycountylandusecode",
]
ENGINEERED = ["bedbathratio", "city_code", "grid_code", "regionidcity_code", "yearbuilt_code"]


def tree_features(table: DataFrame) -> list[str]:
    """Parcel model inputs: the parcel float columns, engineered codes and string flags."""
    numeric = [c for c in float_columns(table.select(*[c for c in table.columns if c not in ENGINEERED]))
               if not c.endswith("_flag")]
    return numeric + ENGINEERED + [f"{c}_flag" for c in PARCEL_STRINGS]


def regressor_settings(depth: int = 5) -> Boosting:
    """Log-error boosting: rate 0.037, up to 120 rounds, stop after 50 without improvement.

    Leaves need at least 20 sales: log errors are mostly noise.
    """
    return Boosting(rounds=120, depth=depth, rate=0.037, patience=50, least=20)


def training_median(train: DataFrame) -> float | None:
    q = exact_quantiles(train, "logerror", [0.5])
    return q[0] if q else None


def model_parcels(table: DataFrame) -> DataFrame:
    """Parcels with engineered codes and string flags, ready for the tree models."""
    eng = engineered(table)
    return eng.select("*", *[truth_flag(c).cast("double").alias(f"{c}_flag") for c in PARCEL_STRINGS])


def _training_rows(spark: SparkSession, base_dir: str, table: DataFrame, max_bedrooms: float | None = None) -> DataFrame:
    return trim_outliers(joined_sales(spark, base_dir, table), max_bedrooms)


def _submission(scored: DataFrame) -> DataFrame:
    return scored.select(F.col("parcelid").alias("ParcelId"), *[F.col("prediction").alias(m) for m in MONTHS])


def median_error(train: DataFrame, valid: DataFrame) -> float | None:
    """Mean absolute error on ``valid`` of predicting the median of ``train``: what a model has to beat."""
    median = training_median(train)
    if median is None:
        return None
    return valid.agg(F.avg(F.abs(F.col("logerror") - F.lit(median)))).first()[0]


def parcel_single_model_submission(
    spark: SparkSession, base_dir: str, n_train: int | None = None, settings: Boosting | None = None,
    output: str | None = None,
) -> DataFrame:
    """One boosted regressor validated on the sales after the first ``n_train`` by date,
    its prediction repeated across the six months.

    By default, nine tenths of the sales train, whatever their number.
    """
    settings = settings or regressor_settings()
    table = model_parcels(parcels(spark, base_dir))
    rows = _training_rows(spark, base_dir, table)
    features = tree_features(table)
    ranked = row_numbers(rows, ["transactiondate", "parcelid", "logerror"], out="_pos")
    data = assemble(ranked, features).select("_pos", "logerror", "features").persist(StorageLevel.MEMORY_AND_DISK)
    if n_train is None:
        n_train = data.count() * 9 // 10
    late = (F.col("_pos") >= n_train).cast("int")
    model = boost(data.withColumn("late", late), "logerror", settings, held=[1], fold="late")[1]
    median = median_error(data.where(late == 0), data.where(late == 1))
    log.info("validation MAE %s at round %s; training-median MAE %s", min(model.losses, default=None), model.best_round, median)
    data.unpersist()
    out = _submission(assemble(table, features).withColumn("prediction", model.score(F.col("features"))))
    return submit(out, "parcel_single_model_submission", output, decimals=4)


def validate_regressor(
    data: DataFrame, k: int, settings: Boosting
) -> list[tuple[int, int, float | None, int | None, float | None]]:
    """Per fold of ``data``: rows, MAE at the best round, that round, and the MAE of the other folds' median."""
    sizes = {r.fold: r["count"] for r in data.groupBy("fold").count().collect()}
    models = boost(data, "logerror", settings, held=sorted(sizes), fold="fold")
    with ThreadPoolExecutor(max_workers=k) as pool:
        medians = pool.map(lambda f: median_error(data.where(F.col("fold") != f), data.where(F.col("fold") == f)), sizes)
        medians = dict(zip(sizes, medians, strict=True))
    results = []
    for fold in range(k):
        model = models.get(fold)
        mae, best = (min(model.losses), model.best_round) if model else (None, None)
        results.append((fold, sizes.get(fold, 0), mae, best, medians.get(fold)))
        log.info("fold %s: %s rows, MAE %s at round %s; training-median MAE %s", *results[-1])
    return results


def fit_on_all(data: DataFrame, folds: list[tuple], settings: Boosting) -> Booster:
    """The regressor fitted on all rows, with as many rounds as the longest fold needed."""
    longest = max((best for _, _, _, best, _ in folds if best), default=settings.rounds)
    return boost(data, "logerror", replace(settings, rounds=longest))[None]


def parcel_regressor_cv(
    spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42, settings: Boosting | None = None
) -> DataFrame:
    """Five-fold validation of the regressor: fold rows, MAE at the best round and that round.

    The log sets each fold's MAE next to that of the training median. The
    final model is refitted on all rows with the largest best round.
    """
    settings = settings or regressor_settings()
    table = model_parcels(parcels(spark, base_dir))
    data = folded_sales(spark, base_dir, table, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    folds = validate_regressor(data, k, settings)
    model = fit_on_all(data, folds, settings)
    log.info("refitted on all rows with %s rounds", model.best_round)
    data.unpersist()
    return spark.createDataFrame([f[:4] for f in folds], "fold int, rows bigint, mae double, best_round int")


def folded_sales(
    spark: SparkSession, base_dir: str, table: DataFrame, k: int, seed: int, max_bedrooms: float | None = None
) -> DataFrame:
    """Training sales as model inputs, in ``k`` shuffled folds."""
    rows = assemble(_training_rows(spark, base_dir, table, max_bedrooms), tree_features(table))
    key = ["parcelid", "transactiondate", "logerror"]
    return balanced_folds(rows.select(*key, "features"), key, k, seed)


def valuation_error_blend(
    spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42, output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Six-month log-error predictions blending two boosted regressors, least squares and a constant.

    The parcel table is stored once and reused. Least squares sees the sale
    date parts and is scored at the first day of each month; the boosted
    models (the second, which weighs most, trained only on parcels with fewer than 8 bedrooms) are
    validated over ``k`` folds and refitted on all training rows.
    """
    stored = parcel_materialize(spark, base_dir, store)
    table = model_parcels(stored).persist(StorageLevel.MEMORY_AND_DISK)
    all_rows = joined_sales(spark, base_dir, stored)
    features_ols = ols_features(stored) + DATE_FEATURES
    coefs, intercept = ols_fit_table(all_rows, features_ols)
    features = tree_features(table)
    first = regressor_settings(depth=5)
    second = regressor_settings(depth=6)

    def fit(kind: tuple[Boosting, float | None]) -> Booster:
        settings, max_bedrooms = kind
        data = folded_sales(spark, base_dir, table, k, seed, max_bedrooms).persist(StorageLevel.MEMORY_AND_DISK)
        model = fit_on_all(data, validate_regressor(data, k, settings), settings)
        data.unpersist()
        return model

    with ThreadPoolExecutor(max_workers=2) as pool:
        models = list(pool.map(fit, [(first, None), (second, SECOND_MODEL_BEDROOMS)]))
    scored = assemble(table, features)
    for name, model in zip(("_xgb", "_lgb"), models, strict=True):
        scored = scored.withColumn(name, model.score(F.col("features")))
    out = scored.select(
        F.col("parcelid").alias("ParcelId"),
        *[
            F.round(blend(ols_prediction(coefs, intercept, horizon_overrides(d)), F.col("_xgb"), F.col("_lgb")), 4).alias(
                horizon_name(d)
            )
            for d in HORIZONS
        ],
    )
    return submit(out, "valuation_error_blend", output, decimals=4)
