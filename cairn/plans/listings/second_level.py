"""Interest predicted from other models' predictions."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.calibration import match_priors
from cairn.operators.models import multiclass_log_loss
from cairn.operators.splits import balanced_folds
from cairn.plans.listings.encodings import LEVELS
from cairn.plans.listings.submissions import TEST_PRIORS
from cairn.sources import read_table
from cairn.sources.files import submit
from cairn.sources.stored import settled

log = logging.getLogger(__name__)

#: Weight of one model's deviation from the models' mean: small, so that a few listings don't teach trust in one model.
DEVIATION = 0.3
PENALTY = 0.003


def model_opinions(submissions: DataFrame) -> DataFrame:
    """Each model's probabilities per listing, divided by their sum. Rows with missing or negative values are left out."""
    total = sum((F.col(c) for c in LEVELS[1:]), F.col(LEVELS[0]))
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & F.col(c).between(0, 1e300) for c in LEVELS]
    sound = submissions.distinct().where(finite[0] & finite[1] & finite[2]).where(total > 0)
    return sound.groupBy("model", "listing_id").agg(*[F.avg(F.col(c) / total).alias(c) for c in LEVELS])


def second_level_features(listings: DataFrame, opinions: DataFrame) -> DataFrame:
    """``listings`` with the models' mean log probability of each class, and each model's deviation from it.

    A model without an opinion doesn't deviate. Where no model has one, the
    mean is that of the classes' known shares.
    """
    models = sorted(r.model for r in opinions.select("model").distinct().collect())
    logs = {c: F.log(F.greatest(F.col(c), F.lit(1e-6))) for c in LEVELS}
    wide = opinions.groupBy("listing_id").agg(
        *[F.avg(logs[c]).alias(f"mean_{c}") for c in LEVELS],
        *[F.max(F.when(F.col("model") == m, logs[c])).alias(f"{i}_{c}") for i, m in enumerate(models) for c in LEVELS],
    )
    rows = listings.join(wide, "listing_id", "left")
    means = [F.coalesce(f"mean_{c}", F.log(F.lit(TEST_PRIORS[c]))).alias(f"mean_{c}") for c in LEVELS]
    apart = [
        (DEVIATION * F.coalesce(F.col(f"{i}_{c}") - F.col(f"mean_{c}"), F.lit(0.0))).alias(f"{i}_{c}")
        for i in range(len(models)) for c in LEVELS
    ]
    named = rows.select(*listings.columns, *means, *apart)
    inputs = [c for c in named.columns if c not in listings.columns]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(named).select(*listings.columns, "features")


def fit_second_level(rows: DataFrame, score: DataFrame) -> DataFrame:
    """Class probabilities of ``score`` by a regression on ``rows``."""
    number = (F.array_position(F.lit(list(LEVELS)), F.col("interest_level")) - 1).cast("double")
    model = LogisticRegression(family="multinomial", regParam=PENALTY, standardization=False, labelCol="level").fit(
        rows.withColumn("level", number)
    )
    scored = model.transform(score).withColumn("_p", vector_to_array("probability"))
    there = lambda i: F.coalesce(F.get("_p", F.lit(i)), F.lit(0.0))
    return scored.select("listing_id", "interest_level", *[there(i).alias(c) for i, c in enumerate(LEVELS)])


def held_out_losses(features: DataFrame, opinions: DataFrame, k: int = 5, seed: int = 2017) -> dict[str, float]:
    """Log loss of every model on the training listings it covers, and of the second level on listings held out from it."""
    known = features.where(F.col("interest_level").isin(LEVELS))
    folds = settled(balanced_folds(known, ["listing_id"], k, seed, strata="interest_level"), "folds")
    with ThreadPoolExecutor(max_workers=k) as pool:
        parts = list(pool.map(lambda f: fit_second_level(folds.where(F.col("fold") != f), folds.where(F.col("fold") == f)), range(k)))
    losses = {"second level": multiclass_log_loss(reduce(DataFrame.union, parts), "interest_level", LEVELS)}
    judged = opinions.join(known.select("listing_id", "interest_level"), "listing_id")
    for (model,) in judged.select("model").distinct().collect():
        losses[model] = multiclass_log_loss(judged.where(F.col("model") == model), "interest_level", LEVELS)
    return losses


def second_level_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    opinions = settled(model_opinions(read_table(spark, base_dir, "listing_submissions")), "opinions")
    listings = read_table(spark, base_dir, "listings").select("listing_id", "interest_level")
    return settled(second_level_features(listings, opinions), "second-level"), opinions


def listing_second_level_interest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Calibrated interest of every listing to score, learnt from all models' probabilities together."""
    features, opinions = second_level_inputs(spark, base_dir)
    log.info("held-out log loss %s", held_out_losses(features, opinions))
    known, unknown = features.where(F.col("interest_level").isin(LEVELS)), features.where(F.col("interest_level").isNull())
    calibrated, _, _ = match_priors(fit_second_level(known, unknown).drop("interest_level"), LEVELS, TEST_PRIORS, 20)
    return submit(calibrated.select("listing_id", "high", "medium", "low"), "listing_second_level_interest", output)
