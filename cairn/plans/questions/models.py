"""Duplicate-question model over pooled word vectors of cleaned questions.

Each question is cleaned, tokenised against the vocabulary of all cleaned
questions, cut to its last 30 ids and pooled to the mean of its word
vectors. A pair's features are both means side by side. Training adds
every pair with its sides swapped and weighs classes toward the expected
duplicate rate; scoring averages the model's probability for both orders,
so a pair's score does not depend on which question comes first.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import normalize_question
from cairn.operators.boosting import Boosting, boost
from cairn.operators.models import binary_log_loss
from cairn.operators.splits import holdout_flag
from cairn.plans.questions.text import class_weight, pair_features_of, pairs, vocabulary_of
from cairn.sources import read_table
from cairn.sources.files import submit

log = logging.getLogger(__name__)

DIM = 300


def _both_orders(features: DataFrame) -> DataFrame:
    """Rows for (q1, q2) and (q2, q1): the second swaps the two halves of the feature array."""
    swapped = F.concat(F.slice("features", DIM + 1, DIM), F.slice("features", 1, DIM))
    both = F.array(
        F.struct(F.lit(False).alias("swapped"), F.col("features").alias("f")),
        F.struct(F.lit(True).alias("swapped"), swapped.alias("f")),
    )
    return features.select("*", F.explode(both).alias("_o")).select(
        *[c for c in features.columns if c != "features"], "_o.swapped", array_to_vector("_o.f").alias("features")
    )


def fit_pair_model(
    spark: SparkSession, base_dir: str, holdout: float = 0.1, seed: int = 1234, settings: Boosting | None = None
):
    """Train on labelled pairs (both orders) less a holdout of pair ids.

    Returns the model, the feature rows of every pair in both orders, and
    holdout metrics: weighted log loss, that of the constant weighted rate,
    accuracy at 0.5 and the number of rounds kept.
    """
    settings = settings or Boosting(rounds=40, depth=4, rate=0.1, patience=3)
    raw = pairs(spark, base_dir)
    cleaned = raw.select(
        "id", "is_duplicate",
        normalize_question(F.col("question1")).alias("question1"),
        normalize_question(F.col("question2")).alias("question2"),
    )
    vocab = vocabulary_of(cleaned)
    feats = pair_features_of(cleaned, vocab, read_table(spark, base_dir, "word_vectors"))
    data = feats.join(raw.select("id", "is_duplicate"), "id").withColumn(
        "_hold", holdout_flag(F.col("id"), holdout, seed)
    )
    data = _both_orders(data).withColumn("label", F.col("is_duplicate").cast("double")).withColumn(
        "weight", class_weight()
    ).persist(StorageLevel.MEMORY_AND_DISK)
    labelled = data.where(F.col("is_duplicate").isNotNull()).withColumn("held", F.col("_hold").cast("int"))
    valid = labelled.where("held = 1")
    model = boost(labelled, "label", settings, classes=2, held=[1], fold="held", weight="weight")[1]
    metrics = {"rounds": model.best_round}
    if not valid.isEmpty():
        held = valid.withColumn("p", model.score(F.col("features")))
        rate = held.agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("r")).first()["r"]
        metrics["log_loss"] = binary_log_loss(held, "label", "p", F.col("weight"))
        metrics["constant_log_loss"] = binary_log_loss(held.withColumn("p", F.lit(rate)), "label", "p", F.col("weight"))
        metrics["accuracy"] = held.agg(
            F.avg(((F.col("p") > 0.5).cast("double") == F.col("label")).cast("double"))
        ).first()[0]
    log.info("holdout metrics %s", metrics)
    return model, data, metrics


def duplicate_pairs(
    spark: SparkSession, base_dir: str, holdout: float = 0.1, seed: int = 1234,
    settings: Boosting | None = None, output: str | None = None,
) -> DataFrame:
    """Duplicate probability for every pair to score (``test_id``, ``is_duplicate``)."""
    model, data, _ = fit_pair_model(spark, base_dir, holdout, seed, settings)
    to_score = data.where(F.col("is_duplicate").isNull())
    scored = to_score.withColumn("p", model.score(F.col("features")))
    out = scored.groupBy(F.col("id").alias("test_id")).agg(F.avg("p").alias("is_duplicate"))
    return submit(out, "duplicate_pairs", output)
