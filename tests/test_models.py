"""Model jobs: shapes, laws, and beating constant predictors on held-out rows."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from cairn.plans.parcels import models as parcel_models
from cairn.plans.questions import models as question_models


def _planted_parcels(spark, n=800, seed=5):
    """Made-up parcels and sales whose log error depends on tax amount and bedrooms, plus noise."""
    from cairn.sources import SCHEMAS

    rng = np.random.default_rng(seed)
    tax = rng.uniform(1000, 20000, n)
    beds = rng.integers(1, 6, n).astype(float)
    err = 0.08 * (tax > 10000) - 0.05 * (beds >= 4) + rng.normal(0, 0.02, n)
    err = np.clip(err, -0.2, 0.26)
    fields = SCHEMAS["parcels"].fieldNames()
    parcels = []
    for i in range(n):
        row = {f: None for f in fields}
        row.update(parcelid=1000 + i, taxamount=float(tax[i]), bedroomcnt=float(beds[i]), bathroomcnt=2.0,
                   latitude=34000000.0 + i, longitude=-118000000.0 - i, rawcensustractandblock="60371234.5")
        parcels.append(tuple(row[f] for f in fields))
    import datetime as dt

    sales = [(1000 + i, float(round(err[i], 4)), dt.date(2016, 1 + i % 12, 1 + i % 28)) for i in range(n)]
    work = tempfile.mkdtemp(prefix="parcels-")
    spark.createDataFrame(parcels, SCHEMAS["parcels"]).write.parquet(os.path.join(work, "parcels.parquet"))
    spark.createDataFrame(sales, SCHEMAS["parcel_sales"]).write.parquet(os.path.join(work, "parcel_sales.parquet"))
    return work


def test_valuation_blend_shape(spark, sf0001):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "parcels")
    out = parcel_models.valuation_error_blend(spark, sf0001, store=store).toPandas()
    n = spark.read.parquet(f"{sf0001}/parcels.parquet").count()
    assert len(out) == n == out.ParcelId.nunique()
    months = ["201610", "201611", "201612", "201710", "201711", "201712"]
    vals = out[months].to_numpy()
    assert np.isfinite(vals).all()
    assert np.allclose(vals, np.round(vals, 4))


def test_the_heavier_blended_model_learns_from_fewer_bedrooms(spark, sf0001, monkeypatch):
    """Rows without a bedroom count are not below the limit, so only the other model's training rows hold them."""
    column = parcel_models.tree_features(parcel_models.model_parcels(parcel_models.parcels(spark, sf0001))).index("bedroomcnt")

    class Marker:
        def __init__(self, data, *_):
            self.complete = data.where(vector_to_array("features")[column] == -1).isEmpty()

        def score(self, features):
            return F.lit(float(self.complete))

    monkeypatch.setattr(parcel_models, "validate_regressor", lambda *_: [])
    monkeypatch.setattr(parcel_models, "fit_on_all", Marker)
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "parcels")
    out = parcel_models.valuation_error_blend(spark, sf0001, store=store).toPandas()
    # 0.5944 of the model without such rows, none of the other, and a small least-squares part.
    assert (out["201610"] - 0.5944).abs().median() < 0.1


def test_duplicate_pairs_scores_are_symmetric(spark, sf0001):
    base = sf0001
    out = question_models.duplicate_pairs(spark, base).toPandas().set_index("test_id")
    pairs = spark.read.parquet(f"{base}/question_pairs.parquet")
    assert set(out.index) == {r.id for r in pairs.where("is_duplicate IS NULL").select("id").collect()}
    assert ((out.is_duplicate >= 0) & (out.is_duplicate <= 1)).all()
    # The same table with every pair's questions exchanged gives the same scores.
    work = tempfile.mkdtemp(prefix="swapped-")
    swapped = pairs.select("id", "qid2", "qid1", F.col("question2").alias("question1"),
                           F.col("question1").alias("question2"), "is_duplicate")
    swapped = swapped.select("id", F.col("qid2").alias("qid1"), F.col("qid1").alias("qid2"),
                             "question1", "question2", "is_duplicate")
    swapped.write.parquet(os.path.join(work, "question_pairs.parquet"))
    spark.read.parquet(f"{base}/word_vectors.parquet").write.parquet(os.path.join(work, "word_vectors.parquet"))
    again = question_models.duplicate_pairs(spark, work).toPandas().set_index("test_id")
    joined = out.join(again, rsuffix="_swapped")
    assert np.abs(joined.is_duplicate - joined.is_duplicate_swapped).max() < 1e-6


def test_pair_model_beats_constant_rate_on_holdout(spark, sf001):
    _, _, metrics = question_models.fit_pair_model(spark, sf001)
    assert metrics["log_loss"] < metrics["constant_log_loss"]
    assert 0.0 <= metrics["accuracy"] <= 1.0
