"""Blend weights against every corner at which the lowest error can lie."""

import itertools
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators.blending import lowest_error_weights
from cairn.plans.parcels.weights import parcel_blend_weights


def lowest_error(actual: np.ndarray, predicted: np.ndarray) -> float:
    """The lowest error of a blend of three models: at a corner of the lines where a row's error or a weight is zero."""
    # The third weight is what the first two leave.
    lines = [(*(p[:2] - p[2]), a - p[2]) for a, p in zip(actual, predicted)] + [(1, 0, 0), (0, 1, 0), (1, 1, 1)]
    best = np.inf
    for (a, b, e), (c, d, f) in itertools.combinations(lines, 2):
        if abs(det := a * d - b * c) > 1e-14:
            x, y = (e * d - b * f) / det, (a * f - e * c) / det
            if min(x, y, 1 - x - y) >= -1e-12:
                best = min(best, np.abs(actual - predicted @ [x, y, 1 - x - y]).mean())
    return best


@pytest.mark.parametrize("seed,scale", [(1, 1.0), (2, 0.05), (3, 1e4)])
def test_weights_reach_the_lowest_error(spark, seed, scale):
    rng = np.random.default_rng(seed)
    truth = rng.standard_t(2, 60) * scale
    predicted = truth[:, None] * [0.5, 0.2, 0.9] + rng.normal(0, scale, (60, 3)) + [0, scale, -scale]
    rows = spark.createDataFrame([(float(a), p.tolist()) for a, p in zip(truth, predicted)], "actual double, predicted array<double>")
    weights, own, error = lowest_error_weights(rows, 3, tolerance=1e-7 * scale)
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-9
    assert np.allclose(own, np.abs(truth[:, None] - predicted).mean(axis=0))
    assert error == pytest.approx(np.abs(truth - predicted @ weights).mean())
    assert -1e-12 * scale <= error - lowest_error(truth, predicted) <= 1e-7 * scale


def test_equal_models_share_their_weight(spark):
    rows = spark.createDataFrame([(1.0, [1.0, 1.0, 3.0]), (2.0, [2.0, 2.0, 0.0])], "actual double, predicted array<double>")
    weights, _, error = lowest_error_weights(rows, 3)
    assert error < 1e-7 and weights[2] < 1e-6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_blend_is_no_worse_than_any_model(spark, request, folder):
    got = parcel_blend_weights(spark, request.getfixturevalue(folder)).toPandas()
    assert "constant" in set(got.model) and got.model.is_unique
    assert (got.blend_mae <= got.own_mae + 1e-6).all() and abs(got.weight.sum() - 1) < 1e-9


def test_without_counted_sales_there_are_no_rows(spark, sf0001):
    work = tempfile.mkdtemp(prefix="blend-")
    for name in ("parcel_sales", "parcel_submissions"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        rows = rows.withColumn("logerror", F.lit(float("nan"))) if name == "parcel_sales" else rows
        rows.write.parquet(os.path.join(work, f"{name}.parquet"))
    assert parcel_blend_weights(spark, work).isEmpty()
