"""Laws and brute-force checks for jobs and operators without an exact SQL answer."""

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cairn.operators.grouping import group_quantile, mode_by
from cairn.operators.ranking import dense_codes, row_numbers
from cairn.plans.listings import features as listing_features
from cairn.plans.parcels import features as parcel_features, models as parcel_models


def test_row_numbers_with_a_hot_value(spark):
    # A third of the rows share one key; positions must still be 0..n-1 in order.
    rows = [(1, i) for i in range(300)] + [(k, k) for k in range(2, 602)]
    df = spark.createDataFrame(rows, "k int, tie int").repartition(7)
    got = row_numbers(df, ["k", "tie"], out="pos", partitions=5).toPandas().sort_values("pos")
    assert list(got.pos) == list(range(len(rows)))
    want = sorted(rows)
    assert list(zip(got.k, got.tie)) == want


def test_dense_codes_null_first_and_keep(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("",)], "v string")
    first = {r.v: r.code for r in dense_codes(df, "v", out="code", nulls="first").collect()}
    assert first == {None: 0, "": 1, "a": 2, "b": 3}
    keep = {r.v: r.code for r in dense_codes(df, "v", out="code").collect()}
    assert keep == {None: None, "": 0, "a": 1, "b": 2}


def test_group_quantile_matches_pandas(spark):
    rng = np.random.default_rng(1)
    g = np.where(rng.random(900) < 0.4, 0, rng.integers(1, 6, 900))  # group 0 is hot
    v = rng.normal(size=900)
    v[::50] = np.nan  # NaN and null values are skipped
    pdf = pd.DataFrame({"g": g.astype(int), "v": v})
    df = spark.createDataFrame(pdf)
    got = {r.g: r.q for r in group_quantile(df, ["g"], "v", 0.5, out="q").collect()}
    want = pdf.dropna().groupby("g").v.median().to_dict()
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_mode_lowest_on_ties(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (1, 5), (1, 3), (2, 9)], "k int, v int")
    assert {r.k: r.m for r in mode_by(df, ["k"], "v", out="m").collect()} == {1: 3, 2: 9}


def test_parcel_kfold_balanced_seeded(spark, sf001):
    a = parcel_features.parcel_kfold(spark, sf001).toPandas()
    sizes = a.fold.value_counts()
    assert sizes.max() - sizes.min() <= 1
    b = parcel_features.parcel_kfold(spark, sf001, seed=7).toPandas()
    key = ["parcelid", "transactiondate", "logerror"]
    merged = a.merge(b, on=key)
    assert len(merged) == len(a) and (merged.fold_x != merged.fold_y).any()


def _check_approx_bins(values: pd.Series, bins: pd.Series, n_bins: int, rel: float):
    """A bin may differ from the exact-edge bin only near an exact edge's rank; bins are monotone."""
    ok = values.notna()
    v = values[ok].to_numpy()
    b = bins[ok].to_numpy()
    n = len(v)
    order = np.argsort(v, kind="mergesort")
    assert (np.diff(b[order]) >= 0).all()
    sorted_v = v[order]
    exact_edges = [np.quantile(sorted_v, i / n_bins, method="inverted_cdf") for i in range(1, n_bins)]
    exact = np.array([sum(x > e for e in exact_edges) for x in v])
    ranks = np.searchsorted(sorted_v, v, side="left")
    for i in np.nonzero(exact != b)[0]:
        near = min(abs(ranks[i] - j * n / n_bins) for j in range(1, n_bins))
        assert near <= rel * n + 1


def test_price_bins_approx_within_error(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = listing_features.listing_price_bins_approx(spark, base).toPandas()
    src = spark.read.parquet(f"{base}/listings.parquet").select(
        "listing_id", (F.col("price") / F.when(F.col("bedrooms") != 0, F.col("bedrooms"))).alias("pt")
    ).toPandas()
    m = src.merge(got, on="listing_id")
    assert m.price_t_bin.isna().equals(m.pt.isna())
    _check_approx_bins(m.pt, m.price_t_bin, 7, 0.01)


def test_parcel_grid_approx_within_error(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = parcel_features.parcel_grid_approx(spark, base).toPandas()
    src = spark.read.parquet(f"{base}/parcels.parquet").select("parcelid", "longitude", "latitude").toPandas()
    m = src.merge(got, on="parcelid")
    has = m.cell.notna()
    assert has.equals(m.longitude.notna() & m.latitude.notna())
    lon_bin = m.cell.str[0].map(lambda c: ord(c) - 97 if isinstance(c, str) else None)
    _check_approx_bins(m.longitude.where(has), lon_bin.where(has), 20, 0.001)


def test_ols_matches_least_squares(spark, sf001):
    got = parcel_models.parcel_ols_fit(spark, sf001).toPandas().set_index("feature")
    rows = parcel_features.joined_sales(spark, sf001).toPandas()
    feats = [f for f in got.index if f != "intercept"]
    x = rows[feats].astype(float).fillna(-1.0).to_numpy()
    x = np.column_stack([x, np.ones(len(x))])
    beta, *_ = np.linalg.lstsq(x, rows.logerror.to_numpy(), rcond=None)
    fitted = x @ beta
    ours = x @ np.append(got.loc[feats, "coefficient"].to_numpy(), got.loc["intercept", "coefficient"])
    assert np.abs(ours - fitted).max() < 1e-6
    assert got.mae.iloc[0] == pytest.approx(np.abs(rows.logerror - ours).mean(), rel=1e-9)


def test_ols_horizon_differences_are_constant(spark, sf001):
    df = parcel_models.parcel_ols_horizon_scores(spark, sf001).toPandas()
    diffs = df["201712"] - df["201610"]
    assert diffs.max() - diffs.min() < 1e-9
