"""Submissions are written by a plain call, and follow the input tables."""

import os
import shutil

from cairn.operators.calibration import match_priors


def test_rows_of_zeros_share_equally(spark):
    rows = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.2, 0.8), (3, 0.6, 0.4)], "id int, a double, b double")
    out, _, _ = match_priors(rows, ["a", "b"], {"a": 0.5, "b": 0.5}, rounds=1)
    got = {r.id: (r.a, r.b) for r in out.collect()}
    assert got[1] == (0.5, 0.5) and all(abs(a + b - 1) < 1e-12 for a, b in got.values())
