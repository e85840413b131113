"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "smallint": "SMALLINT",
    "tinyint": "TINYINT",
    "double": "DOUBLE",
    "float": "FLOAT",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<int>": "INTEGER[]",
    "array<float>": "FLOAT[]",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}


def duck(base_dir: str, sql: str) -> tuple[pd.DataFrame, list[str]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    return rel.df(), types


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else str(x)) for x in r)

    return sorted(rows, key=key)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, base_dir: str, sql: str, tol: float = 1e-9, check_types: bool = True):
    got_pdf = spark_df.toPandas()
    spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    want_pdf, duck_types = duck(base_dir, sql)
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    if check_types:
        mapped = [SPARK_TO_DUCK.get(t, t) for t in spark_types]
        assert mapped == duck_types, (mapped, duck_types)
    got, want = _rows(got_pdf), _rows(want_pdf)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y, tol) for x, y in zip(g, w))]
    assert not bad, bad[:5]
