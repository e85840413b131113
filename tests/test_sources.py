"""Readers, writers and column helpers: exact round trips over small built inputs."""

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.columns import f_beta, fill_missing, offset, patch_value, sanitize_numeric
from cairn.operators.grouping import group_stats
from cairn.sources.readers import read_csv, read_json_table, read_quoted_csv, read_text_pairs, read_word_vectors


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="src-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_csv_declared_schema_columns_and_dates(spark):
    path = _write("parcelid,logerror,transactiondate\n1,0.5,2016-01-02\n2,,2016-12-31\n", "s.csv")
    schema = T.StructType([
        T.StructField("parcelid", T.LongType()), T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.StringType()),
    ])
    df = read_csv(spark, path, schema, columns=["parcelid", "transactiondate"], dates=["transactiondate"])
    assert df.dtypes == [("parcelid", "bigint"), ("transactiondate", "date")]
    rows = sorted(df.collect())
    assert rows[0].transactiondate.isoformat() == "2016-01-02" and rows[1].parcelid == 2


def test_read_text_pairs_quoted_multiline(spark):
    # Made-up question pairs for the test; one field spans two lines, one is empty.
    text = 'id,qid1,qid2,question1,question2,is_duplicate\n' \
           '0,1,2,"What is ""this""?","A line\nbreak",1\n' \
           '1,3,4,"Comma, inside",,0\n'
    df = read_text_pairs(spark, _write(text, "train.csv"), [3, 4, 5], ["q1", "q2", "label"])
    rows = {r.q1: r for r in df.collect()}
    assert rows['What is "this"?'].q2 == "A line\nbreak"
    assert rows["Comma, inside"].q2 == ""


def test_read_json_table_column_layout(spark):
    doc = {"listing_id": {"0": 7, "1": 8}, "price": {"0": 100, "1": 250}, "features": {"0": ["a", "b"], "1": []}}
    path = _write(json.dumps(doc), "train.json")
    schema = T.StructType([
        T.StructField("listing_id", T.LongType()), T.StructField("price", T.LongType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ])
    rows = {r.listing_id: r for r in read_json_table(spark, path, schema).collect()}
    assert rows[7].price == 100 and rows[7].features == ["a", "b"]
    assert rows[8].price == 250 and rows[8].features == []


def test_read_word_vectors_skips_header(spark):
    path = _write("2 3\nhello 0.1 0.2 0.3\nWorld -1 0 1e-3\n", "vectors.txt")
    rows = {r.word: r.vector for r in read_word_vectors(spark, path, dim=3).collect()}
    assert set(rows) == {"hello", "World"}
    assert rows["World"] == pytest.approx([-1.0, 0.0, 0.001])


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), float("inf")), (2, None, float("-inf")), (3, 2.5, 1.0)], "k int, a double, b double"
    )
    out = {r.k: r for r in df.select(
        "k", fill_missing("a", -1.0).alias("fa"), sanitize_numeric("b").alias("sb"),
        patch_value("b", "k", 3, 9.0).alias("pb"), offset("k", 68119576).alias("ok"),
    ).collect()}
    assert out[1].fa == -1.0 and out[2].fa == -1.0 and out[3].fa == 2.5
    assert out[1].sb == 1.7976931348623157e308 and out[2].sb == -1.7976931348623157e308
    assert out[3].pb == 9.0 and out[1].pb == math.inf
    assert out[1].ok == 1 - 68119576
    fb = spark.range(1).select(f_beta(F.lit(2), F.lit(1), F.lit(1)).alias("f1"),
                               f_beta(F.lit(0), F.lit(0), F.lit(0)).alias("z")).first()
    assert fb.f1 == pytest.approx(4 / 6) and fb.z is None


def test_group_stats_names_and_attach(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, 5.0), (None, 7.0)], "u int, x double")
    stats = {r.u: r for r in group_stats(df, ["u"], "x", ["count", "mean", "max"]).collect()}
    assert set(stats) == {1, 2}
    assert stats[1]["_u_mean_by_x"] == 15.0 and stats[1]["_u_count_by_x"] == 2
    attached = group_stats(df, ["u"], "x", ["sum"], attach=True)
    assert attached.count() == 4 and "_u_sum_by_x" in attached.columns


@pytest.mark.parametrize("block", [7, 64, 1 << 20])
def test_quoted_csv_survives_any_cut(spark, block):
    """Records come back whole wherever the file is cut between tasks."""
    # Made-up fields with everything that could break a record.
    fields = ["a\nb", '"\n"', "", "x,y", "\\", '\\"', "\n\n\n", 'say ""', " é\r\n ", "plain"] * 3
    text = "id,value\n" + "".join(f'{i},"{v.replace(chr(34), chr(34) * 2)}"\n' for i, v in enumerate(fields))
    path = _write(text, "pairs.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        rows = read_quoted_csv(spark, path, T.StructType.fromDDL("id int, value string")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.id: r.value or "" for r in rows} == dict(enumerate(fields)) and len(rows) == len(fields)
