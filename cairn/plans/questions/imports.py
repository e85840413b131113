"""Loading question pairs from raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.sources.readers import read_quoted_csv

LABELLED = "id bigint, qid1 bigint, qid2 bigint, question1 string, question2 string, is_duplicate int"
UNLABELLED = "test_id bigint, question1 string, question2 string"


def load_questions(spark: SparkSession, labelled: str, unlabelled: str) -> DataFrame:
    """The pairs of labelled and unlabelled files in one table. Missing questions are empty."""
    known = read_quoted_csv(spark, labelled, StructType.fromDDL(LABELLED))
    unknown = read_quoted_csv(spark, unlabelled, StructType.fromDDL(UNLABELLED)).withColumnRenamed("test_id", "id")
    pairs = known.unionByName(unknown, allowMissingColumns=True)
    return pairs.withColumns({q: F.coalesce(q, F.lit("")) for q in ("question1", "question2")})
