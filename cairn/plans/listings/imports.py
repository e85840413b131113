"""Loading listings and other models' predictions from raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.files import prediction_files, read_predictions
from cairn.sources.readers import read_json_table
from cairn.sources.tables import SCHEMAS


def load_listings(spark: SparkSession, training: str, scoring: str) -> DataFrame:
    """The listings of two folders of JSON files laid out by column: with an interest level, and to be scored."""
    schema = SCHEMAS["listings"]
    known = read_json_table(spark, training, schema)
    unknown = read_json_table(spark, scoring, T.StructType([f for f in schema.fields if f.name != "interest_level"]))
    return known.unionByName(unknown.withColumn("interest_level", F.lit(None).cast("string"))).select(*schema.fieldNames())


def load_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """The class probabilities of every submission in ``folder``, tagged by model. Columns are matched by header."""
    schema = T.StructType([f for f in SCHEMAS["listing_submissions"].fields if f.name != "model"])
    return read_predictions(spark, prediction_files(spark, folder), schema).select(*SCHEMAS["listing_submissions"].fieldNames())
