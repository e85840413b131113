"""Reading tables and settling intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import work_dir

#: Parts into which the rows of one key are dealt, so that no task holds a whole group.
SALTS = 64


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def settle(rows: DataFrame, purpose: str = "settled") -> DataFrame:
    """Compute ``rows`` once, as a Parquet table in the cluster's shared folder, which survives lost executors.

    The table goes when the session's process ends.
    """
    spark = rows.sparkSession
    path = work_dir(spark, purpose)
    rows.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(rows.schema).parquet(path)


def salt(*columns: str | Column) -> Column:
    """A repeatable part number from 0 to ``SALTS - 1`` for a row."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int")


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct rows, chosen by their digest, whatever their order and number of copies.

    Only digests are sorted; the chosen rows stay spread over the tasks.
    """
    digests = rows.select("*", F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).alias("_digest"))
    last = digests.select("_digest").distinct().orderBy("_digest").limit(most).agg(F.max("_digest")).first()[0]
    return digests.where(F.col("_digest") <= F.lit(last)).dropDuplicates(["_digest"]).drop("_digest")
