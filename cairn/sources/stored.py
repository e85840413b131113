"""A table that is built once, stored, and reused on later runs.

Each build writes a fresh attempt folder under the table's folder. Spark's
file commit protocol writes ``_SUCCESS`` only after every task's output is
committed, so an attempt without it is incomplete and is never read; a later
run simply builds a new attempt. Nothing is deleted or renamed, so a stopped
run cannot damage a table another run is reading.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cairn.session import stable_dir, work_dir
from cairn.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_attempts(spark: SparkSession, path: str) -> list[str]:
    """The folders under ``path`` that hold a ``_SUCCESS`` marker, the newest first."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    attempts = sorted((st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory()), reverse=True)
    return [a for a in attempts if fs.exists(_fs(spark, a + "/_SUCCESS")[1])]


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest complete attempt under ``path``."""
    return next(iter(complete_attempts(spark, path)), None)


def stored_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the stored table at ``path``, or build, store and read it."""
    found = complete_attempt(spark, path)
    if found is None:
        found = f"{path.rstrip('/')}/attempt-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        build().write.mode("errorifexists").parquet(found)
    return spark.read.parquet(found)


def settled(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once, as a table in the shared work folder that goes when the process ends."""
    spark = rows.sparkSession
    path = work_dir(spark, purpose)
    rows.write.parquet(path)
    fs, folder = _fs(spark, path)
    fs.deleteOnExit(folder)
    return spark.read.schema(rows.schema).parquet(path)


def default_store(spark: SparkSession, name: str, source: str) -> str:
    """A store folder for ``name`` built from ``source``: under ``cairn.store.dir`` or the shared work folder."""
    return stable_dir(spark, "cairn.store.dir", "store", name, source)


def input_state(spark: SparkSession, base_dir: str, names: Sequence[str]) -> str:
    """Names, sizes and times of the tables' files: differs as soon as an input table does."""
    state = []
    for name in names:
        fs, path = _fs(spark, table_path(base_dir, name))
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            state.append(f"{file.getPath().toString()}:{file.getLen()}:{file.getModificationTime()}")
    return "|".join(sorted(state))
