"""Streaming aggregates kept in a results table that every micro-batch refreshes.

A query reads a table's files as a stream with a declared schema, removes
exact repeats with streaming de-duplication (state keyed by the whole row,
spread over tasks by hash), and keeps its aggregate in ``complete`` mode.
Each micro-batch writes the full aggregate to its own folder,
``<results>/epoch-<id>/``; the stream's checkpoint records which epochs are
committed, so a restart resumes from the next epoch and never counts a row
twice. A replayed epoch finds its folder already complete and skips the
write, which makes the sink idempotent. Readers take the newest complete
epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cairn.session import stable_dir
from cairn.sources.stored import complete_attempt, stored_table

#: Bytes of the files that one micro-batch takes.
BATCH_SIZE = 256 * 1024**2
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for a stream's checkpoint and results: under ``cairn.stream.dir`` or the shared work folder."""
    return stable_dir(spark, "cairn.stream.dir", "streams", name, source)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The files of the table at ``path`` as a stream.

    A micro-batch takes ``files_per_batch`` files or, by default, files of
    ``BATCH_SIZE`` together: every batch refreshes all results, so their number must
    follow the amount of data and not the number of files. A table stored as a
    single file is streamed from its folder with a file name filter, since a file
    stream source watches folders.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _epoch_writer(results: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        target = f"{results}/epoch-{epoch_id:012d}"
        stored_table(batch.sparkSession, target, lambda: batch)

    return write


def run_until_caught_up(aggregate: DataFrame, root: str) -> None:
    """Run the streaming ``aggregate`` over everything available now, then stop.

    Unless the session names a state store, the state is kept on disk, since it has every distinct row.
    """
    conf = aggregate.sparkSession.conf
    unset = conf.get(STATE_STORE, None) is None
    if unset:
        conf.set(STATE_STORE, ON_DISK)
    try:
        query = _started(aggregate, root)
    finally:
        if unset:
            conf.unset(STATE_STORE)
    query.awaitTermination()


def _started(aggregate: DataFrame, root: str) -> StreamingQuery:
    return (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(_epoch_writer(f"{root}/results"))
        .trigger(availableNow=True)
        .start()
    )


def latest_result(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest complete epoch of the results table (empty before the first batch)."""
    results = f"{root}/results"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(results)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        epochs = sorted((s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()), reverse=True)
        for epoch in epochs:
            found = complete_attempt(spark, epoch)
            if found:
                return spark.read.schema(schema).parquet(found)
    return spark.createDataFrame([], schema)


def distinct_rows(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Streaming de-duplication of exact repeats over ``columns``."""
    return stream.dropDuplicates(columns)


def _cast(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
