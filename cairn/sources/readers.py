"""Readers for the raw formats the jobs start from: header CSV, quoted text
pairs, column-oriented JSON tables and word-vector text files.

All readers take declared schemas where the layout allows, so no pass over
the data is spent on inference and narrow types survive.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
    dates: Sequence[str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Header CSV with a declared schema (or inferred types), an optional column subset,
    and named columns parsed as dates."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    for c in dates:
        df = df.withColumn(c, F.to_date(F.col(c), date_format) if date_format else F.to_date(F.col(c)))
    return df.select(*columns) if columns else df


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """UTF-8 CSV with a header, whose quoted fields may hold line breaks, commas and doubled quotes.

    Many tasks read one file, each a block of it: a line lies within a quoted
    field if the number of quotes before it in the file is odd. Each block's
    quotes are counted, the counts summed up over the file's blocks, and lines
    joined to the line on which their record began. Backslashes are ordinary
    characters. Columns are taken by position with the types of ``schema``;
    empty fields are null, quoted or not.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    in_block = Window.partitionBy("file", "block").orderBy("id")
    lines = lines.select(
        "value", "file", "block", F.row_number().over(in_block).alias("line"),
        F.coalesce(F.sum(quotes).over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        quotes.alias("quotes"),
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Which lines begin a record depends only on whether the quotes of earlier blocks are even. Both answers are kept.
    starts = [F.max(F.when(F.col("before") % 2 == odd, F.struct("block", "line"))).alias(f"start{odd}") for odd in (0, 1)]
    blocks = lines.groupBy(F.col("file").alias("_file"), F.col("block").alias("_block")).agg(F.sum("quotes").alias("_n"), *starts)
    blocks = blocks.withColumn("_odd", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("_odd") == 0, F.col("start0")).otherwise(F.col("start1"))
    blocks = blocks.select("_file", "_block", "_odd", F.last(begun, ignorenulls=True).over(earlier).alias("_open"))
    found = lines.join(blocks, (F.col("file") == F.col("_file")) & (F.col("block") == F.col("_block")))
    begins = (F.col("before") + F.col("_odd")) % 2 == 0
    here = F.last(F.when(begins, F.struct("block", "line")), ignorenulls=True).over(
        Window.partitionBy("file", "block").orderBy("line")
    )
    parts = found.select("file", "value", "block", "line", F.coalesce(here, F.col("_open")).alias("start"))
    whole = parts.groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    record = F.regexp_replace(F.array_join(F.transform("lines", lambda x: x["value"]), "\n"), r"\r\z", "")
    options = {
        "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"
    }
    header = (F.col("start.block") == 0) & (F.col("start.line") == 1)
    rows = whole.where(~header).select(record.alias("record")).where("record != ''")
    return rows.select(F.from_csv("record", schema.simpleString()[len("struct<") : -1].replace(":", " "), options).alias("r")).select("r.*")


def read_text_pairs(
    spark: SparkSession, path: str, positions: Sequence[int], names: Sequence[str]
) -> DataFrame:
    """Fields of a quoted CSV (:func:`read_quoted_csv`), picked by position, as text. Missing text becomes ''."""
    width = len(spark.read.option("header", "true").csv(path).columns)
    raw = read_quoted_csv(spark, path, T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)]))
    return raw.select(*[F.coalesce(F.col(f"c{p}"), F.lit("")).alias(n) for p, n in zip(positions, names)])


_GAP = re.compile(r"[\s:,]*")


def _cells(text: str) -> Iterator[tuple[str, str, str]]:
    """Column, row label and value (as JSON) of every cell of a column-oriented table, one after another."""
    decode, at = json.JSONDecoder().raw_decode, text.index("{") + 1
    while text[at := _GAP.match(text, at).end()] != "}":
        column, at = decode(text, at)
        at = _GAP.match(text, at).end() + 1
        while text[at := _GAP.match(text, at).end()] != "}":
            label, at = decode(text, at)
            start = _GAP.match(text, at).end()
            _, at = decode(text, start)
            yield column, label, text[start:at]
        at += 1


def _cell_batches(columns: Sequence[str], size: int = 20_000) -> Callable:
    schema = pa.schema([(n, pa.string()) for n in ("file", "label", "cell")])
    names = {c: json.dumps(c) + ":" for c in columns}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file, waiting = batch.column(0)[row].as_py(), []
                for column, label, value in _cells(str(batch.column(1)[row].as_buffer(), "utf-8")):
                    if column in names:
                        waiting.append((file, label, names[column] + value))
                    if len(waiting) == size:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*waiting)], schema=schema)
                        waiting = []
                if waiting:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*waiting)], schema=schema)

    return run


def read_json_table(spark: SparkSession, path: str, schema: T.StructType, label: str = "row") -> DataFrame:
    """Column-oriented JSON tables (``{"column": {"row label": value, ...}, ...}``), one per file below ``path``.

    A file is read by one task, which passes on cell after cell without
    building the table; the cells of a row meet in a grouping by file and label.
    So the time grows with the file's size, and columns and labels may come in
    any order. Cells that are missing are null. Times without a zone may be
    written as Spark writes them as text. Prefer JSON Lines (one object per
    row) for large tables: a file of this layout can't be split.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    cells = files.mapInArrow(_cell_batches(schema.fieldNames()), "file string, label string, cell string")
    rows = cells.groupBy("file", "label").agg(F.collect_list("cell").alias("cells"))
    local = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    plain = T.StructType([T.StructField(f.name, T.StringType() if f.name in local else f.dataType) for f in schema.fields])
    parsed = rows.select(
        F.col("label").alias(label), F.from_json(F.concat(F.lit("{"), F.array_join("cells", ","), F.lit("}")), plain).alias("r")
    )
    return parsed.select(label, *[F.col(f"r.{f.name}").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_word_vectors(spark: SparkSession, path: str, dim: int = 300) -> DataFrame:
    """Text word vectors: one word per line followed by ``dim`` numbers, separated by spaces.

    Lines with another number of values (such as a header line) are skipped.
    """
    parts = spark.read.text(path).select(F.split(F.trim("value"), " ").alias("p"))
    return parts.where(F.size("p") == dim + 1).select(
        F.col("p")[0].alias("word"),
        F.transform(F.slice("p", 2, dim), lambda x: x.cast("float")).alias("vector"),
    )
