"""Exact duplicates by sorting contents: equal texts become neighbours and are compared in full."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.tables import settle

#: Leading characters of a text that take part in the splitters. Splitters are sampled on the driver, so they stay short.
HEAD = 16


def content_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Group documents whose normalised texts are equal, and choose the one that stays.

    Returns one row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). ``keep`` is
    ``"smallest"`` or ``"largest"``: which identifier stays.

    The texts are range-partitioned by sampled splitters, sorted (Spark spills
    to disk), and each is compared in full with its neighbour. Only a text whose
    copies would fill more than one range is sorted in several runs; the first
    texts of its runs are then compared in full as well. There are fewer such
    texts than ranges, so what is broadcast about them stays small.

    Null texts count as empty, and empty texts equal each other. A null
    identifier stays only if all identifiers of the group are null. Of rows that
    repeat both text and identifier one is kept. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def best(column: str) -> Column:
        return F.col(column).asc_nulls_last() if keep == "smallest" else F.col(column).desc_nulls_last()

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (normalise(text) if normalise else text).alias("content")).select(
        "id", "content", F.substring("content", 1, HEAD).alias("head"), F.xxhash64("content").alias("tail")
    )
    ranges, total = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count()
    share = F.col("n") * ranges / max(total, 1)
    frequent = rows.groupBy("tail").agg(F.count("*").alias("n")).where((F.col("n") > 1) & (share > 1))
    dealt = rows.join(F.broadcast(frequent.select("tail", F.ceil(share).alias("runs"))), "tail", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("id"), "runs"), F.lit(0))
    )
    run = Window.partitionBy("head", "tail", "part", "content").orderBy(best("id"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.row_number().over(run) == 1
    compared = dealt.repartitionByRange("head", "tail", "part").select(
        "id",
        "part",
        F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"),
        F.first("id").over(whole).alias("winner"),
        F.count(F.lit(1)).over(whole).alias("copies"),
        first.alias("first"),
        F.when(first & F.col("runs").isNotNull(), F.col("content")).alias("again"),
    )
    compared = settle(compared)

    ordered = Window.partitionBy("again").orderBy(best("winner"), "part")
    every = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joined = compared.where("again is not null").select(
        "text_sha256",
        "part",
        F.first("winner").over(every).alias("best"),
        F.sum("copies").over(every).alias("all_copies"),
        (F.row_number().over(ordered) == 1).alias("leads"),
    )
    merged = compared.drop("again").join(F.broadcast(joined), ["text_sha256", "part"], "left")
    in_runs = F.col("leads").isNotNull()
    return merged.select(
        F.col("id").alias(id_col),
        F.when(in_runs, F.col("best")).otherwise(F.col("winner")).alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        (F.col("first") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    Takes what ``content_groups`` takes, except a normalisation.
    """
    kept = content_groups(docs, id_col, text_col, **how).where("kept").select(
        F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_sha256")
    )
    marked = docs.withColumn("_sha256", F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    same = marked["_sha256"].eqNullSafe(kept["_kept_sha256"]) & marked[id_col].eqNullSafe(kept["_kept_id"])
    once = Window.partitionBy("_sha256", id_col).orderBy(F.lit(1))
    stay = marked.join(kept, same, "left_semi").withColumn("_copy", F.row_number().over(once)).where("_copy = 1")
    return stay.select(*[F.col(f"`{c}`") for c in docs.columns])
