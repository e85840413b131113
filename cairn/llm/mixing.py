"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.tables import settle

WORD = r"[^\x20\x09-\x0D]+"
#: Classes into which each doubling of the sampling key is cut, so that a source's order is cut into many short runs.
CLASSES = 1024


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, share: float = 1.0, most: float = 3.0) -> DataFrame:
    """How much of each source the mix takes.

    ``sizes`` has one row per source with its ``source_size``; ``weight`` is an
    expression over its columns. The sources share ``share`` of the total by
    weight; a source gets at most ``most`` times its size, and the excess goes to
    the others by weight until none is above. Adds ``target``.

    Sources ordered by the level at which they fill up are capped in that order,
    so running sums find the final level without iterating. There is one row per
    source, which is all that the unpartitioned windows see.
    """
    caps = sizes.withColumn("_w", weight.cast("double")).withColumn("_cap", F.col("source_size") * F.lit(most))
    fill = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("_w"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    every = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * F.lit(share)
    zero = F.lit(0.0)
    left = total - F.coalesce(F.sum("_cap").over(before), zero)
    weights = F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), zero)
    level = caps.withColumn("_left", left).withColumn("_level", left / weights)
    full = F.col("_level") * F.col("_w") >= F.col("_cap")
    level = level.withColumn("_full", full)
    # The first source that isn't full has the highest level of those, and it holds for all of them.
    final = F.max(F.when(~F.col("_full"), F.col("_level"))).over(every)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(F.least(final * F.col("_w"), F.col("_cap")))
    return level.withColumn("target", target).drop("_w", "_cap", "_left", "_level", "_full")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    quality: DataFrame | None = None,
    share: float = 1.0,
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document enters a mix of sources.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and
    share ``share`` of all words (see ``source_targets``). A source first takes
    all of its documents as often as its target holds its size. The rest is
    drawn by Efraimidis and Spirakis: each document gets an exponential key
    divided by its quality, and the smallest keys enter until the running sum of
    words is nearest to the target. A document thus enters at most ``most`` times.

    Returns one row per row of ``docs``: ``id_col``, ``size`` (words),
    ``source_size``, ``target``, ``repeats`` and ``taken`` (size times repeats).
    ``quality`` has ``id_col`` and ``quality``, the mean counting where an
    identifier repeats; documents that it lacks, and qualities that are null or not
    positive, count as 1. Reruns agree, as the keys are drawn from ``seed``, the
    identifier and the text. Null texts have no words; a repeated row counts as another
    document. Other columns are ignored.

    No task holds a whole source: keys are cut into classes, whose sums place each
    class in its source's order, and only a class is sorted by row.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(source_col), F.lit("")).alias("name"),
        F.col(source_col).isNull().alias("nameless"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
    )
    good = F.lit(1.0)
    if quality is not None:
        # Texts have been counted by now, so that the join moves a few numbers a row.
        means = quality.groupBy(F.col(id_col).alias("id")).agg(F.avg("quality").alias("quality"))
        rows = rows.join(means, "id", "left")
        good = F.when(F.col("quality") > 0, F.col("quality")).otherwise(good)
    bits = F.shiftrightunsigned("draw", 11).cast("double")
    uniform = (bits + 0.5) / F.lit(float(1 << 53))
    rows = rows.select("id", "name", "nameless", "size", "draw", (-F.log(uniform) / good).alias("key"))
    rows = settle(rows.withColumn("class", F.floor(F.log2("key") * CLASSES)))

    classes = rows.groupBy("nameless", "name", "class").agg(F.sum("size").alias("class_size"))
    sizes = classes.groupBy("nameless", "name").agg(F.sum("class_size").alias("source_size")).withColumn(
        "source", F.when(~F.col("nameless"), F.col("name"))
    )
    place = F.row_number().over(Window.orderBy("nameless", "name"))
    sizes = sizes.withColumn("place", place)
    targets = source_targets(sizes, (F.col("place") - 1) % 3 + 1, share, float(most))
    ahead = Window.partitionBy("nameless", "name").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    placed = classes.withColumn("ahead", F.coalesce(F.sum("class_size").over(ahead), F.lit(0))).join(
        targets.select("nameless", "name", "source_size", "target"), ["nameless", "name"]
    )

    within = Window.partitionBy("nameless", "name", "class").orderBy("key", "id", "draw").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    drawn = (
        rows.join(placed.drop("class_size"), ["nameless", "name", "class"])
        .withColumn("before", F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    enters = (F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest"))
    return drawn.withColumn("repeats", F.col("epochs") + enters.cast("long")).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        "repeats",
        (F.col("size") * F.col("repeats")).alias("taken"),
    )
