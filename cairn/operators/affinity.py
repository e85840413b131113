"""Pairs of items that occur together often."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources.stored import settled


def frequent_pairs(baskets: DataFrame, min_support: float) -> DataFrame:
    """Pairs ``a`` < ``b`` that share at least ``min_support`` of all baskets, with how many: ``both``, ``n_a``, ``n_b``, ``n``.

    ``baskets`` has distinct rows of ``basket`` and ``item``. No pair is more
    frequent than its items, so rare items go first. The largest baskets, fewer
    than a pair needs, can't make a pair frequent alone. So all pairs are taken only
    from the other baskets; in the largest, just those are counted that came up there.

    At most as many items are frequent as a mean basket holds, divided by ``min_support``. So
    each task gets them all, and the baskets stay as they are dealt.
    """
    n = baskets.agg(F.count_distinct("basket")).first()[0]
    # The product decides, as rounding the share itself could lose pairs at the limit.
    least = max(math.ceil(round(n * min_support, 9)), 1)
    counts = settled(baskets.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least), "items")
    items = baskets.join(F.broadcast(counts.select("item")), "item")
    lists = settled(items.groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("items")), "baskets")
    sizes = {r.size: r.n for r in lists.groupBy(F.size("items").alias("size")).agg(F.count("*").alias("n")).collect()}
    largest, passed = max(sizes, default=0), 0
    while largest and passed + sizes.get(largest, 0) < least:
        passed, largest = passed + sizes.get(largest, 0), largest - 1
    small, large = lists.where(F.size("items") <= largest), lists.where(F.size("items") > largest)
    firsts = small.select("items", F.posexplode("items").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"))
    pairs = settled(pairs.groupBy("a", "b").agg(F.count("*").alias("both")), "pairs")
    # A pair that even all of the largest baskets can't lift to the limit is out.
    known = pairs.where(F.col("both") >= least - passed)
    held = large.select("basket", F.explode("items").alias("item"))
    inside = known.select("a", "b").join(held.withColumnRenamed("item", "a"), "a").join(held.withColumnRenamed("item", "b"), ["basket", "b"])
    total = known.union(inside.groupBy("a", "b").agg(F.count("*"))).groupBy("a", "b").agg(F.sum("both").alias("both"))
    one = lambda side: counts.select(F.col("item").alias(side), F.col("n").alias(f"n_{side}"))
    return total.where(F.col("both") >= least).join(one("a"), "a").join(one("b"), "b").withColumn("n", F.lit(n))
