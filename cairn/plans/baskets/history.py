"""Order history: the shared input of every basket job.

History lines are the lines of orders whose ``eval_set`` (trimmed,
lower-cased) is ``prior``. Lines pointing to unknown orders drop out in the
inner join, and exact repeats of a line count once. The join shuffles both
sides by ``order_id``; the de-duplication that follows groups by the line's
columns, which include ``order_id``, so it reuses that partitioning instead of
shuffling again. Long histories are dealt over more partitions than the session's
``spark.sql.shuffle.partitions``, so that a task's share doesn't grow with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources import read_table

#: Order lines that one task handles.
SHARE = 1_000_000
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
ORDER_COLUMNS = ["user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]


def eval_set(col: str = "eval_set") -> Column:
    """``eval_set`` as the jobs compare it: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a normalised ``eval_set``."""
    return read_table(spark, base_dir, "basket_orders").withColumn("eval_set", eval_set())


def dealt(rows: DataFrame, lines: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` so that a task gets about ``SHARE`` of them, if they are as many as ``lines``.

    Where the session's own number of partitions is enough, Spark decides.
    """
    parts = -(-lines.count() // SHARE)
    return rows.repartition(parts, *keys) if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def history_of(lines: DataFrame, orders_df: DataFrame, by_user: bool = False) -> DataFrame:
    """Distinct prior-order lines joined to their order's user and position.

    ``by_user`` keeps a long history's lines of one user together, for what is then grouped by user.
    """
    prior = orders_df.where(F.col("eval_set") == "prior").select("order_id", *ORDER_COLUMNS)
    found = dealt(lines.select(*LINE_COLUMNS), lines, "order_id").join(prior, "order_id").dropDuplicates(LINE_COLUMNS)
    return dealt(found, lines, "user_id") if by_user else found


def history(spark: SparkSession, base_dir: str, by_user: bool = False) -> DataFrame:
    return history_of(read_table(spark, base_dir, "order_lines"), orders(spark, base_dir), by_user)


def targets(orders_df: DataFrame) -> DataFrame:
    """Each user's train or test order."""
    return orders_df.where(F.col("eval_set").isin("train", "test"))


def prior_order_counts(orders_df: DataFrame) -> DataFrame:
    """N: the number of prior orders per user."""
    return (
        orders_df.where(F.col("eval_set") == "prior")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("prior_orders"))
    )
