"""Products that are due to be bought again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.plans.baskets.history import orders, targets
from cairn.sources import read_table


def dated(orders_df: DataFrame) -> DataFrame:
    """Orders with their ``day``, counted from the user's first; missing gaps count as none."""
    gap = F.col("days_since_prior_order").cast("double")
    known = F.when(gap.isNotNull() & ~F.isnan(gap) & (F.abs(gap) < float("inf")), gap).otherwise(0.0)
    so_far = Window.partitionBy("user_id").orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    return orders_df.withColumn("day", F.sum(known).over(so_far))


def basket_due_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each target order, the products that its user bought at least twice, and whether each is due again.

    A product is due when as many days have passed since its last purchase as
    usually lie between two: the median over the user's own purchases of it.
    """
    all_orders = dated(orders(spark, base_dir))
    prior = all_orders.where(F.col("eval_set") == "prior").select("order_id", "user_id", "order_number", "day")
    bought = read_table(spark, base_dir, "order_lines").select("order_id", "product_id").join(prior, "order_id")
    # A user has few orders, which bounds the set; it also drops repeated lines.
    visits = F.sort_array(F.collect_set(F.struct("order_number", "order_id", "day")))["day"]
    days = bought.groupBy("user_id", "product_id").agg(visits.alias("days")).withColumn("purchases", F.size("days"))
    n = F.col("purchases") - 1
    gaps = F.zip_with(F.slice("days", 2, n), F.slice("days", 1, n), lambda later, earlier: later - earlier)
    again = days.where("purchases > 1").withColumn("gaps", F.sort_array(gaps))
    at = lambda i: F.get("gaps", F.floor(i).cast("int"))
    rhythm = again.select(
        "user_id", "product_id", F.col("purchases").cast("long").alias("purchases"),
        ((at((n - 1) / 2) + at(n / 2)) / 2).alias("usual_gap"), F.element_at("days", -1).alias("last_day"),
    )
    since = F.col("day") - F.col("last_day")
    return targets(all_orders).select("order_id", "user_id", "day").join(rhythm, "user_id").select(
        "order_id", "product_id", "purchases", "usual_gap", since.alias("days_since"), (since >= F.col("usual_gap")).alias("due")
    )
