"""Loading order history from raw CSV files, with checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.baskets.history import LINE_COLUMNS
from cairn.session import work_dir
from cairn.sources.readers import read_csv
from cairn.sources.tables import SCHEMAS

OUTCOMES = ["accepted", "repeated", "unknown_order", "unknown_product"]


def checked_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct line with its ``outcome`` and the number of its ``copies``.

    Of equal lines one is judged by its order and product, and the others are
    repeated: a line with both gives two rows.
    """
    known = lambda table, key, name: table.select(key).distinct().withColumn(name, F.lit(True))
    judged = (
        lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .join(known(orders, "order_id", "_order"), "order_id", "left")
        .join(known(products, "product_id", "_product"), "product_id", "left")
    )
    outcome = F.when(F.col("_order").isNull(), "unknown_order").when(F.col("_product").isNull(), "unknown_product")
    results = F.array(
        F.struct(outcome.otherwise("accepted").alias("outcome"), F.lit(1).cast("long").alias("copies")),
        F.struct(F.lit("repeated").alias("outcome"), (F.col("copies") - 1).alias("copies")),
    )
    split = judged.select(*LINE_COLUMNS, F.explode(results).alias("_r"))
    return split.select(*LINE_COLUMNS, "_r.*").where("copies > 0")


def load_history(spark: SparkSession, raw: dict[str, str], folder: str | None = None) -> DataFrame:
    """Load the CSV files of ``raw`` (paths of basket_orders, order_lines and products) and count each outcome.

    Sound lines go to the table ``accepted`` in ``folder`` (a fresh one in the
    shared work folder by default), all others to ``quarantine`` with their
    outcome and number of copies. Returns one row per outcome: its lines, and the
    orders among them.
    """
    tables = {name: read_csv(spark, raw[name], SCHEMAS[name]) for name in ("order_lines", "basket_orders", "products")}
    folder = folder or work_dir(spark, "history")
    checked = checked_lines(*tables.values())
    checked.write.partitionBy("outcome").parquet(f"{folder}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{folder}/checked")
    stored.where("outcome = 'accepted'").select(*LINE_COLUMNS).write.parquet(f"{folder}/accepted")
    stored.where("outcome != 'accepted'").write.parquet(f"{folder}/quarantine")
    counts = stored.groupBy("outcome").agg(F.sum("copies").alias("lines"), F.count_distinct("order_id").alias("orders"))
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(counts, "outcome", "left").select(
        "outcome", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "orders")]
    )
