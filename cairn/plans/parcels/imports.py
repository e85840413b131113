"""Sales files that arrive one after another and overlap."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.readers import read_csv
from cairn.sources.stored import complete_attempts

SALES = T.StructType([
    T.StructField("parcelid", T.LongType()), T.StructField("logerror", T.DoubleType()), T.StructField("transactiondate", T.DateType()),
])


def stored_sales(spark: SparkSession, store: str) -> DataFrame:
    """All sales of the stored table ``store``, which may not exist yet."""
    loads = complete_attempts(spark, store)
    return spark.read.schema(SALES).parquet(*loads) if loads else spark.createDataFrame([], SALES)


def add_sales(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Load the sales file ``path`` into the stored table ``store``, and return the table.

    Only sales that the table lacks are added, so files may overlap and may be loaded again. Two
    sales are the same if parcel, error and date are; nulls equal each other. Each load writes a folder
    of its own, which counts only once it is complete: a load that was broken off leaves nothing
    behind that is read. Earlier sales are compared, but never written again. Loads into one table must not run at the same time.
    """
    new = read_csv(spark, path, SALES).distinct().alias("new")
    known = stored_sales(spark, store).alias("known")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in SALES.names]
    target = f"{store.rstrip('/')}/load-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    new.join(known, same, "left_anti").write.parquet(target)
    return stored_sales(spark, store)
