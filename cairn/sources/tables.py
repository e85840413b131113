"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps narrow types (short, byte, float),
skips schema inference, and lets the Parquet scan prune columns and push
filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()
_D, _F, _STR = T.DoubleType(), T.FloatType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", _I), ("product_name", _STR), ("aisle_id", _S), ("department_id", _S)
    ),
    "basket_orders": _schema(
        ("order_id", _L), ("user_id", _L), ("eval_set", _STR), ("order_number", _S),
        ("order_dow", _B), ("order_hour_of_day", _B), ("days_since_prior_order", _F),
    ),
    "order_lines": _schema(
        ("order_id", _L), ("product_id", _I), ("add_to_cart_order", _S), ("reordered", _B)
    ),
    "basket_scores": _schema(("order_id", _L), ("product_id", _I), ("prediction", _D)),
    "listings": _schema(
        ("listing_id", _L), ("bathrooms", _D), ("bedrooms", _I), ("price", _L),
        ("latitude", _D), ("longitude", _D), ("created", T.TimestampNTZType()),
        ("description", _STR), ("features", T.ArrayType(_STR)), ("photos", T.ArrayType(_STR)),
        ("street_address", _STR), ("display_address", _STR), ("manager_id", _STR),
        ("building_id", _STR), ("interest_level", _STR),
    ),
    "listing_images": _schema(("listing_id", _L), ("time_stamp", _L)),
    "listing_submissions": _schema(
        ("model", _STR), ("listing_id", _L), ("high", _D), ("medium", _D), ("low", _D)
    ),
    "parcels": _schema(
        ("parcelid", _L), ("bedroomcnt", _F), ("bathroomcnt", _F), ("latitude", _F),
        ("longitude", _F), ("regionidcity", _F), ("yearbuilt", _F), ("fireplacecnt", _F),
        ("calculatedfinishedsquarefeet", _F), ("lotsizesquarefeet", _F), ("garagecarcnt", _F),
        ("taxamount", _F), ("hashottuborspa", _STR), ("fireplaceflag", _STR),
        ("taxdelinquencyflag", _STR), ("rawcensustractandblock", _STR),
        ("propertyzoningdesc", _STR), ("propertycountylandusecode", _STR),
    ),
    "parcel_sales": _schema(("parcelid", _L), ("logerror", _D), ("transactiondate", T.DateType())),
    "parcel_submissions": _schema(
        ("model", _STR), ("parcelid", _L), ("m201610", _D), ("m201611", _D), ("m201612", _D),
        ("m201710", _D), ("m201711", _D), ("m201712", _D),
    ),
    "question_pairs": _schema(
        ("id", _L), ("qid1", _L), ("qid2", _L), ("question1", _STR), ("question2", _STR),
        ("is_duplicate", _B),
    ),
    "word_vectors": _schema(("word", _STR), ("vector", T.ArrayType(_F))),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
