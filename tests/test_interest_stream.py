"""Interest scores of arriving listings: restarts, own rows only, and better than class shares."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from cairn.streaming.interest import listing_interest_stream


def scores(frame):
    return frame.toPandas().set_index("listing_id").sort_index()


def test_scores_do_not_depend_on_arrival_or_restarts(spark, sf001):
    whole = spark.read.parquet(os.path.join(sf001, "listings.parquet"))
    work, state = tempfile.mkdtemp(prefix="listings-"), tempfile.mkdtemp(prefix="interest-")
    table = os.path.join(work, "listings.parquet")
    late = F.col("interest_level").isNull() & (F.col("listing_id") % 3 == 0)
    whole.where(~late).repartition(3).write.parquet(table)
    first = scores(listing_interest_stream(spark, work, state=state))
    kept = spark.read.parquet(f"{state}/model/*").first()
    assert kept.log_loss < kept.share_log_loss

    whole.where(late).repartition(2).write.mode("append").parquet(table)
    both = scores(listing_interest_stream(spark, work, state=state))
    again = scores(listing_interest_stream(spark, work, state=state))
    assert set(both.index) == {r.listing_id for r in whole.where("interest_level IS NULL").collect()}
    assert both.index.is_unique and both.equals(again) and both.loc[first.index].equals(first)
    assert both.min().min() >= 0 and np.abs(both.sum(axis=1) - 1).max() < 1e-9
    assert spark.read.parquet(f"{state}/model/*").count() == 1


def test_odd_and_unlabelled_listings_are_scored(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "listings.parquet"))
    got = scores(listing_interest_stream(spark, odd, state=tempfile.mkdtemp(prefix="interest-")))
    assert len(got) == rows.where("interest_level IS NULL").count() and got.notna().all().all()
    work = tempfile.mkdtemp(prefix="listings-")
    rows.withColumn("interest_level", F.lit(None).cast("string")).write.parquet(os.path.join(work, "listings.parquet"))
    got = scores(listing_interest_stream(spark, work, state=tempfile.mkdtemp(prefix="interest-")))
    assert len(got) == rows.count() and np.allclose(got, 1 / 3)
