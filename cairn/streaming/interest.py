"""Interest in new listings as they arrive, told by a model that was trained and stored before."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.boosting import Booster, Boosting, Tree, boost
from cairn.operators.models import assemble
from cairn.plans.listings.encodings import LEVELS
from cairn.plans.listings.features import basic_columns, calendar_columns, geo_columns, listings, median_point
from cairn.plans.listings.text import tag_terms, top_terms
from cairn.sources import SCHEMAS, table_path
from cairn.sources.stored import stored_table
from cairn.streaming.incremental import read_stream, stream_dir

log = logging.getLogger(__name__)

#: What a listing's own row tells, so that a score needs no other listing.
NUMBERS = [
    "bathrooms", "bedrooms", "price", "latitude", "longitude", "price_t", "room_sum", "halfbr", "chars", "words",
    "exclaim", "num_lines", "num_email", "upper_case", "upper_percent", "address_distance", "num_photos", "num_features",
    "nophoto", "elevator", "month", "weekday", "distance", "distance_manhattan", "distance_brooklyn", "distance_bronx",
    "distance_queens", "distance_staten",
]
SCORES = "listing_id bigint, high double, medium double, low double"


def row_features(rows: DataFrame, centre: Sequence[float | None], vocabulary: Sequence[str]) -> DataFrame:
    """Each listing's ``features``: a vector of its own values and its counts of the tags in ``vocabulary``."""
    given = [c for c in NUMBERS if c in rows.columns]
    wide = rows.select(
        "listing_id", "interest_level", *given, tag_terms().alias("terms"),
        *basic_columns(), *calendar_columns(F.col("created")), *geo_columns(*centre),
    )
    wide = assemble(wide, NUMBERS, out="numbers")
    if not vocabulary:
        return wide.withColumnRenamed("numbers", "features")
    counted = CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol="terms", outputCol="tags").transform(wide)
    return VectorAssembler(inputCols=["numbers", "tags"], outputCol="features", handleInvalid="keep").transform(counted)


@dataclass
class InterestModel:
    """A booster with the fitted values that its features need."""

    booster: Booster
    centre: Sequence[float | None]
    vocabulary: Sequence[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """The three probabilities of each listing; ``rows`` may be a stream."""
        p = self.booster.score(F.col("features"))
        scored = row_features(rows, self.centre, self.vocabulary).select("listing_id", p.alias("p"))
        return scored.select("listing_id", *[F.col("p")[LEVELS.index(c)].alias(c) for c in ("high", "medium", "low")])

    def to_json(self) -> str:
        trees = [[{k: getattr(t, k).tolist() for k in ("feature", "limit", "value")} for t in layer] for layer in self.booster.trees]
        return json.dumps(
            {"start": self.booster.start.tolist(), "depth": self.booster.depth, "trees": trees,
             "centre": list(self.centre), "vocabulary": list(self.vocabulary)}
        )

    @classmethod
    def from_json(cls, text: str) -> InterestModel:
        kept = json.loads(text)
        no_bins = np.empty(0, np.int64)  # only training needs them
        trees = [
            [Tree(np.array(t["feature"], np.int64), no_bins, np.array(t["limit"]), np.array(t["value"])) for t in layer]
            for layer in kept["trees"]
        ]
        return cls(Booster(np.array(kept["start"]), True, kept["depth"], trees), kept["centre"], kept["vocabulary"])


def train_interest(rows: DataFrame, settings: Boosting) -> tuple[InterestModel, float | None, float | None]:
    """A model of labelled listings, its log loss on held-out ones, and that of always telling the others' class shares.

    A fifth of the listings, chosen by their identifier, is held out to find the number of
    rounds and both losses; the model that is returned then learns from all. The losses
    are None if either part is empty.
    """
    known = rows.where(F.col("interest_level").isin(LEVELS))
    centre = median_point(known.select("latitude", "longitude"))
    vocabulary = [r.term for r in top_terms(known.select(F.explode(tag_terms()).alias("term")), 100).collect()]
    level = (F.array_position(F.lit(LEVELS), F.col("interest_level")) - 1).alias("level")
    fold = F.pmod(F.xxhash64("listing_id"), F.lit(5)).cast("int").alias("fold")
    training = row_features(known, centre, vocabulary).select("features", level, fold)
    fitted = boost(training, "level", settings, len(LEVELS), [0, None], "fold")
    trial, final = fitted[0], fitted[None]
    if trial.losses:
        del final.trees[trial.best_round :]
    counts = {(r.out, r.level): r.n for r in known.groupBy((fold == 0).alias("out"), level).agg(F.count("*").alias("n")).collect()}
    held, others = ({k: n for (out, k), n in counts.items() if out == part} for part in (True, False))
    by_shares = None
    if held and others:
        share = lambda k: max(others.get(k, 0) / sum(others.values()), 1e-15)
        by_shares = -sum(n * math.log(share(k)) for k, n in held.items()) / sum(held.values())
    return InterestModel(final, centre, vocabulary), min(trial.losses, default=None) if others else None, by_shares


def stored_interest_model(spark: SparkSession, base_dir: str, path: str, settings: Boosting | None = None) -> InterestModel:
    """The model stored at ``path``; trained on the labelled listings first if there is none."""

    def build() -> DataFrame:
        model, loss, by_shares = train_interest(listings(spark, base_dir), settings or Boosting(rounds=40, depth=4, rate=0.2, patience=10))
        return spark.createDataFrame([(model.to_json(), loss, by_shares)], "model string, log_loss double, share_log_loss double")

    kept = stored_table(spark, path, build).first()
    log.info("log loss on held-out listings %s, by class shares %s", kept.log_loss, kept.share_log_loss)
    return InterestModel.from_json(kept.model)


def listing_interest_stream(spark: SparkSession, base_dir: str, state: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Interest probabilities of listings without a level, scored in batches as their files arrive.

    The model is trained on the first run and stored; later runs score with it as it
    is. A score depends on the model and the listing's own row alone. Every batch adds its scores
    to a results table, whose log of batches and the stream's checkpoint see to it that
    a restart neither misses a listing nor scores one twice.
    """
    source = table_path(base_dir, "listings")
    root = state or stream_dir(spark, "listing_interest", source)
    model = stored_interest_model(spark, base_dir, f"{root}/model")
    arriving = read_stream(spark, source, SCHEMAS["listings"], files_per_batch).where(F.col("interest_level").isNull())
    query = (
        model.score(arriving)
        .writeStream.format("parquet")
        .option("path", f"{root}/scores")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SCORES).parquet(f"{root}/scores")
