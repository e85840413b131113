"""A training corpus from crawled documents: filtering, de-duplication, mixing and packing.

Each stage takes the session, the documents that its predecessor kept, and the
folder of tables, and returns the documents that it keeps, with the columns of
``documents``. The last returns the packed sequences' pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.exact_dedup import drop_copies
from cairn.llm.mixing import mix
from cairn.llm.near_dedup import near_duplicates
from cairn.llm.packing import pack_documents
from cairn.llm.queries import sampling_quality, vocabulary_path
from cairn.llm.tables import read, settle
from cairn.llm.toxicity import fit, scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled toxic. Null and empty texts stay."""
    judge = scorer(docs, fit(docs, read(spark, base_dir, "labels")), evidence=0)
    return docs.where(judge("text")["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text, that with the smallest identifier."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that each source has its share of the mix. Documents without words go."""
    quality = sampling_quality(read(spark, base_dir, "labels")).withColumnRenamed("doc_id", "_row")
    # Texts tell apart the documents without an identifier.
    rows = docs.withColumn("_row", F.coalesce("doc_id", F.xxhash64("text")))
    taken = mix(rows, id_col="_row", quality=quality).groupBy("_row").agg(F.max("repeats").alias("_repeats"))
    taken = taken.where("_repeats > 0").hint("merge")
    repeated = rows.join(taken, "_row").withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_repeats"))))
    return repeated.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored in the shared folder for the next."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
