"""One job per operator over a folder of tables, ``job(spark, base_dir) -> DataFrame``.

Each job applies its operator to a whole table and reports identifiers,
counts and digests in place of texts, so that results are small to keep and
easy to compare between runs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.alignment import align
from cairn.llm.best_fit import place, token_pieces
from cairn.llm.exact_dedup import content_groups
from cairn.llm.main_text import main_texts
from cairn.llm.mixing import mix
from cairn.llm.near_dedup import near_duplicates
from cairn.llm.packing import pack_documents
from cairn.llm.pseudonyms import pseudonymise
from cairn.llm.tables import read, settle
from cairn.llm.toxicity import fit, scorer
from cairn.llm.vector_search import highest_products
from cairn.llm.warc import archive_round_trip


def vocabulary_path(name: str) -> str:
    """A file of the folder of vocabularies that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the newest, that with the largest ``doc_id``, stays."""
    groups = content_groups(read(spark, base_dir, "documents"), keep="largest")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def sampling_quality(labels: DataFrame) -> DataFrame:
    """Sampling weights from labels: 2 for good documents, 1/2 for poor ones."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).alias("quality"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of sources takes, good documents first."""
    quality = sampling_quality(read(spark, base_dir, "labels"))
    mixed = mix(read(spark, base_dir, "documents"), quality=quality)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each run of a document's tokens lies in sequences of 2,048 tokens, with a checksum of the run."""
    pieces = pack_documents(read(spark, base_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other markup."""
    texts = main_texts(read(spark, base_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every web page's record, as read back from archives that hold each distinct page once."""
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = archive_round_trip(spark, read(spark, base_dir, "pages"), date)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, judged by similar documents of the four fifths of labels that are not held out."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    judge = scorer(docs, fit(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), judge("text").alias("judged"))
    score = F.col("judged.score")
    return scored.select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "judged.evidence"
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word sequences, directly or through others."""
    return near_duplicates(read(spark, base_dir, "documents"), width=3, percent=85)


def pseudonymous_documents(spark: SparkSession, base_dir: str, key: str = "change this key") -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by pseudonyms under ``key``."""
    return pseudonymise(read(spark, base_dir, "documents"), key).select("doc_id", "text", "n_replaced")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    return highest_products(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whole_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies in the fewest sequences of 2,048 tokens, with a checksum of its pieces."""
    pieces = token_pieces(read(spark, base_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"))
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place(settle(summed, "pieces"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document, and how common its links are in the corpus."""
    paths = [vocabulary_path(name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    rows, _ = align(read(spark, base_dir, "documents"), *paths)
    return rows
