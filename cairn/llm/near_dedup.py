"""Near duplicates by b-bit MinHash: candidates from bands, estimates from low bits of minima, links from full sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.components import components
from cairn.llm.shingles import jaccard_counts, mix, shingle_set, text_bytes
from cairn.llm.tables import salt, settle

#: Minima per band, and bands. Two sets of similarity 0.85 share no band once in a million times, of 0.8 once in 20,000.
ROWS, BANDS = 5, 25
HASHES = ROWS * BANDS
#: Low bits that are kept of each minimum. Different minima agree in them once in 16 times, which estimates allow for.
LOW_BITS = 4
#: How far below the limit a pair may be estimated and still be compared in full. A pair at 0.8 is estimated lower once in 10 million times.
MARGIN = 0.25
#: Bits of the bitmap of documents that share a band.
FINE = 2048


def _factors(seed: int, count: int) -> np.ndarray:
    """Odd multipliers, one per hash function."""
    return (np.random.default_rng(seed).integers(0, 1 << 31, count, dtype=np.uint64) * 2 + 1).astype(np.uint32)


_FACTORS = _factors(20240229, HASHES)
_SKETCH = "id long, n long, content binary, bands array<long>, low array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    step = (1 << 19) // HASHES
    for at in range(0, len(high), step):
        np.minimum(least, (high[None, at : at + step] * _FACTORS[:, None]).min(axis=1), out=least)
    return least


def bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of a set's shingles falls on each of ``bits`` places, packed into 64-bit integers.

    Shingles that two sets share fall on the same places, so that their bitmaps
    differ in at most as many bits as there are shingles in only one of the sets.
    """
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """A key per row and band; equal keys mean equal minima in the band."""
    grouped = least.reshape(len(least), BANDS, ROWS).astype(np.uint64)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(least), 1))
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x100000001B3) + grouped[:, :, i])
    return keys.view(np.int64)


def low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of each row's minima, packed: for each bit, two 64-bit integers that hold it for all minima.

    Minima are scrambled first, as their own low bits depend only on those of the shingles.
    """
    scrambled = mix(least.astype(np.uint64))
    bits = np.zeros((len(least), LOW_BITS, 128), np.uint8)
    for i in range(LOW_BITS):
        bits[:, i, :HASHES] = (scrambled >> np.uint64(i)) & np.uint64(1)
    return np.packbits(bits, axis=2, bitorder="little").reshape(len(least), 16 * LOW_BITS).view(np.int64)


def estimated_similarity(left: Column, right: Column) -> Column:
    """The similarity of two sets by the share of minima whose low bits agree, less those that agree by chance."""
    differ = lambda word: reduce(Column.bitwiseOR, [left[i].bitwiseXOR(right[i]) for i in range(word, 2 * LOW_BITS, 2)])
    agree = 1 - (F.bit_count(differ(0)) + F.bit_count(differ(1))) / HASHES
    chance = 2.0**-LOW_BITS
    return (agree - chance) / (1 - chance)


def fine_difference(left: Column, right: Column) -> Column:
    """The number of bits in which two bitmaps differ.

    An array aggregate, since one expression per integer would be too long for the JVM to compile.
    """
    differing = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, n: total + n)


def within_reach(difference: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of ``sizes`` shingles together can be similar enough if at least ``difference`` aren't shared.

    True for every pair with ``100 * intersection >= percent * union``.
    """
    return (100 + percent) * difference <= (100 - percent) * sizes


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Set size, digest of the set, band keys and low bits of the minima of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sets = [shingle_set(text, width) for text in text_bytes(rows.column(1))]
            least = np.stack([minima(s) for s in sets]) if sets else np.empty((0, HASHES), np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(list(band_keys(least)), pa.list_(pa.int64())),
                    pa.array(list(low_bits(least)), pa.list_(pa.int64())),
                ],
                ["id", "n", "content", "bands", "low"],
            )

    return docs.select(id_col, text_col).mapInArrow(run, _SKETCH)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``, and the ``ties`` of ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keep = []
            for x, y in zip(rows.column(3), rows.column(4), strict=True):
                both, either = jaccard_counts(*(np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)))
                keep.append(100 * both >= percent * either)
            yield pa.RecordBatch.from_arrays(rows.columns[:3], ["a", "b", "ties"]).filter(pa.array(keep, pa.bool_()))

    matched = pairs.join(right, "b").join(left, "a").select("a", "b", "ties", "left", "right")
    return settle(matched.mapInArrow(run, "a long, b long, ties long"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar, directly or through others.

    Two documents are linked if ``100 * intersection >= percent * union`` of their
    full sets. Returns one row per row of ``docs``: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest identifier that links lead to) and ``kept``
    (whether it is the document's own).

    Documents with equal sets are linked first, and one stands for all of them.
    The others become candidates by sharing a band of minima. In each band's
    bucket all are compared with its hub, the document that shares most bands
    with others, so that a bucket of any size costs as many comparisons as it has
    members. Then members that aren't linked with the same hub are compared
    with each other. Candidates whose low bits put them far below the limit go, as do
    those that bitmaps of their sets prove to be below it, and full sets confirm every link. Thus a
    link is missed only if it shares no band, is estimated ``MARGIN`` too low, or
    depends on two different shingles with equal hashes.

    Texts with fewer words than ``width`` have one shingle, all their words.
    Null texts, and texts without words, have none and are linked with nothing; so
    are rows without an identifier, which are kept with a null component. Rows
    that repeat an identifier are in one component. Other columns are ignored.
    """
    all_sketches = settle(sketches(docs, id_col, text_col, width), "near-sketches")
    filled = all_sketches.where("n > 0 and id is not null")
    # Equal sets, by parts of each group, so that no task holds all copies of a text.
    rows = filled.select("id", "content", salt("id").alias("part"))
    same = Window.partitionBy("content")
    firsts = rows.groupBy("content", "part").agg(F.min("id").alias("low")).select(
        "content", "part", F.min("low").over(same).alias("first")
    )
    copies = settle(rows.join(firsts, ["content", "part"]).where("id != first").select("id", "content", "first"))

    distinct = filled.join(copies.select("id", "content").hint("merge"), ["id", "content"], "left_anti")
    banded = distinct.select("id", F.explode("bands").alias("key"))
    shared = settle(banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    members = settle(banded.join(shared.hint("merge"), "key").select("key", "id", "size"))
    marks = settle(
        members.groupBy("id").agg(F.sum("size").alias("ties")).hint("merge").join(distinct.select("id", "n", "low", "bands"), "id")
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sets = [shingle_set(text, width) for text in text_bytes(rows.column(1))]
            fine = pa.array([bitmap(s, FINE) for s in sets], pa.list_(pa.int64()))
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), packed, fine], ["id", "shingles", "fine"])

    needed = texts.join(marks.select("id").hint("merge"), "id", "left_semi")
    sets = settle(needed.mapInArrow(full_sets, "id long, shingles binary, fine array<long>"), "near-sets")

    known = members.join(marks.drop("bands"), "id")
    hubs = known.groupBy("key").agg(F.max(F.struct("ties", -F.col("id"), "n", "low")).alias("hub"))
    likely = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent
    alike = lambda left, right: estimated_similarity(F.col(left), F.col(right)) >= percent / 100 - MARGIN
    with_hub = (
        known.join(hubs, "key")
        .withColumn("b", -F.col("hub.col2"))
        .where((F.col("id") != F.col("b")) & likely & alike("low", "hub.low"))
        .select(F.col("id").alias("a"), "b", F.col("hub.ties").alias("ties"))
        .distinct()
    )
    links = _confirm(with_hub, sets, percent)

    # A member's anchor is the best connected document that it is known to be linked with.
    anchors = links.groupBy(F.col("a").alias("id")).agg(F.max(F.struct("ties", "b")).alias("anchor"))
    placed = members.select("key", "id").join(marks.join(anchors, "id", "left"), "id").select(
        "key", "id", "n", "low", "bands", F.greatest(F.struct("ties", F.col("id").alias("b")), "anchor")["b"].alias("anchor")
    )
    placed = settle(placed)
    split = placed.groupBy("key").agg(F.min("anchor").alias("one"), F.max("anchor").alias("other")).where("one != other")
    apart = placed.join(split.select("key"), "key").join(sets.select("id", "fine"), "id")
    left, right = apart.alias("l"), apart.alias("r")
    sizes = F.col("l.n") + F.col("r.n")
    rest = (
        left.join(right, F.col("l.key") == F.col("r.key"))
        .where("l.anchor < r.anchor and l.anchor != r.id and r.anchor != l.id")
        .where(F.least("l.n", "r.n") * 100 >= F.greatest("l.n", "r.n") * percent)
        .where(alike("l.low", "r.low"))
        .where(F.array_intersect("l.bands", "r.bands")[0] == F.col("l.key"))  # in the first bucket that they share
        .where(within_reach(fine_difference(F.col("l.fine"), F.col("r.fine")), sizes, percent))
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"), F.lit(0).cast("long").alias("ties"))
    )
    more = _confirm(rest, sets, percent)

    every = links.select("a", "b").union(more.select("a", "b")).union(copies.select("id", "first"))
    merged = components(every).select(F.col("node").alias("id"), "component")
    component = F.coalesce("component", "id")
    return all_sketches.select("id", "n").join(merged, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
