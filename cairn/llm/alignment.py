"""How the tokens of two tokenizers correspond, document by document and over the corpus.

Tokens of both are laid over the same bytes. Two tokens whose bytes overlap are
linked. For each pair of ids, an inverted list says which documents hold it linked:
bitmaps over the documents of a chunk, of which only bytes other than 0 are kept. One
bitmap for each binary digit of the number of links adds how often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.packing import encoding
from cairn.llm.tables import settle

#: Bytes of text whose documents share a chunk's bitmaps, and the most documents of a chunk (a bitmap's bytes have 16-bit numbers).
CHUNK_BYTES, CHUNK_DOCS = 4 << 20, 1 << 16
#: What follows a token in the text of groups: another of its group, the other tokenizer's tokens, the next group.
MARKS = np.array([",", "|", ";"])
COLUMNS = {
    "chunk": pa.int64(), "doc": pa.int32(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
    "n_links": pa.int64(), "groups_sha256": pa.string(), "a": pa.int32(), "b": pa.int32(), "docs": pa.int64(),
    "posting": pa.binary(),
}
SCHEMA = (
    "chunk long, doc int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a int, b int, docs long, posting binary"
)


class Tokens:
    """A tokenizer, with the bytes of each of its tokens."""

    def __init__(self, encode, names: list[bytes]):
        self.encode, self.names = encode, names
        self.lengths = np.array([len(n) for n in names])
        self.marked = np.array([f"{i}{mark}" for i in range(len(names)) for mark in MARKS], object)

    def covering(self, text: str, whole: bytes) -> list[int] | None:
        """The ids of ``text``, unless their bytes differ from ``whole``."""
        ids = self.encode(text)
        return ids if b"".join([self.names[i] for i in ids]) == whole else None


@lru_cache(maxsize=1)
def tokenizers(ranks_path: str, pieces_path: str) -> tuple[Tokens, Tokens]:
    """The byte-pair encoding of ``ranks_path``, and the model of ``pieces_path``, which puts a space before the text."""
    ranks = encoding(ranks_path)
    first = Tokens(ranks.encode_ordinary, [ranks.decode_single_token_bytes(i) for i in range(ranks.n_vocab)])
    model = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    names = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        names.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return first, Tokens(lambda text: model.encode(text, num_threads=1), names)


def _postings(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct ``pairs``, the documents that hold each, and its bitmaps.

    An entry of a bitmap is a 32-bit number: binary digit of the number of links
    (5 bits), number of the byte (13 bits), the byte (8 bits).
    """
    pairs, docs = np.divmod(np.sort(pairs * CHUNK_DOCS + docs), CHUNK_DOCS)
    first = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]) | (docs[1:] != docs[:-1])])
    links = np.diff(np.r_[first, len(pairs)])
    pairs, docs = pairs[first], docs[first]
    names, starts, held = np.unique(pairs, return_index=True, return_counts=True)
    number = np.repeat(np.arange(len(names)), held)
    entries = []
    for digit in range(int(links.max()).bit_length()):
        chosen = (links >> digit) & 1 == 1
        key = (number[chosen] << 18) | (digit << 13) | (docs[chosen] >> 3)
        heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])[: len(key)]
        if len(key):
            entries.append((key[heads] << 8) | np.bitwise_or.reduceat(1 << (docs[chosen] & 7), heads))
    entries = np.sort(np.concatenate(entries))
    ends = np.searchsorted(entries >> 26, np.arange(len(names) + 1)) * 4
    data = (entries & 0x3FFFFFF).astype("<u4")
    return names, held, pa.Array.from_buffers(
        pa.binary(), len(names), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
    )


def _digests(a: Tokens, b: Tokens, ids: list[np.ndarray], counts: list[np.ndarray], groups: list[np.ndarray]) -> list[str]:
    """Each document's digest of its groups, written as ``a1,a2|b1;a3|b2,b3``."""
    numbers = np.arange(len(ids[0])), np.arange(len(ids[1]))
    marks = [np.where(np.r_[g[1:] != g[:-1], True][: len(g)], last, 0) for g, last in zip(groups, (1, 2), strict=True)]
    # A group's tokens of the first tokenizer precede those of the second.
    places = numbers[0] + np.searchsorted(groups[1], groups[0]), numbers[1] + np.searchsorted(groups[0], groups[1], "right")
    merged = np.empty(len(ids[0]) + len(ids[1]), object)
    for side, place, tokens, mark in zip((a, b), places, ids, marks, strict=True):
        merged[place] = side.marked[tokens * len(MARKS) + mark]
    merged, out, at = merged.tolist(), [], 0
    for n in (counts[0] + counts[1]).tolist():
        out.append(hashlib.sha256("".join(merged[at : at + n])[:-1].encode()).hexdigest() if n else "")
        at += n
    return out


def _align(texts: list[str | None], a: Tokens, b: Tokens, chunk: int) -> Iterator[pa.RecordBatch]:
    ids: tuple[list[int], list[int]] = ([], [])
    counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts):
        if not text:
            continue
        whole = b" " + text.encode()
        first = a.covering(" " + text, whole)
        second = first and b.covering(text, whole)
        if second:
            for side, found in enumerate((first, second)):
                ids[side].extend(found)
                counts[side, row] = len(found)
    tokens = [np.array(i, np.int64) for i in ids]
    ends = [np.cumsum(side.lengths[t]) for side, t in zip((a, b), tokens, strict=True)]
    common = np.intersect1d(*ends, assume_unique=True)
    groups = [np.searchsorted(common, e) for e in ends]
    docs_of = [np.repeat(np.arange(len(texts)), c) for c in counts]
    # Between two neighbouring ends, of whichever tokenizer, one token of each overlaps.
    cuts = np.union1d(*ends)
    linked = [np.searchsorted(e, cuts) for e in ends]
    docs = docs_of[0][linked[0]]
    n_groups = np.bincount(docs_of[0][np.searchsorted(ends[0], common)], minlength=len(texts))

    def rows(count: int, **columns) -> pa.RecordBatch:
        filled = columns | {"chunk": np.full(count, chunk)}
        return pa.RecordBatch.from_arrays(
            [pa.array(filled[n]).cast(k) if n in filled else pa.nulls(count, k) for n, k in COLUMNS.items()],
            names=list(COLUMNS),
        )

    yield rows(
        len(texts), doc=np.arange(len(texts)), n_a=counts[0], n_b=counts[1], n_groups=n_groups,
        n_links=np.bincount(docs, minlength=len(texts)), groups_sha256=_digests(a, b, tokens, counts, groups),
    )
    if len(cuts):
        names, held, posting = _postings(tokens[0][linked[0]] * len(b.names) + tokens[1][linked[1]], docs)
        yield rows(len(names), a=names // len(b.names), b=names % len(b.names), docs=held, posting=posting)


def _scores(chunk: pa.Table) -> pa.Table:
    """Adds up each document's links by the postings of its chunk."""
    postings = chunk["posting"].to_pylist()
    sizes = np.array([len(p) // 4 for p in postings])
    entries = np.frombuffer(b"".join(postings), "<u4").astype(np.int64)
    links, byte = 1 << (entries >> 21), entries & 0xFF
    weights = [links * np.repeat(chunk[c].to_numpy(), sizes) for c in ("best", "count")]
    sums = np.zeros((2, CHUNK_DOCS))
    for bit in range(8):
        held = byte >> bit & 1 == 1
        doc = (entries[held] >> 8 & 0x1FFF) * 8 + bit
        for total, weight in zip(sums, weights, strict=True):
            total += np.bincount(doc, weight[held], CHUNK_DOCS)
    docs = np.flatnonzero(sums[1])
    columns = [np.full(len(docs), chunk["chunk"][0].as_py()), docs.astype(np.int32), *sums[:, docs].astype(np.int64)]
    return pa.table(columns, names=["chunk", "doc", "n_best", "count_sum"])


def align(
    docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers on ``docs``; return the documents' rows and the table of linked id pairs.

    The pairs have ``a``, ``b``, ``count`` (documents that hold the pair linked) and
    ``best`` (whether no other partner of ``a`` has more). A document has ``id_col``,
    its numbers of tokens ``n_a`` and ``n_b``, of groups between common ends and of
    links, ``n_best`` (links of best pairs), ``count_sum`` (the pairs' counts over all
    links) and ``groups_sha256``. Texts that are null or empty, or that a tokenizer
    changes, have no tokens: zeros and an empty digest. Repeated rows count each;
    further columns are ignored.
    """
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizers(ranks_path, pieces_path)
        chunk, names, texts, size = TaskContext.get().partitionId() << 33, [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            for part in _align(texts, a, b, chunk):
                owners = pa.concat_arrays(names) if part["doc"].null_count == 0 else pa.nulls(part.num_rows, names[0].type)
                yield pa.RecordBatch.from_arrays([owners, *part.columns], names=["_name", *COLUMNS])

        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                names.append(batch.column(0).slice(row, 1))
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK_BYTES or len(texts) == CHUNK_DOCS:
                    yield from close()
                    chunk, names, texts, size = chunk + 1, [], [], 0
        if texts:
            yield from close()

    stored = settle(docs.select(id_col, text_col).mapInArrow(run, f"_name {kind.simpleString()}, {SCHEMA}"), "alignment")
    postings = stored.where("a is not null")
    counted = postings.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    most = counted.groupBy(F.col("a").alias("_a")).agg(F.max("count").alias("_most"))
    pairs = settle(
        counted.join(most, F.col("a") == F.col("_a")).select("a", "b", "count", (F.col("count") == F.col("_most")).alias("best")),
        "pairs",
    )
    back = postings.select("chunk", "a", "b", "posting").join(pairs, ["a", "b"])
    scores = back.select("chunk", "posting", "count", F.col("best").cast("int").alias("best")).groupBy("chunk").applyInArrow(
        _scores, "chunk long, doc int, n_best long, count_sum long"
    )
    rows = stored.where("a is null").join(scores, ["chunk", "doc"], "left").select(
        F.col("_name").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
    return rows, pairs
