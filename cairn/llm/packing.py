"""Packing tokenised documents into sequences of equal length and balanced attention cost."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: The vocabulary's way of splitting a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SCHEMA = (
    "{id} {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@lru_cache(maxsize=2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-pair encoding whose ranks are stored at ``ranks_path``."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


class Piece:
    """A run of one document's tokens."""

    __slots__ = ("doc", "start", "tokens", "doc_tokens")

    def __init__(self, doc, start: int, tokens: np.ndarray, doc_tokens: int):
        self.doc, self.start, self.tokens, self.doc_tokens = doc, start, tokens, doc_tokens

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc, self.start, self.tokens[:at], self.doc_tokens),
            Piece(self.doc, self.start + at, self.tokens[at:], self.doc_tokens),
        )


def attention_cost(length: int, linear: float, quadratic: float) -> float:
    """Estimated cost of attending within one piece."""
    return linear * length + quadratic * length * length


def pack(
    pieces: list[Piece], width: int, linear: float = 1.0, quadratic: float = 1.0 / 1024
) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill as many sequences of ``width`` tokens as the pieces hold; return them and what is left over.

    Pieces of descending length go to the sequence of lowest cost that has room
    for them. Those that fit nowhere are cut to fill the gaps.
    """
    count = sum(len(p.tokens) for p in pieces) // width
    sequences: list[list[Piece]] = [[] for _ in range(count)]
    room = [width] * count
    queue = [(0.0, i) for i in range(count)]
    late = []
    for piece in sorted(pieces, key=lambda p: -len(p.tokens)):
        size, passed = len(piece.tokens), []
        while queue and room[queue[0][1]] < size:
            passed.append(heapq.heappop(queue))
        if queue:
            cost, i = queue[0]
            sequences[i].append(piece)
            room[i] -= size
            if room[i]:
                heapq.heapreplace(queue, (cost + attention_cost(size, linear, quadratic), i))
            else:
                heapq.heappop(queue)
        else:
            late.append(piece)
        for entry in passed:
            heapq.heappush(queue, entry)
    for _, i in sorted(queue):
        while room[i]:
            piece = late.pop()
            if len(piece.tokens) > room[i]:
                piece, rest = piece.cut(room[i])
                late.append(rest)
            sequences[i].append(piece)
            room[i] -= len(piece.tokens)
    return sequences, late


def power_lengths(pieces: list[Piece]) -> list[list[Piece]]:
    """Sequences of falling powers of two in length, which need no padding, from pieces that don't fill a sequence."""
    left, out = list(pieces), []
    total = sum(len(p.tokens) for p in left)
    while total:
        width = 1 << (total.bit_length() - 1)
        sequences, left = pack(left, width)
        out += sequences
        total -= width
    return out


def _rows(sequences: list[list[Piece]], first: int, schema: pa.Schema) -> pa.RecordBatch:
    placed = []
    for number, sequence in enumerate(sequences, first):
        offset = 0
        for piece in sequence:
            placed.append((piece, number, offset))
            offset += len(piece.tokens)
    lengths = np.array([len(p.tokens) for p, _, _ in placed], np.int64)
    tokens = np.concatenate([p.tokens for p, _, _ in placed]).astype("<u4")
    ends = np.concatenate([[0], np.cumsum(lengths * 4)]).astype(np.int32)
    columns = [
        pa.array([p.doc for p, _, _ in placed], schema.field(0).type),
        pa.array([p.start for p, _, _ in placed], pa.int64()),
        pa.array(lengths),
        pa.array([p.doc_tokens for p, _, _ in placed], pa.int64()),
        pa.array([n for _, n, _ in placed], pa.int64()),
        pa.array([o for _, _, o in placed], pa.int64()),
        pa.Array.from_buffers(pa.binary(), len(placed), [None, pa.py_buffer(ends), pa.py_buffer(tokens)]),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1.0 / 1024,
    batch: int = 512,
) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them into sequences of at most ``width`` tokens.

    Returns one row per piece of a document: ``id_col``, ``start`` (tokens of its
    document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence) and ``ids`` (the tokens, each as a little-endian
    unsigned 32-bit integer). Each token lies in one piece. All sequences are full,
    but for a few at the end of each partition, whose lengths are powers of two.

    ``width`` must be a power of two. ``ranks_path`` names the vocabulary's ranks
    on every machine. Documents stay in their partition, and ``batch`` sequences
    are packed at a time, so memory is bounded and nothing is shuffled. Null and
    empty texts consist of the end token alone; repeated rows are packed like
    others. Other columns are ignored.
    """
    if width < 1 or width & (width - 1):
        raise ValueError("width must be a power of two")
    field = docs.schema[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_path)
        schema = None
        number = TaskContext.get().partitionId() << 33
        waiting, held = [], 0
        for rows in batches:
            schema = schema or pa.schema(
                [pa.field(id_col, rows.schema.field(0).type)]
                + [pa.field(n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
                + [pa.field("ids", pa.binary())]
            )
            for doc, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                tokens = np.array(encode.encode(text.as_py() or "", allowed_special="all") + [end_id], np.uint32)
                for at in range(0, len(tokens), width):
                    waiting.append(Piece(doc, at, tokens[at : at + width], len(tokens)))
                    held += len(waiting[-1].tokens)
                    if held >= batch * width:
                        full, waiting = pack(waiting, width, linear, quadratic)
                        yield _rows(full, number, schema)
                        number += len(full)
                        held = sum(len(p.tokens) for p in waiting)
        if held:
            full, rest = pack(waiting, width, linear, quadratic)
            full += power_lengths(rest)
            yield _rows(full, number, schema)

    kind = field.dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, SCHEMA.format(id=f"`{id_col}`", kind=kind))
