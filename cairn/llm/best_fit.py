"""Packing whole documents into as few sequences as possible.

How documents fit together depends on their lengths alone. So the lengths are
counted over the whole corpus, sequences are planned for these counts, and the
documents then take the planned places of their length. The plan's size depends on
the sequences' width and not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.packing import encoding
from cairn.llm.tables import settle


def _fits(sizes: list[int], left: Counter, room: int) -> int | None:
    """The largest length in ``sizes`` of which some are ``left`` and that fits in ``room``."""
    at = bisect_right(sizes, room) - 1
    while at >= 0 and left[sizes[at]] < 1:
        at -= 1
    return sizes[at] if at >= 0 else None


def _smallest(sizes: list[int], left: Counter, number: int, above: int = 0) -> list[int]:
    """Up to ``number`` of the shortest documents longer than ``above``."""
    found: list[int] = []
    for size in sizes[bisect_right(sizes, above) :]:
        found += [size] * min(left[size], number - len(found))
        if len(found) == number:
            break
    return found


def _best_pair(sizes: list[int], left: Counter, room: int) -> int:
    """The greatest total of two documents that fit in ``room`` together; 0 if none do."""
    best, low, high = 0, 0, bisect_right(sizes, room) - 1
    while low <= high:
        a, b = sizes[low], sizes[high]
        if a + b > room or left[b] < 1:
            high -= 1
        elif left[a] < (2 if low == high else 1):
            low += 1
        else:
            best, low = max(best, a + b), low + 1
    return best


def dominating(longest: int, sizes: list[int], counts: Counter, width: int) -> tuple[int, ...] | None:
    """Documents that an optimal packing can put with one of the ``longest`` length, or None if that can't be told.

    A set dominates another that holds the same longest document if the other's
    members can be dealt among its members, each taking no more than its own
    length: exchanging them then never needs another sequence.
    """
    left = counts.copy()
    left[longest] -= 1
    room = width - longest
    first = _fits(sizes, left, room)
    if first is None:
        return ()
    fewest = _smallest(sizes, left, 3)
    if first == room or sum(fewest[:2]) > room or len(fewest) < 2:
        return (first,)
    if len(fewest) == 3 and sum(fewest) <= room:
        return None
    # At most two more documents fit.
    if _best_pair(sizes, left, room) <= first:
        return (first,)
    left[first] -= 1
    second = _fits(sizes, left, room - first)
    left[first] += 1
    if second is None:
        return None
    longer = _smallest(sizes, left, 2, above=second)
    return (first, second) if len(longer) < 2 or sum(longer) > room else None


def reduce(counts: Counter, width: int) -> list[tuple[int, tuple[int, ...]]]:
    """Take out of ``counts`` all sequences that dominate their alternatives, as (how many, lengths)."""
    fixed = []
    found = True
    while found:
        found = False
        for longest in sorted(counts, reverse=True):
            while counts[longest]:
                others = dominating(longest, sorted(counts), counts, width)
                if others is None:
                    break
                sequence = Counter((longest, *others))
                # The argument holds as long as these lengths last: fewer other documents offer no more alternatives.
                times = min(counts[size] // need for size, need in sequence.items())
                counts.subtract({size: times * need for size, need in sequence.items()})
                for size in sequence:
                    if not counts[size]:
                        del counts[size]
                fixed.append((times, (longest, *others)))
                found = True
    return fixed


def best_fit(counts: Counter, width: int) -> list[tuple[int, tuple[int, ...]]]:
    """Put documents of falling length where the least room is left, as (how many, lengths)."""
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []

    def put(room: int, times: int, held: tuple[int, ...]) -> None:
        if room not in open_:
            rooms.insert(bisect_left(rooms, room), room)
        open_.setdefault(room, []).append((times, held))

    for size in sorted(counts, reverse=True):
        count = counts[size]
        while count:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                times, held = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, times, held = width, count, ()
            # The sequence that took a document has the least room of those that can take the next.
            each = min(room // size, count)
            filled = min(times, count // each)
            if held and filled < times:
                put(room, times - filled, held)
            put(room - each * size, filled, (*held, *[size] * each))
            count -= filled * each
    return [entry for entries in open_.values() for entry in entries]


def plan(counts: dict[int, int], width: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences of at most ``width`` tokens for documents of the given lengths, as (how many, lengths)."""
    left = Counter({size: count for size, count in counts.items() if count})
    return reduce(left, width) + best_fit(left, width)


def place(pieces: DataFrame, width: int = 2048, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces``, whose column ``length`` is from 1 to ``width``.

    Pieces of one length are numbered in parts, so that a frequent length doesn't
    burden one task. Driver and tasks share the plan, which has a few rows per length.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    places, sequence, taken = [], 0, Counter()
    for times, held in plan(counts, width):
        offset = 0
        for size, copies in sorted(Counter(held).items()):
            places.append((size, taken[size], taken[size] + times * copies, copies, sequence, offset))
            taken[size] += times * copies
            offset += size * copies
        sequence += times
    planned = spark.createDataFrame(
        places, "_length long, _first long, _end long, _copies long, _sequence long, _offset long"
    )
    dealt = pieces.withColumn("_part", F.spark_partition_id())
    order = Window.partitionBy(length, "_part").orderBy(*[c for c in pieces.columns if c != length])
    numbered = dealt.withColumn("_turn", F.row_number().over(order) - 1)
    parts = dealt.groupBy(F.col(length).alias("_length"), F.col("_part").alias("_of")).count()
    earlier = Window.partitionBy("_length").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_length", "_of", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = numbered.join(parts, (F.col(length) == F.col("_length")) & (F.col("_part") == F.col("_of"))).select(
        *pieces.columns, (F.col("_before") + F.col("_turn")).alias("_rank")
    )
    inside = (F.col(length) == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    at = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(planned), inside).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(at / F.col("_copies"))).alias("sequence_id"),
        (F.col("_offset") + at % F.col("_copies") * F.col(length)).alias("offset"),
    )


def token_pieces(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", width: int = 2048, end_id: int = 0
) -> DataFrame:
    """Each document's tokens, ended by ``end_id``, in one piece, or in pieces of ``width`` tokens if there are more.

    The first piece of a long document has what its full ones leave. Returns
    ``id_col``, ``piece``, ``start`` (tokens before it), ``length`` and ``ids`` (each a
    little-endian unsigned 32-bit integer). Null and empty texts have the end token
    alone. Repeated rows are treated like others; further columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_path)
        for batch in batches:
            # Few documents at a time, as some are very long.
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                owner, number, starts, ids = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = np.array([*encode.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                    cuts = [0, *range(len(tokens) % width or width, len(tokens), width), len(tokens)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(row)
                        number.append(piece)
                        starts.append(start)
                        ids.append(tokens[start:end].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(starts, pa.int64()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    names=[id_col, "piece", "start", "length", "ids"],
                )

    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids binary"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pack_whole(docs: DataFrame, ranks_path: str, width: int = 2048, **options) -> DataFrame:
    """Pack documents whole into as few sequences of ``width`` tokens as the plan finds: :func:`token_pieces`, placed."""
    return place(settle(token_pieces(docs, ranks_path, width=width, **options), "pieces"), width)
