"""Exact search for the highest inner products, with bounds from means and deviations of vector segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.tables import settle

#: Segments per vector, coarse to fine. Components of embeddings vary independently, so fine levels rule out most rows.
LEVELS = (4, 16, 32, 48)
#: Queries that are compared at a time.
QUERIES = 256
#: Times k rows that are compared in full at each level, to know how high the k-th best product is at least.
FIRST = 16


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that an inner product of two rows bounds that of their vectors.

    Within a segment of m components, a product is at most m times the product of
    the means plus m times that of the deviations.
    """
    width = vectors.shape[1]
    starts = np.unique(np.linspace(0, width, min(segments, width), endpoint=False).astype(int))
    sizes = np.diff(np.append(starts, width))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(squares)])


def top_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """For each query the places and scores of the k rows of highest inner product, small ids first among equal scores.

    Bounds on the product, which are bounds on the distance from below, are computed
    coarse to fine. At each level the rows of highest bounds are compared in full, and
    rows whose bounds are below the k-th best product known go; the others are
    compared in full at the end. A query's own row is left out. Also gives how many
    rows were left for that comparison.
    """
    real, wide = rows.astype(float), queries.astype(float)
    lengths = np.linalg.norm(wide, axis=1)
    longest = np.linalg.norm(real, axis=1).max(initial=0)
    exact = (real, wide) if lengths.max(initial=0) * longest < 2**52 else (rows, queries)
    slack = 1e-9 * (1 + lengths * longest)
    stored = [segment_statistics(real, n) for n in LEVELS]
    for at in range(0, len(queries), QUERIES):
        part = slice(at, at + QUERIES)
        live, columns = ids[None, :] != query_ids[part, None], np.arange(len(ids))
        least = np.full((len(live), 1), -np.inf)
        for segments, theirs in zip(LEVELS, stored, strict=True):
            if len(columns) <= k:
                break
            bound = np.where(live, segment_statistics(wide[part], segments) @ theirs[columns].T, -np.inf)
            many = min(FIRST * k, len(columns))
            first = np.argpartition(-bound, many - 1, axis=1)[:, :many]
            known = (real[columns[first]] @ wide[part, :, None])[:, :, 0]
            known[~np.take_along_axis(live, first, axis=1)] = -np.inf
            best = np.partition(known, many - k, axis=1)[:, many - k, None]
            least = np.maximum(least, best - slack[part, None])
            live &= bound >= least
            kept = live.any(axis=0)
            live, columns = live[:, kept], columns[kept]
        for query, alive in zip(exact[1][part], live, strict=True):
            left = columns[alive]
            scores = exact[0][left] @ query
            order = np.lexsort((ids[left], -scores))[:k]
            yield left[order], scores[order], len(left)


def highest_products(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    scale: float = 64.0,
    block: int = 8192,
) -> DataFrame:
    """The ``k`` rows of highest inner product for each row that ``is_query`` selects, itself left out.

    Components are scaled and rounded down to integers, so scores are exact and
    ties real; they go to the smaller identifier. Returns ``query_id``, ``rank``
    (from 1), ``id_col`` and ``score``; fewer than ``k`` rows if there are no more.

    Queries meet all rows in blocks of ``block``, each in a task of its own. Rows
    without an identifier, and vectors that are null, empty or hold null or
    non-finite components, take no part; vectors are compared with those of the
    same length. Rows that repeat an identifier rank separately. Other columns are ignored.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = settle(
        vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(vector_col, finite)).select(
            F.col(id_col).cast("long").alias("id"), whole.alias("v"), F.size(vector_col).alias("width"), is_query.alias("asks")
        )
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-total // block)), max(1, -(-asking // block))
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = rows.where("asks").select("id", "v", "width", place(query_blocks).alias("q"), every(row_blocks).alias("r"))
    given = rows.select("id", "v", "width", place(row_blocks).alias("r"), every(query_blocks).alias("q"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_id", "vec", "score"]
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        (query_ids, asked), (ids, rows) = matrix(queries), matrix(candidates)
        found = list(top_products(asked, query_ids, rows, ids, k))
        return pa.table(
            {
                "query_id": np.repeat(query_ids, [len(places) for places, *_ in found]),
                "vec": np.concatenate([ids[places] for places, *_ in found]),
                "score": np.concatenate([scores for _, scores, _ in found]).astype(np.int64),
            }
        )

    keys = ["width", "q", "r"]
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(search, "query_id long, vec long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("vec").alias(id_col), "score")
