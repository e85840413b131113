"""Toxicity of texts, judged by the most similar labelled examples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.shingles import text_bytes, word_hashes
from cairn.llm.tables import settle

#: Bytes of a word's beginning that count as terms too, so that inflected and compound words share terms.
BEGINNINGS = (4, 5, 6, 7)
#: Examples per block of the index.
BLOCK = 64
RESULT = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"


def terms_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct term hashes of a text's bytes, and how often each occurs."""
    return np.unique(np.concatenate(word_hashes(text, BEGINNINGS)), return_counts=True)


class Vocabulary:
    """The terms of the index, with their inverse document frequencies."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], idf[order]
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[(self.terms & np.uint64(0xFFFF)).astype(np.int64)] = True

    def vector(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of a text's terms and their TF-IDF weights, of length one."""
        hashes = np.concatenate(word_hashes(text, BEGINNINGS))
        hashes = hashes[self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)]]
        if not len(hashes) or not len(self.terms):
            return np.empty(0, np.int64), np.empty(0)
        places = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        places, counts = np.unique(places[self.terms[places] == hashes], return_counts=True)
        weights = (1 + np.log(counts)) * self.idf[places]
        return places, weights / (np.sqrt((weights**2).sum()) or 1.0)


class Neighbours(NamedTuple):
    examples: np.ndarray
    similarity: np.ndarray


class BlockMaxIndex:
    """Labelled examples by term, with each term's largest weight in every block of examples.

    The maxima bound the cosine of a query with any example of a block. Blocks are
    read in falling order of that bound until it is below the k-th best cosine
    found, so the k nearest examples are exact.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        sizes = np.array([len(places) for places, _ in vectors], np.int64)
        self.count, self.starts = len(vectors), np.concatenate([[0], np.cumsum(sizes)])
        self.places = np.concatenate([p for p, _ in vectors] or [np.empty(0, np.int64)]).astype(np.int32)
        self.weights = np.concatenate([w for _, w in vectors] or [np.empty(0)]).astype(np.float64)
        self.owner = np.repeat(np.arange(self.count), sizes)
        self.most = np.zeros((terms, -(-self.count // BLOCK)))
        np.maximum.at(self.most, (self.places, self.owner // BLOCK), self.weights)

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> Neighbours:
        """The k examples of highest cosine above zero, the first of equal ones first."""
        bounds = weights @ self.most[places]
        query = np.zeros(len(self.most))
        query[places] = weights
        found, cosines, least = np.empty(0, np.int64), np.empty(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or bounds[block] < least * (1 - 1e-12):
                break
            first, last = block * BLOCK, min(self.count, (block + 1) * BLOCK)
            rows = slice(self.starts[first], self.starts[last])
            values = np.bincount(self.owner[rows] - first, self.weights[rows] * query[self.places[rows]], last - first)
            if first <= without < last:
                values[without - first] = 0
            hits = np.flatnonzero(values > max(0.0, least * (1 - 1e-12)))
            found, cosines = np.concatenate([found, hits + first]), np.concatenate([cosines, values[hits]])
            if len(found) >= k:
                top = np.lexsort((found, -cosines))[:k]
                found, cosines = found[top], cosines[top]
                least = cosines[-1]
        order = np.lexsort((found, -cosines))[:k]
        return Neighbours(found[order], cosines[order])


class Judge(NamedTuple):
    """Everything that a score needs; its size is bounded by the number of examples and terms."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    toxic: np.ndarray
    share: float
    slope: float
    offset: float
    k: int

    def vote(self, near: Neighbours) -> float:
        """The examples' votes, weighted by similarity, with the overall share of toxic texts as one more vote."""
        return float((near.similarity @ self.toxic[near.examples] + self.share) / (near.similarity.sum() + 1))

    def score(self, text: np.ndarray) -> tuple[float, Neighbours]:
        near = self.index.nearest(*self.vocabulary.vector(text), self.k)
        return calibrated(self.vote(near), self.slope, self.offset), near


def _logit(p: np.ndarray | float) -> np.ndarray | float:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def calibrated(vote: np.ndarray | float, slope: float, offset: float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(slope * _logit(vote) + offset, -35, 35)))


def fit_calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from votes to the share of toxic texts, by Newton's method.

    Labels are softened as Platt proposed, so that separable votes have a finite fit.
    """
    positive, negative = toxic.sum(), len(toxic) - toxic.sum()
    if not positive or not negative:
        return 1.0, 0.0
    aim = np.where(toxic == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([_logit(votes), np.ones(len(votes))], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -35, 35)))
        slope = x.T @ (p - aim) + 1e-3 * (fit - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        fit = fit - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(fit[0], 1e-3)), float(fit[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    most: int = 12_000,
    terms: int = 8192,
    least_told: float = 20.0,
    least_lift: float = 3.0,
    k: int = 15,
) -> Judge:
    """Build the index of examples from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others
    are ignored, and 1 wins where labels disagree). ``most`` bounds the labelled
    documents, chosen by a hash of their identifier; equal texts make one example.
    ``terms`` bounds the vocabulary: the terms whose presence tells most about the
    label, by the likelihood-ratio statistic, which must be at least ``least_told``
    (20 is rare by chance even among a million terms), and at least ``least_lift`` times
    as many, or as few, toxic texts as usual have such a term. The latter leaves out
    common words, which long texts have more of. Without labels every score is 0.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").cast("int").alias("toxic")
    )
    examples = settle(examples.select("doc_id", "toxic", "text"), "toxicity-examples")
    total, positive = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            toxic = rows.column(0).to_numpy(zero_copy_only=False)
            found = [terms_of(text)[0] for text in text_bytes(rows.column(1))]
            sizes = [len(x) for x in found]
            distinct, place = np.unique(np.concatenate(found), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(distinct.view(np.int64)),
                    pa.array(np.bincount(place, minlength=len(distinct)).astype(np.int64)),
                    pa.array(np.bincount(place, np.repeat(toxic, sizes), len(distinct)).astype(np.int64)),
                ],
                ["term", "n", "n_toxic"],
            )

    def information(part: Column, whole: Column, share: Column) -> Column:
        return F.when(part > 0, part * F.log(part / (whole * share))).otherwise(0.0)

    n, hit = F.col("n"), F.col("n_toxic")
    share = F.lit(positive / max(total, 1))
    with_term = information(hit, n, share) + information(n - hit, n, 1 - share)
    rest = F.lit(total) - n
    without = information(F.lit(positive) - hit, rest, share) + information(rest - (F.lit(positive) - hit), rest, 1 - share)
    counts = examples.select("toxic", "text").mapInArrow(count, "term long, n long, n_toxic long")
    telling = (
        counts.groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where(n >= 2)
        .withColumn("told", 2 * (with_term + without))
        .where(F.col("told") >= least_told)
        .where((hit >= n * share * least_lift) | (hit * least_lift <= n * share))
        .orderBy(F.desc("told"), "term")
        .limit(terms)
        .select("term", "n")
        .collect()
        if 0 < positive < total
        else []
    )
    hashes = np.array([r.term for r in telling], np.int64).view(np.uint64)
    vocabulary = Vocabulary(hashes, np.log(1 + total / np.array([r.n for r in telling], float)))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            vectors = [vocabulary.vector(text) for text in text_bytes(rows.column(2))]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    pa.array([p.astype(np.int32).tobytes() for p, _ in vectors], pa.binary()),
                    pa.array([w.astype(np.float64).tobytes() for _, w in vectors], pa.binary()),
                ],
                ["doc_id", "toxic", "places", "weights"],
            )

    rows = examples.mapInArrow(vectorise, "doc_id long, toxic int, places binary, weights binary").collect()
    vectors = [(np.frombuffer(r.places, np.int32), np.frombuffer(r.weights, np.float64)) for r in rows]
    # Examples whose heaviest term is the same share a block, which sharpens the blocks' bounds.
    order = sorted(range(len(rows)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()] if len(vectors[i][0]) else -1, rows[i].doc_id))
    vectors = [vectors[i] for i in order]
    toxic = np.array([rows[i].toxic for i in order], float)
    judge = Judge(
        vocabulary, BlockMaxIndex(vectors, len(telling)), np.array([rows[i].doc_id for i in order], np.int64),
        toxic, positive / max(total, 1), 1.0, 0.0, k,
    )
    votes = np.array([judge.vote(judge.index.nearest(*v, k, without=i)) for i, v in enumerate(vectors)])
    slope, offset = fit_calibration(votes, toxic) if len(votes) else (1.0, 0.0)
    return judge._replace(slope=slope, offset=offset)


def scorer(docs: DataFrame, judge: Judge, evidence: int = 3) -> Callable[[Column], Column]:
    """A function of a text column that gives ``score`` (0 to 1) and ``evidence``, the nearest examples.

    Whole texts are scored. Null and empty texts share no term with any example
    and get the score of such texts, which is low where toxic texts are few.
    """
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        judge = shared.value
        scores, near = [], []
        for text in text_bytes(texts):
            score, found = judge.score(text)
            scores.append(float(score))
            near.append(
                [
                    {"doc_id": int(judge.ids[i]), "similarity": float(s), "toxic": int(judge.toxic[i])}
                    for i, s in zip(found.examples[:evidence], found.similarity, strict=False)
                ]
            )
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(near, kind)], ["score", "evidence"])

    return judged
