"""Weights of a blend of predictions that make its mean absolute error as low as possible.

The error is convex in the weights, and flat between the points where a row's
error changes its sign. The signs at any weights give a plane that the error never
falls below. One pass over the rows measures the error at several weights and adds their
planes; the next weights to try come from the planes alone, whose number and size
depend on the models and not on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _planes(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Heights at zero and slopes of the planes that touch the mean absolute error at each of ``weights``."""
    many, width = len(weights), weights.shape[1] + 2

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((many, width))
        for batch in batches:
            actual = batch.column(0).to_numpy()
            predicted = batch.column(1).flatten().to_numpy().reshape(len(actual), -1)
            signs = np.sign(actual - weights @ predicted.T)
            total += np.column_stack([signs @ actual, -signs @ predicted, np.full(many, len(actual))])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.reshape(-1))], ["place", "total"])

    sums = rows.select("actual", "predicted").mapInArrow(measure, "place int, total double")
    merged = np.zeros(many * width)
    for r in sums.groupBy("place").agg(F.sum("total").alias("total")).collect():
        merged[r.place] = r.total
    merged = merged.reshape(many, width)
    merged = merged[:, :-1] / merged[:, -1:]
    return merged[:, 0], merged[:, 1:]


def _between_planes(heights: np.ndarray, slopes: np.ndarray, sharpness: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights ever nearer to the lowest point above all planes, one for each of ``sharpness``, and a bound below it.

    Each is the centre of the room above the planes for which depth counts
    ``sharpness`` times, found by Newton's method. How much each plane holds a centre
    up tells how to average the planes into one, whose lowest corner is the bound.
    """
    models = slopes.shape[1]
    at, found, bound = np.full(models, 1 / models), [], -np.inf
    level = (heights + slopes @ at).max() + 1
    for sharp in sharpness:
        for _ in range(200):
            push = 1 / (level - heights - slopes @ at)
            slope = np.append(slopes.T @ push - 1 / at, sharp - push.sum())
            curve = np.zeros((models + 2, models + 2))
            curve[:models, :models] = (slopes.T * push**2) @ slopes + np.diag(1 / at**2)
            curve[:models, models] = curve[models, :models] = -slopes.T @ push**2
            curve[models, models] = (push**2).sum()
            curve[:models, -1] = curve[-1, :models] = 1  # the weights' sum stays
            # Scaled to a diagonal of ones, as weights near zero curve far more than others.
            scale = np.append(1 / np.sqrt(np.diag(curve)[:-1]), 1.0)
            scale[-1] = 1 / np.abs(scale[:models]).max()
            step = scale * np.linalg.lstsq(curve * scale * scale[:, None], -np.append(slope, 0.0) * scale, rcond=None)[0]
            step = step[:-1]
            gain = np.sqrt(max(-slope @ step, 0.0))
            step /= 1 if gain < 0.25 else 1 + gain
            after, above = at + step[:models], level + step[models]
            if after.min() <= 0 or (above - heights - slopes @ after).min() <= 0:
                break  # rounding errors outweigh what is left to gain
            at, level = after / after.sum(), above
            level = max(level, np.nextafter((heights + slopes @ at).max(), np.inf))
            if gain < 1e-6:
                break
        found.append(at)
        share = 1 / (level - heights - slopes @ at)
        share /= share.sum()
        bound = max(bound, share @ heights + (share @ slopes).min())
    return np.array(found), float(bound)


def lowest_error_weights(
    rows: DataFrame, models: int, tolerance: float = 1e-7, passes: int = 100
) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of at least 0 and of sum 1 that blend ``predicted`` into what is nearest to ``actual``.

    ``rows`` has a finite number ``actual`` and an array ``predicted`` of ``models``
    finite numbers; it must have rows, and is read once a pass, so store it first. Returns
    the weights, each model's own mean absolute error, and the blend's. The last is at most
    ``tolerance`` above the lowest possible, which a bound from below proves; if that takes more than
    ``passes`` passes, an error is raised.
    """
    alone = np.eye(models)
    tried = np.vstack([alone, np.full((1, models), 1 / models)])
    heights, slopes = _planes(rows, tried)
    errors = heights + (slopes * tried).sum(axis=1)
    own = errors[:models]
    best, weights = errors.min(), tried[errors.argmin()]
    for _ in range(passes):
        unit = max(np.abs(slopes).max(), tolerance)
        sharpness = np.geomspace(10, 10 * len(heights) * unit / tolerance, 10)
        tried, bound = _between_planes(heights / unit, slopes / unit, sharpness)
        if best - bound * unit <= tolerance:
            return weights, own, float(best)
        more = _planes(rows, tried)
        errors = more[0] + (more[1] * tried).sum(axis=1)
        if errors.min() < best:
            best, weights = errors.min(), tried[errors.argmin()]
        heights, slopes = np.append(heights, more[0]), np.vstack([slopes, more[1]])
    raise RuntimeError(f"no weights proven best after {passes} passes")
