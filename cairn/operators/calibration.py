"""Prior matching of class probabilities.

Repeatedly scaling each class column by prior / column mean and
renormalising rows keeps every row proportional to ``p * w`` for one weight
per class (and per group). So each round needs only one aggregate -- the
column means of the row-normalised ``p * w`` -- over the persisted input, and
the weights (a few numbers per group) are updated on the driver. The plan
does not grow with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _weight_expr(classes: Sequence[str], group: str | None, weights: dict) -> dict[str, Column]:
    """Per-class weight as a column: a literal, or a CASE over groups."""
    out = {}
    for c in classes:
        if group is None:
            out[c] = F.lit(float(weights[None][c]))
        else:
            expr = None
            for g, w in weights.items():
                cond = F.col(group) == F.lit(g)
                expr = F.when(cond, F.lit(float(w[c]))) if expr is None else expr.when(cond, F.lit(float(w[c])))
            out[c] = expr
    return out


def calibrated_columns(classes: Sequence[str], weight_cols: dict[str, Column]) -> dict[str, Column]:
    """Weighted class columns divided by their sum. A row of zeros says nothing, so its classes share equally."""
    scaled = {c: F.col(c) * weight_cols[c] for c in classes}
    total = sum(list(scaled.values())[1:], list(scaled.values())[0])
    return {c: F.coalesce(F.try_divide(scaled[c], total), F.lit(1.0 / len(classes))) for c in classes}


def match_priors(
    df: DataFrame,
    classes: Sequence[str],
    priors: dict[str, float],
    rounds: int = 20,
    group: str | None = None,
) -> tuple[DataFrame, dict, dict]:
    """Calibrate class columns so their means approach ``priors``.

    ``df`` must already hold non-null class values. Rows are first divided
    by their sum; then ``rounds`` times each class column is multiplied by
    prior / its mean (per ``group`` when given) and rows renormalised.
    Returns the calibrated frame and the prior / mean ratios per group
    before and after.
    """
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    groups = [None] if group is None else [r[0] for r in base.select(group).distinct().collect()]
    weights = {g: {c: 1.0 for c in classes} for g in groups}

    def means(w) -> dict:
        cols = calibrated_columns(classes, _weight_expr(classes, group, w))
        agg = [F.avg(cols[c]).alias(c) for c in classes]
        if group is None:
            row = base.agg(*agg).first()
            return {None: {c: row[c] for c in classes}}
        return {r[group]: {c: r[c] for c in classes} for r in base.groupBy(group).agg(*agg).collect()}

    current = means(weights)
    before = {g: {c: priors[c] / m[c] if m[c] else None for c in classes} for g, m in current.items()}
    for _ in range(rounds):
        for g, m in current.items():
            for c in classes:
                if m[c]:
                    weights[g][c] *= priors[c] / m[c]
        current = means(weights)
    after = {g: {c: priors[c] / m[c] if m[c] else None for c in classes} for g, m in current.items()}
    cols = calibrated_columns(classes, _weight_expr(classes, group, weights))
    out = base.select(*[F.col(x) for x in base.columns if x not in classes], *[cols[c].alias(c) for c in classes])
    return out, before, after
