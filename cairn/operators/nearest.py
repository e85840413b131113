"""Exact nearest neighbours in the plane, by grids of growing cells."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.sources.stored import settled

#: Points that the busiest cell of the first grid may hold, where the finest level allows it, and the number of levels.
BUSIEST, LEVELS = 64, 24


def _cell(value: str, size: float | Column) -> Column:
    return F.floor(F.col(value) / size).cast("long")


def _first_size(points: DataFrame, extent: float) -> float:
    """The largest cell, halved from ``extent``, at which no cell holds more than ``BUSIEST`` points."""
    size = F.lit(extent) / F.pow(F.lit(2.0), F.col("level"))
    levels = points.select("x", "y", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    cells = levels.groupBy("level", _cell("x", size).alias("i"), _cell("y", size).alias("j")).count()
    fine = cells.groupBy("level").agg(F.max("count").alias("n")).where(F.col("n") <= BUSIEST).agg(F.min("level")).first()[0]
    return extent / 2.0 ** (LEVELS if fine is None else fine)


def nearest(places: DataFrame, points: DataFrame, k: int, ties: Sequence[str]) -> DataFrame:
    """The ``k`` nearest ``points`` of another owner for each of ``places``: ``owner``, ``distance`` and the columns ``ties``.

    Both tables have finite ``x`` and ``y`` and an ``owner``; owners of ``places`` are
    distinct. Equally distant points are taken in the order of ``ties``, which
    begins with the points' own ``owner`` and tells them apart. With fewer than ``k``
    points, all are returned.

    A place looks at the points of its own cell and the eight around it. It is
    done if its ``k``-th neighbour is nearer than the edge of these nine cells, since
    any other point lies beyond. The rest go on with cells twice as wide, so that
    few more points are compared than needed. Of points at one spot only as many
    are kept as any place can need.
    """
    spot, theirs = Window.partitionBy("x", "y"), Window.partitionBy("x", "y", "owner")
    ranked = points.select("*", F.row_number().over(spot.orderBy(*ties)).alias("_rank"), F.count("*").over(theirs).alias("_own"))
    # A place leaves out the points of one owner, so that many more can be needed.
    points = settled(ranked.withColumn("_most", F.max("_own").over(spot)).where(F.col("_rank") <= k + F.col("_most")), "points")
    ends = points.select("x", "y").union(places.select("x", "y")).agg(*[f(c) for c in "xy" for f in (F.min, F.max)]).first()
    extent = max(ends[1] - ends[0], ends[3] - ends[2], 1e-9) * 1.001 if ends[0] is not None else 1.0
    size, left, done = _first_size(points, extent), places.select("owner", "x", "y"), []
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    while True:
        near = points.select(*ties, F.col("owner").alias("_of"), F.col("x").alias("_x"), F.col("y").alias("_y"), around.alias("_d"))
        near = near.withColumns({"i": _cell("_x", size) + F.col("_d.i"), "j": _cell("_y", size) + F.col("_d.j")})
        near = near.select(*[F.col(t).alias(f"_tie{n}") for n, t in enumerate(ties)], "_of", "_x", "_y", "i", "j")
        cells = left.withColumns({"i": _cell("x", size), "j": _cell("y", size)})
        edge = F.least(*[
            gap for c, i in (("x", "i"), ("y", "j"))
            for gap in (F.col(c) - (F.col(i) - 1) * size, (F.col(i) + 2) * size - F.col(c))
        ])
        distance = F.sqrt(F.pow(F.col("x") - F.col("_x"), 2) + F.pow(F.col("y") - F.col("_y"), 2))
        names = [f"_tie{n}" for n in range(len(ties))]
        pairs = cells.join(near, ["i", "j"]).where("owner != _of").select("owner", edge.alias("edge"), distance.alias("distance"), *names)
        order = Window.partitionBy("owner").orderBy("distance", *names)
        best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        last = size >= extent
        # The edge is drawn in a little, so that rounding can't hide a point behind it.
        enough = (F.col("rank") == k) & (F.col("distance") < F.col("edge") * (1 - 1e-9))
        # Only places that are done are stored, each with all its neighbours in one task's file.
        complete = F.lit(last) | F.max(enough).over(Window.partitionBy("owner"))
        best = settled(best.withColumn("done", complete).where("done").select("owner", "distance", *names), "neighbours")
        done.append(best.select(
            "owner", "distance", *[F.col(n).alias(f"near_{t}") for n, t in zip(names, ties, strict=True)]
        ))
        if last:
            return reduce(DataFrame.union, done)
        left = settled(left.join(best.select("owner").distinct(), "owner", "left_anti"), "places")
        if left.isEmpty():
            return reduce(DataFrame.union, done)
        size *= 2
