"""Nearest neighbours against a comparison of all pairs."""

import math

import numpy as np
import pytest

from cairn.operators.nearest import nearest
from cairn.plans import parcels
from cairn.plans.parcels.neighbours import parcel_neighbour_errors
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(parcel_neighbour_errors(spark, base), base, parcels.reference_sql("parcel_neighbour_errors"))


@pytest.mark.parametrize("k", [1, 4, 100])
def test_equals_all_pairs_with_ties_and_crowded_spots(spark, k):
    rng = np.random.default_rng(9)
    # A lattice has many equal distances; one spot is crowded, and a few places lie far out.
    spots = [(float(x), float(y)) for x, y in rng.integers(0, 6, (60, 2))] + [(2.0, 2.0)] * 25 + [(900.0, -700.0), (901.0, -700.0)]
    places = [(i, *spot) for i, spot in enumerate(spots)]
    sales = [(o, x, y, n) for o, x, y in places if o % 3 for n in range(1 + 4 * (o == 70))]
    found = nearest(
        spark.createDataFrame(places, "owner long, x double, y double"),
        spark.createDataFrame(sales, "owner long, x double, y double, turn int"), k, ["owner", "turn"],
    )
    got = {}
    for r in found.collect():
        got.setdefault(r.owner, []).append((r.distance, r.near_owner, r.near_turn))
    for o, x, y in places:
        want = sorted((math.sqrt((x - a) ** 2 + (y - b) ** 2), p, n) for p, a, b, n in sales if p != o)[:k]
        assert sorted(got[o]) == want


def test_neighbours_are_stored_once(spark, monkeypatch):
    """A place that has to look farther leaves nothing behind in the narrower cells."""
    from cairn.operators import nearest as module

    stored, settled = [], module.settled

    def noted(rows, purpose):
        table = settled(rows, purpose)
        if purpose == "neighbours":
            stored.append(table.count())
        return table

    monkeypatch.setattr(module, "settled", noted)
    points = spark.createDataFrame([(i, float(i * i), 0.0) for i in range(80)], "owner long, x double, y double")
    assert module.nearest(points, points, 3, ["owner"]).count() == sum(stored) == 240
