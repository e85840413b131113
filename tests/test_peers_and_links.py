"""Peer groups, buying rhythm, recommendations, linked questions and repeated loads."""

import datetime as dt
import itertools

import numpy as np
import pytest

from cairn.operators.links import core_numbers, shared_neighbours
from cairn.plans import baskets, listings
from cairn.plans.baskets.recommendations import product_recommendations, suggestions
from cairn.plans.baskets.rhythm import basket_due_products
from cairn.plans.listings.peers import listing_manager_activity, listing_peer_prices
from cairn.plans.parcels.imports import add_sales, stored_sales
from cairn.plans.questions.links import question_link_features
from tests.oracle import assert_matches

EXACT = [
    (listing_peer_prices, listings), (listing_manager_activity, listings), (basket_due_products, baskets), (product_recommendations, baskets),
]


@pytest.mark.parametrize("job,package", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, package):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), base, package.reference_sql(job.__name__))


def test_suggestions_equal_all_rules(spark):
    rng = np.random.default_rng(2)
    rules = {(q, p): float(rng.integers(1, 6)) / 6 for q, p in itertools.permutations(range(25), 2) if rng.random() < 0.7}
    owned = {u: set(rng.choice(25, size, replace=False).tolist()) for u, size in enumerate([1, 2, 5, 12, 20, 24, 25])}
    got = suggestions(
        spark.createDataFrame([(u, q) for u, held in owned.items() for q in held], "user_id long, product_id int"),
        spark.createDataFrame([(q, p, c) for (q, p), c in rules.items()], "because_id int, product_id int, confidence double"), 3,
    )
    want = set()
    for u, held in owned.items():
        best = {}
        for (q, p), c in rules.items():
            if q in held and p not in held:
                best[p] = min(best.get(p, (0, 0)), (-c, q))
        for rank, (c, p, q) in enumerate(sorted((c, p, q) for p, (c, q) in best.items())[:3], 1):
            want.add((u, rank, p, q, -c))
    assert {tuple(r) for r in got.collect()} == want


def peeled(near: dict) -> dict:
    """Core numbers by taking away the node with the fewest neighbours, again and again."""
    left, cores, k = {a: set(b) for a, b in near.items()}, {}, 0
    while left:
        node = min(left, key=lambda a: len(left[a]))
        k = max(k, len(left[node]))
        cores[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return cores


def test_cores_and_shared_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    near = {}
    # A dense part, a hub with many partners, and a tail.
    made = [*rng.integers(0, 30, (150, 2)).tolist(), *[(0, x) for x in range(30, 90)], *[(x, x + 1) for x in range(90, 96)]]
    for a, b in made:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    links = spark.createDataFrame([(a, b) for a, others in near.items() for b in others], "a long, b long")
    assert {r.node: r.core for r in core_numbers(links).collect()} == peeled(near)
    got = {(r.a, r.b): r.shared for r in shared_neighbours(links, links).collect()}
    assert got == {(a, b): len(near[a] & near[b]) for a in near for b in near[a] if near[a] & near[b]}


def test_links_of_questions(spark, tmp_path, odd):
    rows = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "a"), ("e", "e"), ("", "a"), (None, None), ("D", "d"), ("b", "a")]
    made = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, question1 string, question2 string")
    made.write.parquet(str(tmp_path / "question_pairs.parquet"))
    got = {r.id: tuple(r)[1:] for r in question_link_features(spark, str(tmp_path)).collect()}
    assert got == {
        0: (5, 3, 2, 2, 1), 1: (3, 3, 2, 2, 1), 2: (3, 5, 2, 2, 1), 3: (3, 2, 2, 1, 0), 4: (5, 5, 2, 2, 2), 5: (1, 1, 0, 0, 0),
        6: (None, 5, None, 2, None), 7: (None,) * 5, 8: (1, 2, 1, 1, 0), 9: (3, 5, 2, 2, 1),
    }
    assert question_link_features(spark, odd).count() == spark.read.parquet(f"{odd}/question_pairs.parquet").count()


def test_loading_sales_again_changes_nothing(spark, tmp_path):
    day = dt.date(2016, 1, 31)
    files = {
        "one": [(1, 0.1, day), (1, 0.1, day), (1, 0.2, day), (2, None, day)],
        "two": [(1, 0.2, day), (2, None, day), (3, 0.30000000000000004, dt.date(2017, 9, 15))],
    }
    for name, rows in files.items():
        made = spark.createDataFrame(rows, "parcelid long, logerror double, transactiondate date")
        made.write.option("header", "true").csv(str(tmp_path / name))
    want = {row for rows in files.values() for row in rows}
    for order in (["one", "two", "one"], ["two", "two", "one"]):
        store = str(tmp_path / "-".join(order))
        assert stored_sales(spark, store).count() == 0
        for name in order:
            table = add_sales(spark, str(tmp_path / name), store)
        # A load that was broken off has no mark of completion.
        table.write.parquet(f"{store}/load-9")
        (tmp_path / store / "load-9" / "_SUCCESS").unlink()
        rows = [tuple(r) for r in stored_sales(spark, store).collect()]
        assert len(rows) == len(want) and set(rows) == want
