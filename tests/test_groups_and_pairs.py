"""Groups of linked questions, frequent pairs and threshold curves against brute force."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators.affinity import frequent_pairs
from cairn.operators.components import linked_groups
from cairn.plans import baskets, questions
from cairn.plans.baskets.affinity import product_affinity
from cairn.plans.listings.second_level import held_out_losses, listing_second_level_interest, second_level_inputs
from cairn.plans.questions.groups import question_duplicate_groups
from tests.oracle import assert_matches


def test_a_chain_of_any_length_is_one_group(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    chain = [(order[i], order[i + 1]) for i in range(299)]
    star = [(1000 + i, 2000) for i in range(50)]
    found = linked_groups(spark.createDataFrame([*chain, *star, (500, 500), *star[:3]], "a long, b long"))
    got = dict(found.select("node", "group").collect())
    assert got == {i: 0 for i in range(300)} | {i: 1000 for i in [*range(1000, 1050), 2000]} | {500: 500}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(question_duplicate_groups(spark, base), base, questions.reference_sql("question_duplicate_groups"))
    assert_matches(product_affinity(spark, base), base, baskets.reference_sql("product_affinity"))


@pytest.mark.parametrize("support", [0.01, 0.05, 0.2])
def test_frequent_pairs_equal_all_pairs(spark, support):
    rng = np.random.default_rng(5)
    held = [set((rng.zipf(1.4, size) % 60).tolist()) for size in rng.integers(1, 9, 300)] + [set(range(400)), set(range(30, 90))]
    rows = spark.createDataFrame([(i, x) for i, items in enumerate(held) for x in items], "basket int, item int")
    counts = Counter(pair for items in held for pair in itertools.combinations(sorted(items), 2))
    want = {pair: n for pair, n in counts.items() if n >= support * len(held)}
    assert {(r.a, r.b): r.both for r in frequent_pairs(rows, support).collect()} == want


def test_the_second_level_beats_every_model(spark, sf001):
    losses = held_out_losses(*second_level_inputs(spark, sf001))
    assert len(losses) == 5 and min(losses, key=losses.get) == "second level", losses
