"""Long order histories are dealt over as many tasks as they need, with the same results."""

import re

import pytest

from cairn.operators import affinity
from cairn.plans.baskets import  history, recommendations


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Ten users with three history orders and a train or test order each."""
    folder = str(tmp_path_factory.mktemp("shop"))
    orders = [
        (10 * u + n, u, ("train" if u % 2 else "test") if n == 4 else "prior", n, 1, (u + n) % 24, None if n == 1 else 7.0)
        for u in range(10) for n in range(1, 5)
    ]
    lines = [(o[0], p, p, int(o[3] > 1)) for o in orders for p in range(1, 6) if (o[0] + p) % 3 and o[2] != "test"]
    tables = {
        "basket_orders": (orders, "order_id long, user_id long, eval_set string, order_number short, order_dow byte, "
                                  "order_hour_of_day byte, days_since_prior_order float"),
        "order_lines": (lines + lines[:9], "order_id long, product_id int, add_to_cart_order short, reordered byte"),
        "products": ([(p, f"p{p}", p % 2, 1) for p in range(1, 6)],
                     "product_id int, product_name string, aisle_id short, department_id short"),
        "basket_scores": ([(o[0], p, p / 10) for o in orders if o[3] == 4 for p in range(1, 6)],
                          "order_id long, product_id int, prediction double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("by_user", [False, True])
def test_a_longer_history_gets_more_tasks(spark, shop, monkeypatch, by_user):
    monkeypatch.setattr(history, "SHARE", 5)
    found = history.history(spark, shop, by_user)
    assert found.rdd.getNumPartitions() >= found.count() / 5 > 8


@pytest.fixture
def long_history(spark, monkeypatch):
    """A few lines count as a long history, and no table as small enough to be copied to all tasks."""
    monkeypatch.setattr(history, "SHARE", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_baskets_stay_dealt_while_their_rare_items_go(spark, shop, long_history, monkeypatch):
    parts, settled = {}, affinity.settled

    def noted(rows, purpose):
        parts[purpose] = rows.rdd.getNumPartitions()
        return settled(rows, purpose)

    monkeypatch.setattr(affinity, "settled", noted)
    recommendations.product_affinity(spark, shop)
    assert parts["baskets"] > int(spark.conf.get("spark.sql.shuffle.partitions"))
