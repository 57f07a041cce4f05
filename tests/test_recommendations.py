"""Recommendations, their backtest and baskets on rows whose results are worked out by hand."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from covisit.operators.baskets import basket_pairs, order_items, pair_lift
from covisit.plans.sales import bought_together
from tests.helpers import line, lines_df


def order(user, products, ts, quantities=None, order_id=None):
    return line(user=user, etype="orderconfirmation", products=products, quantities=quantities, ts=ts, order_id=order_id)


def test_orders_are_known_by_their_id(spark, scratch):
    day = dt.date(2026, 11, 1)
    rows = [order("u", ["A", "B", "A"], 1, order_id="1"), order("u", ["A", "B", "A"], 1, order_id="1"),
            order("u", ["C"], 2, order_id="1"), order("v", ["B", "A", {"title": "no group"}, "D"], 3, order_id="2"),
            order("w", ["A"], 4, order_id="3"), order("w", ["A", "C"], 5)]
    lines_df(spark, [(day, row) for row in rows]).write.parquet(f"{scratch}/event_lines.parquet")
    got = {(r.item_a, r.item_b): tuple(r)[2:] for r in bought_together(spark, scratch).collect()}
    assert got == {("A", "B"): (2, 3, 2, pytest.approx(1.0)), ("A", "C"): (1, 3, 1, pytest.approx(1.0)),
                   ("B", "C"): (1, 2, 1, pytest.approx(1.5))}


@pytest.mark.parametrize("block_items", [1, 7, 100])
def test_long_orders_are_paired_in_blocks(spark, block_items):
    orders = {"long": [f"i{k:03}" for k in range(60)], "short": ["i003", "i001"], "one": ["i000"]}
    lines = spark.createDataFrame([(o, i) for o, items in orders.items() for i in items * 2] + [(None, "i000")],
                                  "order_id string, item_key string")
    items = order_items(lines)
    expected = Counter(pair for found in orders.values() for pair in combinations(sorted(found), 2))
    assert Counter(tuple(r) for r in basket_pairs(items, block_items).collect()) == expected
    assert pair_lift(items, block_items).where("orders > least(orders_a, orders_b)").count() == 0
