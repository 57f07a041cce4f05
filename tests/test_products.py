"""Product reports on a few lines whose results are worked out by hand."""

import datetime as dt
import json

from covisit.operators.catalog import page_feed
from covisit.operators.sessions import abandoned_carts
from covisit.plans import products
from tests.helpers import DAY_MS, line, lines_df

DAY = dt.date(2026, 11, 2)


def view(item, ts, user="u", **facts):
    found = json.loads(line(user=user, item=item, ts=ts))
    found["event"]["details"]["product"] |= facts
    return json.dumps(found)


def write(spark, folder, rows):
    lines_df(spark, rows).write.parquet(f"{folder}/event_lines.parquet")


def test_latest_view_gives_all_facts(spark, scratch):
    whole = {"title": "New", "brand": {"name": "B"}, "price": {"current": 2.5}, "url": "/a", "images": ["1", "2"],
             "main_category_path": [{"name": "x", "slug": "y"}, {"name": "z"}]}
    write(spark, scratch, [
        (DAY, view("A", 10, title="Old", url="/old")), (DAY, view("A", 30, **whole)), (DAY, view("A", 20, title="Between")),
        (DAY, view("B", 5, title="filed later")), (DAY - dt.timedelta(days=1), view("B", 5, title="z")),
        (DAY, view("C", 1, title="a")), (DAY, view("C", 1, title="b")), (DAY, view("C", 1, title="b")), (DAY, "broken")])
    got = {r.item_key: tuple(r)[1:] for r in products.product_catalog(spark, scratch).collect()}
    assert got == {"A": ("New", "B", 2.5, "/a", "1", ["x", "z"], 10, 30),
                   "B": ("filed later", None, None, None, None, None, 5, 5), "C": ("b", None, None, None, None, None, 1, 1)}


def test_pages_show_neighbours_before_best_sellers(spark):
    catalog = spark.createDataFrame([(i, i.lower(), 1.0, "/" + i) for i in "ABCDE"],
                                    "item_key string, title string, price double, url string")
    pairs = spark.createDataFrame([("A", "B", 0.5), ("A", "C", 0.9), ("A", "X", 1.0)], "item_a string, item_b string, score double")
    units = spark.createDataFrame([("B", 9), ("D", 5), ("A", 5), ("Y", 99)], "item_key string, units long")
    pages = {}
    for row in sorted(page_feed(catalog, pairs, units, 3).collect()):
        assert row.title == row.item_key.lower() and row.url == "/" + row.item_key
        pages.setdefault(row.page_key, []).append(row.item_key + row.source[0])
        assert row.rank == len(pages[row.page_key])
    assert pages == {"A": ["Cn", "Bn", "Dt"], "B": ["An", "Dt"], "C": ["An", "Bt", "Dt"], "D": ["Bt", "At"],
                     "E": ["Bt", "At", "Dt"]}


def test_orders_within_a_week_after_viewing(spark, scratch):
    order = lambda user, items, ts: (DAY, line(user=user, etype="orderconfirmation", products=items, ts=ts))
    write(spark, scratch, [
        (DAY, view("A", 100)), (DAY, view("A", 100)), order("u", ["B", "A"], 100 + 7 * DAY_MS), order("u", ["C"], 101 + 7 * DAY_MS),
        (DAY, view("A", 50, "v")), order("v", ["B"], 50), (DAY, view("D", 60, "v")), order("w", ["B"], 70)])
    got = {(r.viewed_key, r.ordered_key): tuple(r)[2:] for r in products.bought_after_viewing(spark, scratch).collect()}
    assert got == {("A", "B"): (1, 2, 0.5), ("A", "A"): (1, 2, 0.5)}


def test_carts_without_a_later_purchase(spark):
    schema = ("fullvisitorid string, visitstarttime long, hits array<struct<time: long, "
              "ecommerceaction: struct<action_type: string>, product: array<struct<productSKU: string>>>>")

    def hit(time, action, *skus):
        return {"time": time, "ecommerceaction": {"action_type": action}, "product": [{"productSKU": s} for s in skus]}
    visits = [("u", 1, [hit(None, "3", "G-1", "H-1", None), hit(500, "3", "G-2", "G-3", "K")]),
              ("u", 2, [hit(0, "6", "H-9"), hit(0, "2", "K")]),
              ("v", 1, [hit(5, "6", "G-1"), hit(6, "3", "G-1")]), ("w", 1, [hit(5, "3", "G-1"), hit(5, "6", "G-1")])]
    got = [tuple(r) for r in abandoned_carts(spark.createDataFrame(visits * 2, schema)).collect()]
    assert sorted(got) == [("u", "G", 1500, ["G-2", "G-3"]), ("u", "K", 1500, ["K"]), ("v", "G", 1006, ["G-1"])]
