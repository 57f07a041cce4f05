"""Session export rules on hand-made sessions, and the export round trip."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covisit.operators import events as ev
from covisit.operators import sessions as ss
from covisit.plans.export import run_export
from covisit.sources.tables import read_web_sessions

D = dt.date(2026, 11, 27)


def product(sku, qty=1, cat="a b,c", price=745000000, name="N", brand="B"):
    return {"productSKU": sku, "v2ProductName": name, "v2productCategory": cat,
            "productBrand": brand, "productPrice": price, "productQuantity": qty}


def hit(n, action="0", path="/p", products=None, tx=None):
    return {"hitNumber": n, "time": n * 1000, "referer": "/r", "page": {"pagePath": path},
            "ecommerceaction": None if action is None else {"action_type": action},
            "transaction": {"transactionId": tx}, "product": products}


def sessions_df(spark, data_dir, sessions):
    schema = read_web_sessions(spark, data_dir).schema
    rows = [{"fullvisitorid": v, "visitid": i, "visitstarttime": 1, "dt": D,
             "device": {"browser": "b", "operatingSystem": "o", "deviceCategory": "c"}, "hits": h}
            for i, (v, h) in enumerate(sessions)]
    return spark.createDataFrame(rows, schema)


def test_sku_groups(spark, odd):
    s = sessions_df(spark, odd, [("v", [hit(1, "6", products=[product("AB-40"), product("A-1-22x"),
                                                               product("ABC")], tx="t")])])
    groups = {r.sku: (r.group_id, list(r.aliases)) for r in ss.order_sku_groups(s).collect()}
    assert groups == {"AB-40": ("AB", ["AB", "AB-40"]), "A-1-22x": ("A-1", ["A-1", "A-1-22x"]),
                      "ABC": (None, ["ABC", "ABC"])}


def test_view_with_null_quantity_blocks_the_order_only(spark, odd):
    s = sessions_df(spark, odd, [("v", [hit(1, "2", products=[product("X-1", qty=None)]),
                                         hit(2, "6", products=[product("Y-2")], tx="t")])])
    assert ss.export_order_events(s).count() == 0
    assert [r.group_id for r in ss.export_view_events(s).collect()] == ["X-1"]


def test_null_product_list_is_no_defect(spark, odd):
    s = sessions_df(spark, odd, [("v", [hit(1, "0", products=None),
                                         hit(2, "6", products=[product("Y-2")], tx="t")])])
    orders = ss.export_order_events(s).collect()
    assert [(list(r.group_ids), list(r.quantities)) for r in orders] == [(["Y"], [1])]


def test_view_hit_with_two_products_fails(spark, odd):
    s = sessions_df(spark, odd, [("v", [hit(1, "2", products=[product("A-1"), product("B-2")])])])
    with pytest.raises(PySparkException):
        ss.export_view_events(s).collect()
    with pytest.raises(PySparkException):  # also if no column is read
        ss.product_view_hits(s).count()


def test_price_and_categories(spark, odd):
    s = sessions_df(spark, odd, [("v", [hit(1, "2", path="/first", products=[product("A-1")]),
                                         hit(2, "2", products=[product("B-2", cat=None, price=None)]),
                                         hit(3, "6", products=[product("C-3", cat="x y|z|")], tx="t")])])
    views = ss.export_view_events(s).orderBy("group_id").collect()
    assert views[0].price == 74.5
    assert [(c.name, c.slug) for c in views[0].categories] == [("a b", "a-b"), ("c", "c")]
    assert views[1].price is None and list(views[1].categories) == []
    assert views[1].first_page == "/first"
    paths = {(r.category, r.separator): [(c.name, c.slug) for c in r.path]
             for r in ss.category_paths(s).collect()}
    assert paths[("x y|z|", "|")] == [("x y", "x-y"), ("z", "z"), ("", "")]


def test_search_terms(spark, odd):
    s = sessions_df(spark, odd, [("v", [hit(1, "0", path="/c/?q=Bolsa+Couro&page=2"),
                                         hit(2, "2", path="/c/?x=1&q=nope", products=[product("A-1")]),
                                         hit(3, "2", path="/?q=a/?q=b", products=[product("A-1")])])])
    got = sorted(r.query for r in ss.export_search_events(s).collect())
    assert got == ["Bolsa+Couro&page=2", "a/?q=b"]
    kinds = sorted(r.kind for r in ss.exported_events(s).collect())
    assert kinds == ["productview", "productview", "search", "search"]


def test_export_round_trip_feeds_the_jobs(spark, sf001, scratch):
    sessions = read_web_sessions(spark, sf001)
    out = f"{scratch}/events"
    summary = run_export(spark, sessions, out, 1796083200000)
    counts = {r.kind: r["count"] for r in summary.groupBy("kind").count().collect()}
    written = spark.read.text(out).select(F.col("dt").cast("date"), F.col("value").alias("line"))
    assert written.count() == sum(counts.values())
    assert any(p.startswith("dt=") for p in os.listdir(out))
    typed = ev.typed_lines(written)
    valid = ev.valid_events(typed)
    assert valid.count() == sum(counts.values())
    by_type = {r.event_type: r["count"] for r in valid.groupBy("event_type").count().collect()}
    assert by_type == counts
    assert ev.order_line_quantities(ev.sales_orders(typed)).count() > 0


def test_export_can_carry_hit_time(spark, odd, scratch):
    s = sessions_df(spark, odd, [("v", [hit(1, "2", products=[product("A-1")]), hit(2, "0", path="/?q=x")])])
    run_export(spark, s, f"{scratch}/events", 99, use_hit_time=True)
    written = spark.read.json(f"{scratch}/events").collect()
    times = sorted((r.event.local_timestamp, r.event.created_at) for r in written)
    assert times == [(1000 + 1000, 99), (1000 + 2000, 99)]


def test_jobs_on_exported_lines_match_the_session_reports(spark, sf001, scratch):
    from covisit.plans import export
    from covisit.plans.neighbors import run_item_neighbors
    from covisit.plans.sales import run_top_sellers
    sessions, as_of_ms = export.sessions_in_range(spark, sf001)
    run_export(spark, sessions, f"{scratch}/events", as_of_ms)
    lines = spark.read.text(f"{scratch}/events").select(F.col("dt").cast("date"),
                                                       F.col("value").alias("line"))
    lists = run_item_neighbors(spark, lines, f"{scratch}/p1", f"{scratch}/nb", as_of=as_of_ms)
    want = export.item_neighbors_from_sessions(spark, sf001)
    assert {(r.item_key, tuple(r.similarity_items)) for r in lists.collect()} == \
        {(r.item_key, tuple(r.similarity_items)) for r in want.collect()}
    ranking = run_top_sellers(spark, lines, f"{scratch}/p2", f"{scratch}/top", as_of=as_of_ms)
    assert [tuple(r) for r in ranking.collect()] == \
        [tuple(r) for r in export.top_sellers_from_sessions(spark, sf001).collect()]


def test_views_belong_to_the_latest_search_before_them(spark):
    def hit(path=None, action=None, skus=None):
        return {"page": {"pagePath": path}, "ecommerceaction": {"action_type": action},
                "product": None if skus is None else [{"productSKU": s} for s in skus]}
    hits = [hit("/p", "2", ["early"]), hit("/?q=red"), hit("/p", "2", ["A"]), hit("/p", "3", ["cart"]),
            hit("/?q=blue", "2", ["A"]), hit("/p", "2", [None]), hit("/p", "2", []), hit("/p", "2"), hit("/p", "2", ["B"]),
            hit("/?q=red&page=2"), hit("/?q=red")]
    schema = ("fullvisitorid string, hits array<struct<page: struct<pagePath: string>, "
              "ecommerceaction: struct<action_type: string>, product: array<struct<productSKU: string>>>>")
    visits = [("u", hits), ("u", hits), ("v", [hit("/?q=red"), hit("/p", "2", ["A"])]), ("w", [])]
    got = ss.search_term_products(spark.createDataFrame(visits, schema))
    assert {tuple(r) for r in got.collect()} == {("red", "A", 5, 2, 5), ("blue", "B", 2, 1, 2)}
    several = spark.createDataFrame([("u", [hit("/p", "2", ["A", "B"])])], schema)
    with pytest.raises(PySparkException, match="lists 2 products"):
        ss.search_term_products(several).count()
