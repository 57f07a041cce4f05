"""Line validity, conversions and interactions on hand-made lines."""

import json
import math

from pyspark.sql import functions as F

from covisit.operators import events as ev
from covisit.operators import scoring as sc
from tests.helpers import day, line, lines_df

AS_OF = 1502685428091


def typed(spark, rows, keep_line=True):
    return ev.typed_lines(lines_df(spark, [(day(0), r) for r in rows]), keep_line)


def test_quarantine_reasons_in_order(spark):
    good = line(item="A")
    rows = [
        good,
        "  " + good + "  ",
        good + " trailing",
        good + " " + good,
        good.replace('"', "'"),
        "",
        "null",
        good[:40],
        line(tracker="Fish", item="A"),
        line(user="", item="A"),
        line(user="u", item="A", drop=("identifiers",)),
        line(user=123, item="A"),
        line(item="A", drop=("local_timestamp",)),
        line(item="A", ts=None),
        line(item="A", ts="ontem"),
        line(item="A", ts="2.7"),
        line(item="A", ts=" 12"),
    ]
    got = [r.reason for r in ev.quarantine(typed(spark, rows)).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == ["not_json"] * 6 + ["wrong_tracker", "no_user", "no_user", "no_user", "no_timestamp",
                                     "no_timestamp", "bad_timestamp", "bad_timestamp",
                                     "bad_timestamp"]


def test_timestamp_forms(spark):
    rows = [line(item="A", ts=t) for t in (12, 2.7, -2.7, "12", "+12", "-3", 1793562416680.5)]
    got = [r.local_ms for r in ev.valid_events(typed(spark, rows)).collect()]
    assert sorted(got) == sorted([12, 2, -2, 12, 12, -3, 1793562416680])


def test_search_response_without_user_gives_nothing(spark):
    raw = json.dumps({"event": {"source": {"tracker": "hawk"}, "type": "search_response",
                                "details": {"request": {"q": "x"}}}})
    t = typed(spark, [raw])
    assert ev.valid_events(t).count() == 0
    assert ev.order_line_quantities(ev.sales_orders(t)).count() == 0


def test_single_operator_goldens(spark):
    view = line(user="a", item="V", ts=1502589588052)
    order = line(user="a", etype="orderconfirmation", ts=1502582415616, products=["P", "Q"],
                 quantities=[1, 1], order_id="o")
    t = typed(spark, [view, order])
    scored = ev.scored_interactions(ev.valid_events(t), AS_OF, 0.5, 2.0, 1.5).collect()
    by_item = {r.item_key: r.score for r in scored}
    assert math.isclose(by_item["V"], 0.111565, rel_tol=1e-5)
    assert math.isclose(by_item["P"], 0.446260, rel_tol=1e-5)
    assert math.isclose(by_item["Q"], 0.446260, rel_tol=1e-5)
    sold = {r.item_key: r.quantity for r in ev.order_line_quantities(ev.sales_orders(t)).collect()}
    assert sold == {"P": 1, "Q": 1}


def test_ages_are_floored_and_future_events_boosted(spark):
    rows = [line(item=i, ts=AS_OF - ms) for i, ms in
            (("h23", 23 * 3_600_000), ("h24", 24 * 3_600_000), ("future", -1))]
    ages = {r.item_key: r.age_days for r in
            ev.scored_interactions(ev.valid_events(typed(spark, rows)), AS_OF).collect()}
    assert ages == {"h23": 0, "h24": 1, "future": -1}


def test_order_with_word_timestamp_counts_for_sales_only(spark):
    t = typed(spark, [line(etype="orderconfirmation", ts="abc", products=["A"], quantities=[2])])
    assert ev.valid_events(t).count() == 0
    assert [r.quantity for r in ev.order_line_quantities(ev.sales_orders(t)).collect()] == [2]


def test_lenient_quantities(spark):
    t = typed(spark, [line(etype="orderconfirmation", products=["A", "B"], quantities=["2", 2.7]),
                      line(etype="orderconfirmation", products=["C"], quantities=["2.7"]),
                      line(etype="orderconfirmation", products=["D"], quantities=["dois"]),
                      line(etype="orderconfirmation", products=["E"], quantities=[None])])
    sold = {r.item_key: r.quantity for r in ev.order_line_quantities(ev.sales_orders(t)).collect()}
    assert sold == {"A": 2, "B": 2}


def test_broken_product_prefix_and_all_or_nothing(spark):
    order = line(etype="orderconfirmation", products=["A", {"id": 1}, "B"], quantities=[1, 1, 1])
    null_group = line(etype="orderconfirmation", products=["C", {"group_id": None}, "D"],
                      quantities=[1, 1, 1])
    t = typed(spark, [order, null_group])
    neighbours = [r.item_key for r in ev.order_interactions(ev.valid_events(t)).collect()]
    assert sorted(neighbours) == ["A", "C"]
    assert ev.order_line_quantities(ev.sales_orders(t)).count() == 0


def test_odd_product_ends_the_order_and_odd_view_group_counts_as_none(spark):
    t = typed(spark, [line(etype="orderconfirmation", order_id="o", products=["A"]).replace(
                          '[{"group_id": "A"}]', '[{"group_id": "A"}, "x", {"group_id": "B"}]'),
                      line(item=12), line(item={"a": 1}), line(item="V")])
    valid = ev.valid_events(t)
    assert valid.count() == 4
    assert [r.item_key for r in ev.order_interactions(valid).collect()] == ["A"]
    assert [r.item_key for r in ev.view_interactions(valid).collect()] == ["V"]


def test_zip_cuts_to_shorter_list(spark):
    t = typed(spark, [line(etype="orderconfirmation", products=["A", "B"], quantities=[3]),
                      line(etype="orderconfirmation", products=["C"])])
    sold = [(r.item_key, r.quantity) for r in ev.order_line_quantities(ev.sales_orders(t)).collect()]
    assert sold == [("A", 3)]
    items = sorted(r.item_key for r in ev.order_interactions(ev.valid_events(t)).collect())
    assert items == ["A", "B", "C"]


def test_two_day_goldens_of_daily_scores(spark):
    views = {0: "0 1 1 2 3 3", 1: "0 0 1 1 2 2 3", 2: "1 1 2 3", 3: "0 1"}
    rows = [(day(0), line(user=str(u), item=i)) for u, items in views.items() for i in items.split()]
    rows.append((day(0), line(user="3", etype="orderconfirmation", products=["2", "3"])))
    rows += [(day(1), line(user="0", item="3")), (day(1), line(user="0", item="3")),
             (day(1), line(user="1", item="1")), (day(1), line(user="1", item="1")),
             (day(1), line(user="2", etype="orderconfirmation", products=["0"])),
             (day(1), line(user="3", item="1")), (day(1), line(user="3", item="0"))]
    valid = ev.valid_events(ev.typed_lines(lines_df(spark, rows)))
    scored = ev.scored_interactions(valid, 10 * 86_400_000, 0.5, 6.0, 0.0)
    daily = {(r.dt.day, r.user, r.item_key): r.score for r in sc.daily_user_scores(scored).collect()}
    assert daily[(1, "0", "3")] == 1.0 and daily[(1, "3", "2")] == 6.0
    assert daily[(2, "2", "0")] == 6.0 and daily[(2, "3", "1")] == 0.5
    merged = {(r.user, r.item_key): r.score for r in sc.merged_user_scores(scored).collect()}
    assert merged[("0", "3")] == 2.0 and merged[("2", "0")] == 6.0 and merged[("3", "2")] == 6.0


def test_event_days_do_not_depend_on_session_time_zone(spark, sf001):
    from covisit.plans import sales
    utc = sorted(tuple(r) for r in sales.late_event_lag(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        local = sorted(tuple(r) for r in sales.late_event_lag(spark, sf001).collect())
        days = sorted(tuple(r) for r in sales.event_time_daily_units(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
    assert days == sorted(tuple(r) for r in sales.event_time_daily_units(spark, sf001).collect())


def test_quarantine_job_counts_reasons(spark, odd, scratch):
    from covisit.plans import neighbors
    from covisit.sources.tables import read_event_lines
    counts = neighbors.run_quarantine(spark, read_event_lines(spark, odd), f"{scratch}/q")
    written = spark.read.parquet(f"{scratch}/q")
    by_reason = {r.reason: r["count"] for r in written.groupBy("reason").count().collect()}
    assert {k: v for k, v in counts.items() if v} == by_reason
    assert sum(counts.values()) == written.count() > 0
