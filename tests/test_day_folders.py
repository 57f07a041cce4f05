"""Jobs on folders named by path templates, started at any time of day."""

import datetime as dt
import gzip
import math
import os

import pytest
from covisit.plans import day_folders as df
from covisit.sources.tables import to_epoch_ms
from tests.helpers import line

DAY = dt.date(2026, 11, 30)
AS_OF = "2026-12-01T03:07:00Z"


def at(text):
    return to_epoch_ms(text)


def order(user, products, quantities, ts):
    return line(user=user, etype="orderconfirmation", products=products, quantities=quantities, ts=ts)


def file_day(root, day, files):
    folder = f"{root}/log-{day}/lines"
    os.makedirs(folder)
    for k, lines in enumerate(files):
        with gzip.open(f"{folder}/{k}.gz", "wt") as out:
            out.write("\n".join(lines))
    return f"{root}/log-{{}}/lines"


@pytest.fixture
def source(scratch):
    """Two days: views just before and after 03:07 the day before the run, and orders."""
    file_day(scratch, DAY - dt.timedelta(days=1), [[order("v", ["A", "B"], [1, 2], at("2026-11-29T12:00:00"))]])
    return file_day(scratch, DAY, [
        [line(user="u", item="A", ts=at("2026-11-30T03:06:59")), line(user="u", item="B", ts=at("2026-11-30T03:07:01"))],
        [order("v", ["B"], [5], at("2026-11-30T03:07:00")), "", "not json"]])


def test_events_age_from_the_start_time(spark, source, scratch):
    df.run_item_neighbors(spark, source, f"{scratch}/partial-{{}}", f"{scratch}/out", AS_OF, 2, 1,
                          users_matrix_out=f"{scratch}/users")
    users = {r.user_id: {i.key: i.score for i in r.interacted_items} for r in spark.read.json(f"{scratch}/users").collect()}
    day = math.exp(-0.03)
    expected = {"u": {"A": 0.5 * day, "B": 0.5}, "v": {"A": 6 * day, "B": 6 * day + 6 * day}}
    assert users.keys() == expected.keys()
    for user, items in expected.items():
        assert users[user] == pytest.approx(items, rel=1e-6)


def test_neighbour_lists_by_hand(spark, source, scratch):
    lists = df.run_item_neighbors(spark, source, f"{scratch}/partial-{{}}", f"{scratch}/out", AS_OF, 2, 1, decay=0.0)
    cosine = (0.5 * 0.5 + 6 * 12) / math.sqrt((0.25 + 36) * (0.25 + 144))
    assert {r.item_key: [(i.key, pytest.approx(i.score)) for i in r.similarity_items] for r in lists.collect()} == {
        "A": [("B", pytest.approx(cosine))], "B": [("A", pytest.approx(cosine))]}


def test_partials_of_another_hour_equal_new_ones(spark, source, scratch):
    def lists(partial, as_of, out):
        return sorted(df.run_item_neighbors(spark, source, partial, f"{scratch}/{out}", as_of, 2, 1).collect())
    df.run_item_neighbors(spark, source, f"{scratch}/old/{{}}", f"{scratch}/first", "2026-12-01T23:59:00Z", 2, 1)
    before = os.stat(f"{scratch}/old/{DAY}").st_mtime_ns
    reused = lists(f"{scratch}/old/{{}}", AS_OF, "second")
    assert os.stat(f"{scratch}/old/{DAY}").st_mtime_ns == before
    assert reused == lists(f"{scratch}/new/{{}}", AS_OF, "third")


def test_stored_days_are_reused_unless_forced(spark, source, scratch):
    partial = f"{scratch}/sold/{{}}"
    ranking = df.run_top_sellers(spark, source, partial, f"{scratch}/out", AS_OF, 2, 1)
    assert [tuple(r) for r in ranking.collect()] == [("B", 7), ("A", 1)]
    with gzip.open(f"{scratch}/log-{DAY}/lines/9.gz", "wt") as late:
        late.write(order("w", ["A"], [10], at("2026-11-30T05:00:00")))
    again = df.run_top_sellers(spark, source, partial, f"{scratch}/out", AS_OF, 2, 1)
    assert [tuple(r) for r in again.collect()] == [("B", 7), ("A", 1)]
    forced = df.run_top_sellers(spark, source, partial, f"{scratch}/out", AS_OF, 2, 1, force="yes")
    assert [tuple(r) for r in forced.collect()] == [("A", 11), ("B", 7)]


def test_missing_days_and_inverted_ranges_fail(spark, source, scratch):
    for first, last, message in ((3, 1, "2026-11-28"), (1, 2, "inverted")):
        with pytest.raises(ValueError, match=message):
            df.run_top_sellers(spark, source, f"{scratch}/sold/{{}}", f"{scratch}/out", AS_OF, first, last)
    with pytest.raises(ValueError, match="no place"):
        df.run_top_sellers(spark, source, f"{scratch}/sold", f"{scratch}/out", AS_OF, 2, 1)
