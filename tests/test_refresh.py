"""Daily partial stores: build, reuse, force, restart, and equality with a
full rebuild."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from covisit.plans.neighbors import run_item_neighbors
from covisit.plans.sales import run_top_sellers
from covisit.sources.tables import read_event_lines, to_epoch_ms
from tests.helpers import line

AS_OF = to_epoch_ms("2026-12-01")


def statuses(df):
    return {r.dt: (r.status, r[2], r[3]) for r in df.collect()}


def test_neighbour_job_writes_outputs(spark, sf001, scratch):
    lines = read_event_lines(spark, sf001)
    lists = run_item_neighbors(spark, lines, f"{scratch}/store", f"{scratch}/nb",
                               users_matrix_out=f"{scratch}/users")
    users = spark.read.json(f"{scratch}/users")
    assert lists.count() > 0 and users.count() > 0
    assert set(users.columns) == {"user_id", "interacted_items"}
    for row in lists.collect():
        scores = [(-e.score, e.key) for e in row.similarity_items]
        assert scores == sorted(scores)


def test_day_range_lines_fails_on_a_missing_day(spark, sf001, scratch):
    from pyspark.errors import PySparkException

    from covisit.plans.sales import day_range_lines
    lines = read_event_lines(spark, sf001)
    lines.where(F.col("dt") != dt.date(2026, 11, 26)).write.parquet(f"{scratch}/event_lines.parquet")
    with pytest.raises(PySparkException):
        day_range_lines(spark, scratch).collect()
    with pytest.raises(ValueError):
        day_range_lines(spark, sf001, days_init=3, days_end=7)
    assert [r.lines for r in day_range_lines(spark, sf001).collect()] == [109, 88, 123, 128, 159]
