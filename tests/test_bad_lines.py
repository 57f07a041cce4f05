"""Lines that look almost right, made up for these tests."""

import json

from covisit.operators import events as ev
from covisit.plans import neighbors

GOOD = {"event": {"source": {"tracker": "fish"}, "identifiers": {"djUCID": {"value": "u1"}}, "type": "productview",
                  "local_timestamp": 1764547200000, "details": {"product": {"group_id": "A"}}}}


def write_lines(spark, folder, lines):
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    rows.selectExpr("date'2026-11-30' AS dt", "line").write.parquet(f"{folder}/event_lines.parquet")


def with_clock(value):
    return json.dumps({"event": GOOD["event"] | {"local_timestamp": value}})


def test_text_after_a_closing_bracket_is_not_json(spark):
    good = json.dumps(GOOD)
    lines = {good: True, f" {good} ": True, good + "] oops": False, good + "]": False, good + " x": False,
             f"{good}, {good}": False, "null": False, "": False, good[:-1]: False}
    rows = spark.createDataFrame([(line,) for line in lines], "line string").selectExpr("date'2026-11-30' AS dt", "line")
    assert {r.line: r.json_ok for r in ev.typed_lines(rows, keep_line=True).collect()} == lines


def test_quarantine_without_bad_lines_is_empty(spark, scratch):
    write_lines(spark, scratch, [json.dumps(GOOD)])
    assert neighbors.event_line_quarantine(spark, scratch).collect() == []


def test_a_clock_in_nanoseconds_is_set_aside(spark, scratch):
    write_lines(spark, scratch, [json.dumps(GOOD), with_clock(1764547200000000000)])
    assert [r.reason for r in neighbors.event_line_quarantine(spark, scratch).collect()] == ["bad_timestamp"]
    assert neighbors.valid_events(spark, scratch).count() == 1
