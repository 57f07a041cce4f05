"""Readers and writers: dated text folders, CSV ratings, nested partials,
staging tables and parameterised SQL."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covisit.operators import ratings as rt
from covisit.plans import sales
from covisit.sources import sinks
from covisit.sources.tables import (day_range, in_range, read_event_line_folders, read_event_lines,
                                    read_ratings_csv, to_epoch_ms)


def test_dated_text_folders_read_like_the_table(spark, odd, scratch):
    table = read_event_lines(spark, odd)
    for r in table.select("dt").distinct().collect():
        folder = os.path.join(scratch, f"dt={r.dt.isoformat()}")
        os.makedirs(folder)
        rows = [x.line for x in table.where(F.col("dt") == r.dt).collect()]
        with gzip.open(os.path.join(folder, "part-0.gz"), "wt", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    folders = read_event_line_folders(spark, scratch)
    lo, hi = day_range(to_epoch_ms("2026-12-01"), 7, 3)
    got = sorted(tuple(r) for r in in_range(folders, lo, hi).collect())
    want = sorted(tuple(r) for r in in_range(table, lo, hi).collect())
    assert got == want
    plan = in_range(folders, lo, hi)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_csv_ratings(spark, scratch):
    path = os.path.join(scratch, "ratings.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write("fv,sku,score\nu,a,1.5\nu,,2\nv,b,\n")
    rows = {tuple(r) for r in read_ratings_csv(spark, path).collect()}
    assert rows == {("u", "a", 1.5), ("u", None, 2.0), ("v", "b", None)}


# Texts made up for the test: all that CSV files often lose.
ODD_TEXTS = ["", " ", " both ends ", "007", "a,b", 'say "hi"', '"', "back\\slash", "\\", "two\nlines", "win\r\ndows", "old\rmac", "é漢😀",
             "#no comment", "null", "\\N", "tab\t", "NaN", "fv,sku,score"]


def test_csv_texts_are_kept(spark, scratch):
    rows = [(text, other, float(k)) for k, text in enumerate(ODD_TEXTS) for other in (text, None)]
    quoted = lambda text: "" if text is None else '"' + text.replace('"', '""') + '"'
    for part in range(2):
        with gzip.open(os.path.join(scratch, f"{part}.csv.gz"), "wt", encoding="utf-8", newline="") as f:
            f.write("fv,sku,score\n" + "".join(f"{quoted(a)},{quoted(b)},{c}\n" for a, b, c in rows[part::2]))
    assert sorted(map(repr, map(tuple, read_ratings_csv(spark, scratch).collect()))) == sorted(map(repr, rows))


def test_parameterised_sql_and_preview(spark):
    df = spark.createDataFrame([("u", "a", 1.0), ("v", "a", 2.0), ("w", "b", 3.0)],
                               "fv string, sku string, score float")
    got = rt.query_ratings(df, "SELECT fv FROM ratings WHERE sku = :sku ORDER BY fv", {"sku": "a"})
    assert [r.fv for r in got.collect()] == ["u", "v"]
    assert [r.fv for r in rt.preview(df, 2, "fv").collect()] == ["u", "v"]


def test_staging_table_is_replaced(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "n int, kind string")
    sinks.materialize_table(df, "covisit_staging_test", os.path.join(scratch, "t"))
    sinks.materialize_table(df.union(df), "covisit_staging_test", os.path.join(scratch, "t"))
    assert spark.table("covisit_staging_test").count() == 2


def test_filed_days_from_folder_names(spark, scratch):
    from covisit.sources.tables import filed_days
    for d in ("2026-11-02", "2026-11-05"):
        os.makedirs(os.path.join(scratch, f"dt={d}"))
        with gzip.open(os.path.join(scratch, f"dt={d}", "part-0.gz"), "wt") as f:
            f.write("{}\n")
    lines = read_event_line_folders(spark, scratch)
    assert filed_days(lines) == {dt.date(2026, 11, 2), dt.date(2026, 11, 5)}


def test_missing_day_fails_the_line_count(spark, scratch):
    rows = [(dt.date(2026, 11, d), "{}") for d in (24, 25, 27, 28, 30)]
    spark.createDataFrame(rows, "dt date, line string").write.parquet(os.path.join(scratch, "event_lines.parquet"))
    with pytest.raises(PySparkException, match="no input for day 2026-11-26"):
        sales.day_range_lines(spark, scratch).count()


def test_schema_pruning_keeps_only_named_paths():
    from pyspark.sql import types as T

    from covisit.schemas import WEB_SESSIONS, prune
    narrow = prune(WEB_SESSIONS, ["dt", "hits.page.pagePath", "hits.product.productSKU"])
    assert [f.name for f in narrow.fields] == ["dt", "hits"]
    hit = narrow["hits"].dataType.elementType
    assert [f.name for f in hit.fields] == ["page", "product"]
    assert hit["product"].dataType.elementType == T.StructType([T.StructField("productSKU", T.StringType())])
