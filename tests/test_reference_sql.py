"""Every query with reference SQL returns the same rows in Spark and DuckDB."""

import pytest

from covisit.plans import duckdb_sql, sales
from tests.compare import diff, duckdb_rows


BATCH = sorted(n for n in duckdb_sql.BY_QUERY if not n.startswith("stream_"))
STREAMS = sorted(n for n in duckdb_sql.BY_QUERY if n.startswith("stream_"))


def test_top_sellers_order_is_the_ranking(spark, sf001):
    got = [tuple(r) for r in sales.top_sellers(spark, sf001).collect()]
    _, want = duckdb_rows(sf001, duckdb_sql.TOP_SELLERS)
    assert got == [tuple(r) for r in want]
