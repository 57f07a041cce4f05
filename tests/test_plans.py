"""Physical plans: no Python evaluation, no cartesian products, and day
filters that reach the scan."""

import pytest

from covisit.plans import export, neighbors, ratings, sales

QUERIES = [neighbors.parse_event_lines, neighbors.event_line_quarantine, neighbors.merged_user_scores,
           neighbors.item_cosine_pairs, neighbors.item_cosine_pairs_sampled, neighbors.similarity_error,
           neighbors.visitor_event_sessions, sales.trailing_top_sellers, sales.order_line_quantities,
           export.export_order_events, export.item_neighbors_from_sessions, ratings.ratings_similarity,
           ratings.ratings_item_index]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_day_range_reaches_the_scan(spark, sf001):
    plan = plan_text(neighbors.merged_user_scores(spark, sf001))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(sales.daily_units(spark, sf001))
    assert "ReadSchema: struct<dt:date,line:string>" in plan
    plan = plan_text(export.session_hits(spark, sf001))
    assert "visitstarttime" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("query", [neighbors.valid_events, neighbors.merged_user_scores,
                                   sales.daily_units],
                         ids=lambda q: q.__name__)
def test_each_line_is_parsed_once(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    assert plan.count("from_json(") == 1


def test_scores_are_summed_by_user_and_item(spark, sf001):
    plan = plan_text(neighbors.merged_user_scores(spark, sf001))
    assert "hashpartitioning(user#" in plan and ", item_key#" in plan


def test_session_scans_read_only_needed_nested_fields(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_text(export.search_term_counts(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "pagePath" in schema and "product" not in schema and "referer" not in schema
