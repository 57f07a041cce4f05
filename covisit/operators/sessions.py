"""Nested web-analytics sessions to hits and tracker-shaped events.

Everything works on the nested rows with higher-order array functions and one
``explode`` of the hits, so a session is never regrouped after it is read and
no join is needed: session-level facts (first page, whether an order may be
exported) are computed on the session row before its hits are unrolled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.functions import text as TX
from covisit.functions.events import ORDER, VIEW, size_or_zero

VIEW_ACTION = "2"
CART_ACTION = "3"
PURCHASE_ACTION = "6"
SEARCH = "search"

_IS_PURCHASE = f"coalesce(h.ecommerceaction.action_type = '{PURCHASE_ACTION}', false)"


def purchase_hit_count() -> Column:
    return F.expr(f"size(filter(hits, h -> {_IS_PURCHASE}))").cast("int")


def has_incomplete_product() -> Column:
    """Some product of some hit (views included) lacks a SKU or a quantity;
    NULL or empty product lists are not defects."""
    return F.expr("exists(hits, h -> coalesce(exists(h.product, "
                  "p -> p.productSKU IS NULL OR p.productQuantity IS NULL), false))")


def is_complete_purchase() -> Column:
    return (purchase_hit_count() > 0) & ~has_incomplete_product()


def with_session_facts(sessions: DataFrame, *keep: str) -> DataFrame:
    return sessions.select(
        "dt", "fullvisitorid", "visitid", "hits", *keep,
        F.expr("try_element_at(hits, 1).page.pagePath").alias("first_page"),
        is_complete_purchase().alias("complete"))


def unnest_hits(sessions: DataFrame, *keep: str) -> DataFrame:
    """One row per hit (an empty list gives none): session columns plus ``h``."""
    return sessions.select("dt", "fullvisitorid", "visitid", *keep, F.explode("hits").alias("h"))


def action(h: str = "h") -> Column:
    return F.col(f"{h}.ecommerceaction.action_type")


def is_view() -> Column:
    """Whether a hit is a product view; several products in one fail the job. As
    a filter, the check runs whichever columns are read."""
    return F.expr(
        f"CASE WHEN NOT coalesce(h.ecommerceaction.action_type = '{VIEW_ACTION}', false) THEN false "
        f"WHEN size(h.product) > 1 THEN raise_error(concat("
        f"'a product view hit lists ', size(h.product), ' products')) ELSE true END")


def view_product(h: str = "h") -> Column:
    """The single product of a view hit; NULL for none; several fail the job."""
    return F.expr(
        f"CASE WHEN size({h}.product) > 1 THEN raise_error(concat("
        f"'a product view hit lists ', size({h}.product), ' products')) "
        f"ELSE try_element_at({h}.product, 1) END")


def session_hits(sessions: DataFrame) -> DataFrame:
    return unnest_hits(sessions).select(
        "dt", "fullvisitorid", "visitid", F.col("h.hitNumber").alias("hit_number"),
        action().alias("action_type"), F.col("h.page.pagePath").alias("page_path"),
        size_or_zero(F.col("h.product")).alias("n_products"))


def product_view_hits(sessions: DataFrame) -> DataFrame:
    views = unnest_hits(sessions).where(is_view())
    return views.select("dt", "fullvisitorid", "visitid", F.col("h.hitNumber").alias("hit_number"),
                        view_product().getField("productSKU").alias("sku"))


def complete_purchase_sessions(sessions: DataFrame) -> DataFrame:
    return (sessions.select("dt", "fullvisitorid", "visitid",
                            purchase_hit_count().alias("purchase_hits"),
                            has_incomplete_product().alias("_bad"))
            .where((F.col("purchase_hits") > 0) & ~F.col("_bad")).drop("_bad"))


def _view_columns() -> list[Column]:
    prod = view_product()
    return [
        F.col("h.page.pagePath").alias("url"),
        F.col("h.referer").alias("referrer"),
        prod.getField("productSKU").alias("group_id"),
        prod.getField("v2ProductName").alias("title"),
        prod.getField("productBrand").alias("brand"),
        F.expr(TX.scale_price_sql("try_element_at(h.product, 1).productPrice")).alias("price"),
        F.expr(TX.category_path_sql("try_element_at(h.product, 1).v2productCategory",
                                    TX.VIEW_CATEGORY_SEP)).alias("categories"),
    ]


def export_view_events(sessions: DataFrame) -> DataFrame:
    """One productview event per view hit: dt, user, url, referrer, group_id
    (raw SKU), title, brand, price, categories, first_page."""
    hits = unnest_hits(with_session_facts(sessions), "first_page")
    return (hits.where(is_view())
            .select("dt", F.col("fullvisitorid").alias("user"), *_view_columns(), "first_page"))


def _order_columns() -> list[Column]:
    prods = "coalesce(h.product, array())"
    return [
        F.col("h.transaction.transactionId").alias("order_id"),
        F.expr(f"transform({prods}, p -> {TX.sku_group_sql('p.productSKU')})").alias("group_ids"),
        F.expr(f"transform({prods}, p -> array(coalesce({TX.sku_group_sql('p.productSKU')}, "
               f"p.productSKU), p.productSKU))").alias("skus"),
        F.expr(f"transform({prods}, p -> p.productQuantity)").alias("quantities"),
        F.expr(f"transform({prods}, p -> {TX.scale_price_sql('p.productPrice')})").alias("prices"),
    ]


def export_order_events(sessions: DataFrame) -> DataFrame:
    """One orderconfirmation event per purchase hit of a complete session."""
    hits = unnest_hits(sessions.where(is_complete_purchase()))
    return (hits.where(action() == F.lit(PURCHASE_ACTION))
            .select("dt", F.col("fullvisitorid").alias("user"), *_order_columns()))


def export_search_events(sessions: DataFrame) -> DataFrame:
    """One keyword search event per hit whose path carries the search marker."""
    hits = unnest_hits(sessions).where(TX.is_search_path(F.col("h.page.pagePath")))
    return hits.select("dt", F.col("fullvisitorid").alias("user"),
                       F.col("h.page.pagePath").alias("url"),
                       F.expr(TX.search_term_sql("h.page.pagePath")).alias("query"),
                       F.lit(TX.QUERY_TYPE).alias("query_type"))


def exported_events(sessions: DataFrame, *keep: str) -> DataFrame:
    """All three event kinds in one pass over the hits: one row per event with
    dt, fullvisitorid, first_page, hit fields ``h``, kind and the session
    columns ``keep``. A hit can be both a view and a search."""
    facts = with_session_facts(sessions, *keep)
    hits = unnest_hits(facts, "first_page", "complete", *keep)
    kinds = F.filter(F.array(
        F.when(action() == F.lit(VIEW_ACTION), F.lit(VIEW)),
        F.when(TX.is_search_path(F.col("h.page.pagePath")), F.lit(SEARCH)),
        F.when((action() == F.lit(PURCHASE_ACTION)) & F.col("complete"), F.lit(ORDER)),
    ), lambda k: k.isNotNull())
    return hits.select("dt", "fullvisitorid", "first_page", *keep, "h",
                       F.explode(kinds).alias("kind"))


def events_for_jobs(events: DataFrame, exported_at_ms: int) -> DataFrame:
    """Exported views and orders in the typed-event shape the jobs read:
    dt, user, event_type, local_ms, view_item, products, quantities. Every
    event carries the export time, as the export writes it."""
    is_view = F.col("kind") == F.lit(VIEW)
    prods = "coalesce(h.product, array())"
    return (events.where(F.col("kind").isin(VIEW, ORDER)).select(
        "dt", F.col("fullvisitorid").alias("user"), F.col("kind").alias("event_type"),
        F.lit(int(exported_at_ms)).cast("bigint").alias("local_ms"),
        F.when(is_view, view_product().getField("productSKU")).alias("view_item"),
        F.when(~is_view, F.expr(
            f"transform({prods}, p -> named_struct('group_id', {TX.sku_group_sql('p.productSKU')}))"))
        .alias("products"),
        F.when(~is_view, F.expr(f"transform({prods}, p -> p.productQuantity)")).alias("quantities"),
        F.col("h.transaction.transactionId").alias("order_id")))


def order_sku_groups(sessions: DataFrame) -> DataFrame:
    """Each distinct SKU on purchase hits: sku, group_id, aliases."""
    skus = (unnest_hits(sessions).where(action() == F.lit(PURCHASE_ACTION))
            .select(F.explode("h.product.productSKU").alias("sku"))
            .where(F.col("sku").isNotNull()).distinct())
    return skus.select("sku", TX.sku_group(F.col("sku")).alias("group_id"),
                       TX.sku_aliases(F.col("sku")).alias("aliases"))


def category_paths(sessions: DataFrame) -> DataFrame:
    """Each distinct (category text, separator) of view and purchase hits,
    split as the export does."""
    sep = (F.when(action() == F.lit(VIEW_ACTION), F.lit(TX.VIEW_CATEGORY_SEP))
           .when(action() == F.lit(PURCHASE_ACTION), F.lit(TX.ORDER_CATEGORY_SEP)))
    cats = (unnest_hits(sessions).select(sep.alias("separator"),
                                         F.explode("h.product.v2productCategory").alias("category"))
            .where(F.col("separator").isNotNull() & F.col("category").isNotNull()).distinct())
    return cats.select(
        "category", "separator",
        F.when(F.col("separator") == F.lit(TX.VIEW_CATEGORY_SEP),
               F.expr(TX.category_path_sql("category", TX.VIEW_CATEGORY_SEP)))
        .otherwise(F.expr(TX.category_path_sql("category", TX.ORDER_CATEGORY_SEP))).alias("path"))


def search_term_counts(searches: DataFrame) -> DataFrame:
    return searches.groupBy("dt", "query").agg(F.count(F.lit(1)).alias("searches"),
                                               F.countDistinct("user").alias("users"))


def hits_after_searches(sessions: DataFrame) -> DataFrame:
    """One row per search hit: fullvisitorid, query, and ``after``, the hits from the next
    one to the next search, which still belongs to this search. The hits of a session
    are cut where they stand, so each lies in at most one row and none is regrouped."""
    searches = F.filter(
        F.transform("hits", lambda h, i: F.when(
            TX.is_search_path(h["page"]["pagePath"]),
            F.struct(i.alias("at"), h["page"]["pagePath"].alias("path")))),
        lambda s: s.isNotNull())
    spans = F.expr("transform(searches, (s, k) -> named_struct('path', s.path, 'after', slice(hits, s.at + 2, "
                   "coalesce(try_element_at(searches, k + 2).at, size(hits)) - s.at)))")
    return (sessions.select("fullvisitorid", "hits", searches.alias("searches"))
            .select("fullvisitorid", F.explode(spans).alias("s"))
            .select("fullvisitorid", F.expr(TX.search_term_sql("s.path")).alias("query"), F.col("s.after").alias("after")))


def search_term_products(sessions: DataFrame) -> DataFrame:
    """Products viewed after each search query, before the visitor searched again: query,
    sku, views, visitors and searches (all hits with the query). A view hit with several
    products fails the job, whether a search precedes it or not."""
    checked = sessions.where(F.expr(
        f"forall(hits, h -> CASE WHEN coalesce(h.ecommerceaction.action_type = '{VIEW_ACTION}', false) AND size(h.product) > 1 "
        "THEN raise_error(concat('a product view hit lists ', size(h.product), ' products')) ELSE true END)"))
    viewed = F.expr(f"transform(filter(after, h -> h.ecommerceaction.action_type = '{VIEW_ACTION}'), "
                    "h -> try_element_at(h.product, 1).productSKU)")
    # The search itself is a row without a product; a viewed product without SKU is none.
    rows = hits_after_searches(checked).select(
        "fullvisitorid", "query", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.filter(viewed, lambda s: s.isNotNull()))).alias("sku"))
    counts = (rows.groupBy("query", "sku", "fullvisitorid").agg(F.count("*").alias("n"))
              .groupBy("query", "sku").agg(F.sum("n").alias("views"), F.count("*").alias("visitors")))
    searches = F.max(F.when(F.col("sku").isNull(), F.col("views"))).over(Window.partitionBy("query"))
    return counts.withColumn("searches", searches).where(F.col("sku").isNotNull())


def abandoned_carts(sessions: DataFrame) -> DataFrame:
    """Items put into the cart and not bought since, in whatever session and size:
    fullvisitorid, item_key, last_added_ms, skus (added at that moment)."""
    hits = sessions.select("fullvisitorid", "visitstarttime", F.explode("hits").alias("h")).where(
        action().isin(CART_ACTION, PURCHASE_ACTION))
    moment = F.col("visitstarttime") * 1000 + F.coalesce("h.time", F.lit(0))
    lines = (hits.select("fullvisitorid", action().alias("action"), moment.alias("ms"), F.explode("h.product.productSKU").alias("sku"))
             .where(F.col("sku").isNotNull()).withColumn("item_key", F.coalesce(TX.sku_group(F.col("sku")), "sku")))
    # First per SKU, so that repeated hits are no longer rows when an item's SKUs meet.
    of_sku = lines.groupBy("fullvisitorid", "item_key", "sku").agg(
        F.max(F.when(F.col("action") == CART_ACTION, F.col("ms"))).alias("added"),
        F.max(F.when(F.col("action") == PURCHASE_ACTION, F.col("ms"))).alias("bought"))
    of_item = of_sku.groupBy("fullvisitorid", "item_key").agg(
        F.max("added").alias("last_added_ms"), F.max("bought").alias("bought"),
        F.collect_list(F.struct("sku", "added")).alias("found"))
    latest = F.filter("found", lambda x: x["added"] == F.col("last_added_ms"))
    return (of_item.where(F.col("last_added_ms").isNotNull()
                          & (F.col("bought").isNull() | (F.col("bought") < F.col("last_added_ms"))))
            .select("fullvisitorid", "item_key", "last_added_ms",
                    F.array_sort(F.transform(latest, lambda x: x["sku"])).alias("skus")))
