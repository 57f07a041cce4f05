"""Session export: nested web-analytics sessions of a day range to the
tracker's event schema (views, searches, orders), and the jobs run on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit import session as S
from covisit.functions import text as TX
from covisit.functions import events as E
from covisit.functions.events import ORDER, VIEW, TRACKER
from covisit.operators import events as ev
from covisit.operators import scoring as sc
from covisit.operators import sessions as ss
from covisit.operators import similarity as sim
from covisit.plans import neighbors as nb
from covisit.plans import sales
from covisit.schemas import EXPORTED_EVENTS
from covisit.sources import sinks
from covisit.sources.tables import day_range, in_range, read_web_sessions, resolve_as_of

DAYS_INIT, DAYS_END = 7, 3

# Constant identifiers written into every exported event: the schema version,
# and the placeholder values of the browser id and the customer user id.
SCHEMA_VERSION = 1
PLACEHOLDER_BID = "11"
PLACEHOLDER_CUSTOMER_USER_ID = "_392"


# Nested fields each report reads; the scan of the sessions reads only these.
_KEYS = ["dt", "fullvisitorid", "visitid"]
_ACTION = "hits.ecommerceaction.action_type"
_PATH = "hits.page.pagePath"
_SKU = "hits.product.productSKU"
_QTY = "hits.product.productQuantity"
HIT_FIELDS = _KEYS + ["hits.hitNumber", _ACTION, _PATH, _SKU]
VIEW_HIT_FIELDS = _KEYS + ["hits.hitNumber", _ACTION, _SKU]
COMPLETE_FIELDS = _KEYS + [_ACTION, _SKU, _QTY]
SEARCH_FIELDS = _KEYS + [_PATH]
SEARCHED_FIELDS = ["fullvisitorid", _ACTION, _PATH, _SKU]
VIEW_FIELDS = _KEYS + [_ACTION, _PATH, _SKU, _QTY, "hits.referer", "hits.product.v2ProductName",
                       "hits.product.productBrand", "hits.product.productPrice",
                       "hits.product.v2productCategory"]
ORDER_FIELDS = _KEYS + [_ACTION, _SKU, _QTY, "hits.transaction.transactionId",
                        "hits.product.productPrice"]
SKU_FIELDS = _KEYS + [_ACTION, _SKU]
CART_FIELDS = ["fullvisitorid", "visitstarttime", "hits.time", _ACTION, _SKU]
CATEGORY_FIELDS = _KEYS + [_ACTION, "hits.product.v2productCategory"]
JOB_FIELDS = _KEYS + [_ACTION, _PATH, _SKU, _QTY, "hits.transaction.transactionId"]


def sessions_in_range(spark: SparkSession, data_dir: str, as_of=None,
                      days_init: int = DAYS_INIT, days_end: int = DAYS_END,
                      fields: list[str] | None = None):
    sessions = read_web_sessions(spark, data_dir, fields)
    as_of_ms = resolve_as_of(sessions, as_of)
    lo, hi = day_range(as_of_ms, days_init, days_end)
    return in_range(sessions, lo, hi), as_of_ms


# ------------------------------------------------------- exported event schema

def _name_slug_path(text: str, sep: str) -> Column:
    return F.expr(TX.category_path_sql(text, sep))


def event_record(events: DataFrame, exported_at_ms: int,
                 event_time: Column | None = None) -> DataFrame:
    """Rows of :func:`covisit.operators.sessions.exported_events` as tracker
    events: dt, kind, event (struct), created_at. All timestamps are the
    export time unless ``event_time`` (epoch ms) is given for local_timestamp."""
    now = F.lit(int(exported_at_ms)).cast("bigint")
    prod = ss.view_product()
    first = "try_element_at(h.product, 1)"
    price = F.expr(TX.scale_price_sql(f"{first}.productPrice"))
    product = F.struct(
        prod.getField("v2ProductName").alias("title"),
        F.struct(prod.getField("productBrand").alias("name")).alias("brand"),
        F.struct(price.alias("current"), price.alias("previous")).alias("price"),
        prod.getField("productSKU").alias("group_id"),
        F.expr("coalesce(transform(h.product, p -> p.productSKU), array())").alias("skus"),
        _name_slug_path(f"{first}.v2productCategory", TX.VIEW_CATEGORY_SEP).alias("categories"),
        _name_slug_path(f"{first}.v2productCategory", TX.VIEW_CATEGORY_SEP).alias("main_category_path"),
        F.col("h.page.pagePath").alias("url"),
        F.array(F.col("first_page")).alias("images"))
    grp = TX.sku_group_sql("p.productSKU")
    products = F.expr(
        "transform(coalesce(h.product, array()), p -> named_struct("
        "'brand', named_struct('name', p.productBrand), "
        f"'price', named_struct('current', {TX.scale_price_sql('p.productPrice')}, "
        f"'previous', {TX.scale_price_sql('p.productPrice')}), "
        f"'group_id', {grp}, 'skus', array(coalesce({grp}, p.productSKU), p.productSKU), "
        f"'main_category_path', {TX.category_path_sql('p.v2productCategory', TX.ORDER_CATEGORY_SEP)}))")
    is_view = F.col("kind") == F.lit(VIEW)
    is_order = F.col("kind") == F.lit(ORDER)
    is_search = F.col("kind") == F.lit(ss.SEARCH)
    details = F.struct(
        F.when(is_view, product).alias("product"),
        F.when(is_order, F.col("h.transaction.transactionId")).alias("order_id"),
        F.when(is_order, products).alias("products"),
        F.when(is_order, F.expr("coalesce(transform(h.product, p -> p.productQuantity), array())"))
        .alias("quantities"),
        F.when(is_search, F.expr(TX.search_term_sql("h.page.pagePath"))).alias("query"),
        F.when(is_search, F.lit(TX.QUERY_TYPE)).alias("query_type"))
    event = F.struct(
        F.lit(SCHEMA_VERSION).cast("bigint").alias("schema_version"),
        F.struct(F.struct(F.lit(None).cast("string").alias("unused")).alias("location"),
                 F.lit("").alias("gender")).alias("user"),
        F.struct(
            F.struct(F.lit(PLACEHOLDER_BID).alias("value"), F.lit("bid").alias("type")).alias("bid"),
            F.struct(F.lit(PLACEHOLDER_CUSTOMER_USER_ID).alias("value"),
                     F.lit("customer_user_id").alias("type")).alias("customer_user_id"),
            F.struct(F.col("fullvisitorid").alias("value"), F.lit("djUCID").alias("type"))
            .alias("djUCID")).alias("identifiers"),
        F.struct(F.col("device.browser").alias("client"), F.col("device.operatingSystem").alias("os"),
                 F.col("device.deviceCategory").alias("origin")).alias("device"),
        F.struct(F.lit(TRACKER).alias("tracker"), F.col("h.page.pagePath").alias("url"),
                 F.col("h.referer").alias("url_referrer")).alias("source"),
        now.alias("created_at"),
        (event_time if event_time is not None else now).alias("local_timestamp"),
        F.col("kind").alias("type"),
        details.alias("details"))
    return events.select("dt", "kind", event.alias("event"), now.alias("created_at"))


def hit_time_ms() -> Column:
    """Event time of a hit: visit start (epoch seconds) plus the hit's offset (ms)."""
    return F.col("visitstarttime") * F.lit(1000) + F.col("h.time")


def run_export(spark: SparkSession, sessions: DataFrame, out: str, exported_at_ms: int,
               staging_table: str | None = None, use_hit_time: bool = False) -> DataFrame:
    """Write the events of ``sessions`` as gzip JSON lines under
    ``out/dt=YYYY-MM-DD/kind=<type>/`` and optionally replace a staging table
    (stored beside ``out``) with them. All three timestamps are the export
    time unless ``use_hit_time`` puts each hit's own time in local_timestamp.
    Returns the flat summary of the exported events."""
    events = ss.exported_events(sessions, "device", "visitstarttime")
    records = event_record(events, exported_at_ms, hit_time_ms() if use_hit_time else None)
    if staging_table:
        # The staging table holds the query result; the files are extracted
        # from it, so the sessions are unrolled once.
        sinks.materialize_table(records, staging_table, f"{out}-staging",
                                partition_by=["dt", "kind"])
        records = spark.table(staging_table).select("dt", "kind", "event", "created_at")
    sinks.write_json_gz(records, out, partition_by=["dt", "kind"])
    return records_summary(records)


def records_summary(records: DataFrame) -> DataFrame:
    """Flat view of exported events: dt, kind, user, url, item_key, order_id, query, n_products."""
    products = F.when(F.col("kind") == VIEW, F.size("event.details.product.skus")).when(
        F.col("kind") == ORDER, F.size("event.details.products")).otherwise(0)
    return records.select(
        "dt", "kind", F.col("event.identifiers.djUCID.value").alias("user"), "event.source.url",
        F.col("event.details.product.group_id").alias("item_key"), "event.details.order_id", "event.details.query",
        products.cast("int").alias("n_products"))


# ------------------------------------------------------------------ queries

def session_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hit: dt, fullvisitorid, visitid, hit_number, action_type, page_path, n_products."""
    return ss.session_hits(read_web_sessions(spark, data_dir, HIT_FIELDS))


def product_view_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product view hits with their single SKU (several products fail the query)."""
    return ss.product_view_hits(read_web_sessions(spark, data_dir, VIEW_HIT_FIELDS))


def complete_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose orders may be exported, with their purchase hit count."""
    return ss.complete_purchase_sessions(read_web_sessions(spark, data_dir, COMPLETE_FIELDS))


def export_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range's product view events in the export's flat form."""
    return ss.export_view_events(sessions_in_range(spark, data_dir, fields=VIEW_FIELDS)[0])


def export_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range's order events from complete sessions, with SKU groups and quantities."""
    return ss.export_order_events(sessions_in_range(spark, data_dir, fields=ORDER_FIELDS)[0])


def export_search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range's keyword search events: dt, user, url, query, query_type."""
    return ss.export_search_events(sessions_in_range(spark, data_dir, fields=SEARCH_FIELDS)[0])


def sessions_to_events(spark: SparkSession, data_dir: str,
                       staging_table: str = "exported_events_staging") -> DataFrame:
    """Daily export over the default range: writes the events and a staging
    table under a fresh run folder and returns one summary row per event. Exports
    that run at the same time need staging tables of different names."""
    sessions, as_of_ms = sessions_in_range(spark, data_dir)
    run = S.new_run_dir(spark, "export")
    return run_export(spark, sessions, f"{run}/events", as_of_ms,
                      staging_table=staging_table)


def order_sku_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU seen on purchase hits with its group and alias pair."""
    return ss.order_sku_groups(read_web_sessions(spark, data_dir, SKU_FIELDS))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category text and separator split into name and slug paths."""
    return ss.category_paths(read_web_sessions(spark, data_dir, CATEGORY_FIELDS))


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and distinct searchers per day and exported query."""
    return ss.search_term_counts(ss.export_search_events(
        read_web_sessions(spark, data_dir, SEARCH_FIELDS)))


def search_term_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors look at after each search query, over all sessions: query, sku, views,
    visitors, searches."""
    return ss.search_term_products(read_web_sessions(spark, data_dir, SEARCHED_FIELDS))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products for reminders, over all sessions: what each visitor put into the cart and never
    bought afterwards."""
    return ss.abandoned_carts(read_web_sessions(spark, data_dir, CART_FIELDS))


def read_exported_events(spark: SparkSession, path: str) -> DataFrame:
    """Files written by :func:`run_export` as flat rows, one per event. Fields that an event
    of its kind doesn't have are null."""
    events = spark.read.schema(EXPORTED_EVENTS).json(path)
    details = "event.details."
    product = details + "product."
    identifier = lambda name: [F.col(f"event.identifiers.{name}.value").alias(name.lower()),
                               F.col(f"event.identifiers.{name}.type").alias(f"{name.lower()}_type")]
    (bid, bid_type), (customer, customer_type), (visitor, visitor_type) = map(
        identifier, ("bid", "customer_user_id", "djUCID"))
    products = F.expr(
        f"transform({details}products, p -> named_struct('brand', p.brand.name, 'price_current', p.price.current, "
        "'price_previous', p.price.previous, 'group_id', p.group_id, 'skus', p.skus, "
        "'main_category_path', p.main_category_path))")
    return events.select(
        "dt", "kind", "event.schema_version", F.col("event.user.gender").alias("gender"), bid, customer, visitor,
        bid_type, customer_type, visitor_type, "event.device.client", "event.device.os", "event.device.origin",
        "event.source.tracker", "event.source.url", "event.source.url_referrer", "event.created_at",
        "event.local_timestamp", F.col("created_at").alias("sent_at"), product + "title",
        F.col(product + "brand.name").alias("brand"), F.col(product + "price.current").alias("price_current"),
        F.col(product + "price.previous").alias("price_previous"), product + "group_id", product + "skus",
        product + "categories", product + "main_category_path", F.col(product + "url").alias("product_url"),
        product + "images", details + "order_id", products.alias("products"), details + "quantities",
        details + "query", details + "query_type")


def exported_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the daily export writes: its files over the default range, read back
    with the declared schema. A consumer of the files can rely on these columns."""
    sessions, as_of_ms = sessions_in_range(spark, data_dir)
    out = f"{S.new_run_dir(spark, 'exported-schema')}/events"
    run_export(spark, sessions, out, as_of_ms)
    return read_exported_events(spark, out)


def _job_events(spark: SparkSession, data_dir: str):
    sessions, as_of_ms = sessions_in_range(spark, data_dir, fields=JOB_FIELDS)
    return ss.events_for_jobs(ss.exported_events(sessions), as_of_ms), as_of_ms


def item_neighbors_from_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact neighbour lists from exported session views and orders."""
    events, as_of_ms = _job_events(spark, data_dir)
    scored = ev.scored_interactions(events, as_of_ms, nb.W_BROWSE, nb.W_PURCHASE, nb.DECAY)
    kept = sc.keep_active_users(sc.merged_user_scores(scored), nb.MIN_ITEMS, nb.MAX_ITEMS)
    return sim.neighbor_lists(sim.directed_pairs(sim.similarity(kept, None)))


def top_sellers_from_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per SKU group from exported orders, ranked."""
    events, _ = _job_events(spark, data_dir)
    sold = ev.order_line_quantities(events.where(F.col("event_type") == F.lit(ORDER)))
    return sales.rank_sellers(sold.groupBy("item_key").agg(F.sum("quantity").alias("units")))


def exported_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the daily export: write the range's events as gzip JSON
    lines, read the files back as raw lines and run them through the tracker
    line parser. Per (dt, kind): lines written, valid_lines (passing the
    neighbour job's checks), entries (neighbour interactions) and units (what
    the top-seller job counts)."""
    sessions, as_of_ms = sessions_in_range(spark, data_dir)
    out = f"{S.new_run_dir(spark, 'export-round-trip')}/events"
    run_export(spark, sessions, out, as_of_ms)
    raw = spark.read.text(out).select(F.col("dt").cast("date"), F.col("kind"),
                                      F.col("value").alias("line"))
    typed = ev.typed_lines(raw, carry=("kind",))
    reason = E.rejection_reason()
    entries = F.when(reason.isNull(), F.size(F.coalesce(E.interaction_items(),
                                                        F.array().cast("array<string>"))))
    sold = ev.order_line_quantities(ev.sales_orders(typed))
    units = sold.groupBy("dt").agg(F.sum("quantity").alias("units")).withColumn(
        "kind", F.lit(ORDER))
    counts = typed.groupBy("dt", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("valid_lines"),
        F.coalesce(F.sum(entries), F.lit(0)).cast("bigint").alias("entries"))
    return (counts.join(units, ["dt", "kind"], "left")
            .select("dt", "kind", "lines", "valid_lines", "entries",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))
