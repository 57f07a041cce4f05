"""Reports for the shop's product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit import session as S
from covisit.operators import events as ev
from covisit.operators import scoring as sc
from covisit.operators import similarity as sim
from covisit.operators.catalog import latest_products, orders_after_views, page_feed
from covisit.plans import neighbors as nb
from covisit.sources import sinks
from covisit.sources.tables import day_range, in_range, read_event_lines, resolve_as_of

PAGE_FEED = ("page_key string, rank int, item_key string, source string, title string, price double, url string")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest known facts of every viewed product, to show items with title, price and
    picture instead of keys."""
    return latest_products(ev.valid_events(ev.typed_lines(read_event_lines(spark, data_dir), keep_line=True)))


def product_page_feed(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Items to show beside each product: its neighbours, then best sellers, both of the nightly
    run's day range. Written as gzip JSON lines and read back."""
    S.shared_dir(spark)
    lines = read_event_lines(spark, data_dir)
    lo, hi = day_range(resolve_as_of(lines, as_of), nb.DAYS_INIT, nb.DAYS_END)
    kept = sc.keep_active_users(nb.merged_matrix(spark, data_dir, as_of).checkpoint(), nb.MIN_ITEMS, nb.MAX_ITEMS)
    units = (ev.order_line_quantities(ev.sales_orders(ev.typed_lines(in_range(lines, lo, hi))))
             .groupBy("item_key").agg(F.sum("quantity").alias("units")))
    out = f"{S.new_run_dir(spark, 'page-feed')}/feed"
    sinks.write_json_gz(page_feed(product_catalog(spark, data_dir).checkpoint(), sim.similarity(kept), units, k), out)
    return spark.read.schema(PAGE_FEED).json(out)


def bought_after_viewing(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """What visitors order within ``days`` after viewing a product: viewed_key, ordered_key,
    buyers, viewers, share."""
    S.shared_dir(spark)
    found = ev.interactions(ev.valid_events(ev.typed_lines(read_event_lines(spark, data_dir)))).select(
        "user", "event_type", "item_key", "local_ms").distinct().checkpoint()
    viewed = F.col("event_type") == "productview"
    return orders_after_views(found.where(viewed), found.where(~viewed), days)
