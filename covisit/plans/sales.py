"""The top-seller job and sales reports.

Nightly job: order lines of a day range -> units per item and filed day
(stored per day and reused) -> units per item over the range -> ranking by
units descending, then item key, published as gzip JSON in rank order.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from covisit import session as S
from covisit.functions import events as E
from covisit.operators import events as ev
from covisit.operators.baskets import order_items, pair_lift
from covisit.plans import refresh as rf
from covisit.schemas import TOP_SELLERS
from covisit.sources import sinks
from covisit.sources.tables import (day_label, day_range, filed_days, in_range,
                                    read_event_lines, resolve_as_of)

log = logging.getLogger(__name__)

DAYS_INIT, DAYS_END = 7, 3
TRAILING_DAYS = 5


def rank_sellers(units: DataFrame, units_col: str = "units") -> DataFrame:
    """item_key, value INT, ordered by value descending then item_key."""
    return (units.select("item_key", F.col(units_col).cast("int").alias("value"))
            .orderBy(F.desc("value"), F.asc("item_key")))


def publish_ranking(spark: SparkSession, units: DataFrame, out: str) -> DataFrame:
    """Rank units per item and write the ranking. Returns it, read back in rank order."""
    ranking = rank_sellers(units)
    obs = Observation("top_sellers")
    sinks.write_json_gz(ranking.observe(obs, F.count(F.lit(1)).alias("items"),
                                        F.sum("value").alias("units")), out)
    log.info("published top sellers: %s", obs.get)
    return (spark.read.schema(TOP_SELLERS).json(out)
            .orderBy(F.desc("value"), F.asc("item_key")))


def run_top_sellers(spark: SparkSession, lines: DataFrame, store: str, out: str, as_of=None,
                    days_init: int = DAYS_INIT, days_end: int = DAYS_END,
                    force: str = "no") -> DataFrame:
    """Refresh the daily unit partials, rank the range and publish it.
    Returns the published ranking, read back in rank order."""
    present = filed_days(lines)
    as_of_ms = resolve_as_of(lines, as_of, present)
    rf.refresh_units(spark, lines, store, as_of_ms, days_init, days_end, force, present)
    return publish_ranking(spark, rf.units_from_store(spark, store, as_of_ms, days_init, days_end), out)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the nightly top-seller job over the default range."""
    run = S.new_run_dir(spark, "top-sellers")
    return run_top_sellers(spark, read_event_lines(spark, data_dir), f"{run}/partials",
                           f"{run}/ranking")


def refresh_unit_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh run of the unit partials from an empty store."""
    lines = read_event_lines(spark, data_dir)
    store = f"{S.new_run_dir(spark, 'unit-partials')}/partials"
    return rf.refresh_units(spark, lines, store, resolve_as_of(lines), DAYS_INIT, DAYS_END)


def _sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.order_line_quantities(
        ev.sales_orders(ev.typed_lines(read_event_lines(spark, data_dir))))


def order_line_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as the top-seller job counts them: dt, order_id, position, item_key, quantity."""
    return _sold(spark, data_dir).select("dt", "order_id", "position", "item_key", "quantity")


def daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per filed day and item."""
    return _sold(spark, data_dir).groupBy("dt", "item_key").agg(F.sum("quantity").alias("units"))


def trailing_units(daily: DataFrame, first, last, days: int = TRAILING_DAYS) -> DataFrame:
    """Units per item over the ``days`` filed days ending at each window end,
    for every end day from ``first + days - 1`` to ``last`` (dates or scalar
    columns).

    Each daily row is copied to the ``days`` windows containing it, so the work
    is one aggregation keyed by (window end, item), with no self join.
    """
    ends = F.sequence(F.col("dt"), F.date_add(F.col("dt"), days - 1))
    return (daily.select("item_key", "units", F.explode(ends).alias("window_end"))
            .where((F.col("window_end") >= F.date_add(first, days - 1)) & (F.col("window_end") <= last))
            .groupBy("window_end", "item_key").agg(F.sum("units").alias("units")))


def rank_within(df: DataFrame, part: str, value: str = "units") -> DataFrame:
    """1-based rank per ``part`` by ``value`` descending then item_key; one
    partition per day holds at most one row per item."""
    w = Window.partitionBy(part).orderBy(F.desc(value), F.asc("item_key"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def trailing_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A five-day trailing ranking for every day of the filed span. The span
    comes from the ``dt`` column alone, so finding it reads no line text."""
    lines = read_event_lines(spark, data_dir)
    first = lines.select(F.min("dt")).scalar()
    last = lines.select(F.max("dt")).scalar()
    tr = trailing_units(daily_units(spark, data_dir), first, last).where(F.col("units") > 0)
    return rank_within(tr, "window_end").select("window_end", "item_key", "units", "rank")


def event_time_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per UTC event day (late-filed lines land on their own day). Orders whose clock
    tells no day are left out."""
    sold = _sold(spark, data_dir).withColumn("event_day", E.utc_day(F.col("local_ms"))).where("event_day IS NOT NULL")
    return (sold.groupBy("event_day", "item_key")
            .agg(F.sum("quantity").alias("units")).where(F.col("units") > 0))


def late_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events by filed day and lag in days behind their event day."""
    valid = ev.valid_events(ev.typed_lines(read_event_lines(spark, data_dir)))
    lag = F.datediff(F.col("dt"), E.utc_day(F.col("local_ms")))
    return (valid.groupBy("dt", lag.cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user").alias("users")))


def day_range_lines(spark: SparkSession, data_dir: str, as_of=None, days_init: int = DAYS_INIT,
                    days_end: int = DAYS_END) -> DataFrame:
    """Line counts of exactly the day folders of the range; a day without
    lines fails the query when it runs."""
    lines = read_event_lines(spark, data_dir)
    lo, hi = day_range(resolve_as_of(lines, as_of), days_init, days_end)
    days = spark.createDataFrame([(lo + dt.timedelta(days=i),) for i in range((hi - lo).days + 1)],
                                 "dt date")
    counts = in_range(lines, lo, hi).groupBy("dt").agg(F.count(F.lit(1)).alias("lines"))
    # A filter runs whichever columns are read.
    checked = F.when(F.col("lines").isNull(), F.raise_error(
        F.concat(F.lit("no input for day "), F.col("dt").cast("string"))).cast("boolean")).otherwise(True)
    return (days.join(counts, "dt", "left").where(checked)
            .select("dt", "lines", day_label(F.col("dt")).alias("label")))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items bought in the same order, from all valid orders: item_a, item_b, orders,
    orders_a, orders_b, lift. Lines that were sent again and repeated products count
    once, as an order is known by its id. No pair is dropped for being rare."""
    S.shared_dir(spark)
    valid = ev.valid_events(ev.typed_lines(read_event_lines(spark, data_dir)))
    return pair_lift(order_items(ev.order_interactions(valid)).checkpoint())
