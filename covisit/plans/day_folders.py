"""The nightly jobs as they are submitted: on folders named by a path template.

``{}`` in a template stands for a day as yyyy-MM-dd. The source template names the
folder (or file) of a day's tracker lines, as plain or compressed text; the partial
template names where the day's aggregates are kept for later runs. A run may start
at any time of day.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.plans import neighbors as nb
from covisit.plans import refresh as rf
from covisit.plans import sales
from covisit.session import prepare
from covisit.sources import partials
from covisit.sources.tables import day_range, to_epoch_ms

log = logging.getLogger(__name__)


def day_path(template: str, day: dt.date) -> str:
    if "{}" not in template:
        raise ValueError(f"the path has no place for the day: {template}")
    return template.replace("{}", day.isoformat())


def day_lines(spark: SparkSession, source: str, day: dt.date) -> DataFrame | None:
    """The lines of one day as (dt, line), from every file of its folder; None if
    there is no file. A line break ends a line, also inside a value."""
    try:
        lines = spark.read.text(day_path(source, day))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return lines.select(F.lit(day).alias("dt"), F.col("value").alias("line")) if lines.inputFiles() else None


def lines_of_days(spark: SparkSession, source: str, days: list[dt.date]) -> dict[dt.date, DataFrame]:
    """The lines of each day. Fails if a day has none, before any file is read."""
    prepare(spark)
    found = {day: day_lines(spark, source, day) for day in days}
    missing = [day.isoformat() for day, lines in found.items() if lines is None]
    if missing:
        raise ValueError(f"no input for day(s): {', '.join(missing)}")
    return found


def read_day_folders(spark: SparkSession, source: str, days: list[dt.date]) -> DataFrame:
    """The lines of all days as one table. A filter on ``dt`` removes whole folders."""
    return reduce(DataFrame.unionByName, lines_of_days(spark, source, days).values())


def refresh_folders(spark: SparkSession, source: str, partial: str, as_of_ms: int, days_init: int, days_end: int,
                    force: str, build: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Bring the partials of a day range up to date and return their rows.

    Days whose partial has no row yet are built, and all days if ``force`` is
    'yes'. A day is written as a whole when its job ends, so a run that was stopped
    is continued by the next one."""
    lo, hi = day_range(as_of_ms, days_init, days_end)
    days = rf.days_of(lo, hi)
    for day, lines in lines_of_days(spark, source, days).items():
        path = day_path(partial, day)
        stored = None if force == "yes" else partials.read_store(spark, path, schema)
        if stored is None or stored.isEmpty():
            build(lines).drop("dt").write.mode("overwrite").parquet(path)
            log.info("built %s", path)
    return spark.read.schema(schema).parquet(*[day_path(partial, day) for day in days])


def _without_day(schema: str) -> str:
    return schema.removeprefix("dt date, ")


def run_item_neighbors(spark: SparkSession, source: str, partial: str, neighbor_out: str, as_of,
                       days_init: int = nb.DAYS_INIT, days_end: int = nb.DAYS_END, force: str = "no",
                       w_browse: float = nb.W_BROWSE, w_purchase: float = nb.W_PURCHASE, decay: float = nb.DECAY,
                       threshold: float | None = None, seed: int = nb.SEED,
                       users_matrix_out: str | None = None) -> DataFrame:
    """Neighbour lists from the folders of a day range, counted back from the UTC date of
    ``as_of``. Events age from that very moment. Partials hold event times, so those
    stored by a run at another hour give the same lists as new ones. Returns the
    published lists; see :func:`covisit.plans.neighbors.publish_neighbors`."""
    as_of_ms = to_epoch_ms(as_of)
    stored = refresh_folders(spark, source, partial, as_of_ms, days_init, days_end, force, rf.user_score_rows,
                             _without_day(rf.USER_SCORE_SCHEMA))
    matrix = rf.scored_matrix(stored, as_of_ms, w_browse, w_purchase, decay)
    return nb.publish_neighbors(spark, matrix, neighbor_out, threshold, seed, users_matrix_out)


def run_top_sellers(spark: SparkSession, source: str, partial: str, out: str, as_of,
                    days_init: int = sales.DAYS_INIT, days_end: int = sales.DAYS_END, force: str = "no") -> DataFrame:
    """The ranking of top sellers from the folders of a day range, published at ``out``."""
    stored = refresh_folders(spark, source, partial, to_epoch_ms(as_of), days_init, days_end, force, rf.unit_rows,
                             _without_day(rf.UNIT_SCHEMA))
    return sales.publish_ranking(spark, stored.groupBy("item_key").agg(F.sum("units").alias("units")), out)
