"""Input tables and day ranges."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.events import MS_PER_DAY
from covisit.schemas import RATINGS, WEB_SESSIONS, prune
from covisit.session import prepare


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``. Reading also
    applies the plan settings the jobs assume (:func:`covisit.session.prepare`)."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tracker lines as ``(dt DATE, line STRING)`` from a Parquet table."""
    return read_table(spark, data_dir, "event_lines").select(
        F.col("dt").cast("date").alias("dt"), F.col("line"))


def read_event_line_folders(spark: SparkSession, root: str) -> DataFrame:
    """Raw tracker lines filed as text (plain or gzip) under ``dt=YYYY-MM-DD``
    folders, as ``(dt DATE, line STRING)``; ``dt`` comes from partition
    discovery, so a range filter on it prunes folders before any file is read."""
    prepare(spark)
    return (spark.read.option("basePath", root).text(root)
            .select(F.col("dt").cast("date").alias("dt"), F.col("value").alias("line")))


def read_web_sessions(spark: SparkSession, data_dir: str,
                      fields: list[str] | None = None) -> DataFrame:
    """Nested sessions from ``<data_dir>/web_sessions.parquet``. ``fields``
    (dotted paths such as ``hits.page.pagePath``) narrows the declared schema,
    so the scan reads only those nested columns; by default all are read."""
    prepare(spark)
    schema = WEB_SESSIONS if fields is None else prune(WEB_SESSIONS, fields)
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/web_sessions.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select(
        F.col("fv").cast("string"), F.col("sku").cast("string"), F.col("score").cast("float"))


# Stands for a missing value while files are parsed, so that an empty field (missing) can be
# told from a quoted empty text. No text holds it: it has a null character.
MISSING = "\0missing"


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from (gzip) CSV files, each with the header ``fv,sku,score``.

    Texts are kept as written, with outer white space, quotes (doubled inside quotes),
    commas, backslashes and line breaks. An empty field is null, ``""`` an empty text."""
    return (spark.read.schema(RATINGS)
            .options(header=True, multiLine=True, quote='"', escape='"', nullValue=MISSING, emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST")
            .csv(path))


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).date() if value.tzinfo else value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_epoch_ms(value) -> int:
    """Epoch milliseconds of a run time given as date, datetime or ISO text (UTC)."""
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        text = value.replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text) if "T" in text or " " in text else dt.date.fromisoformat(text)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1000)
    return int(dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


_DAY_FOLDER = re.compile(r"/dt=(\d{4}-\d{2}-\d{2})/")


def filed_days(lines: DataFrame) -> set[dt.date]:
    """The distinct filed days of a source.

    For day folders (``.../dt=YYYY-MM-DD/...``) the days come from the file
    listing Spark already holds, so no line is read. Otherwise (a table with
    ``dt`` as a column) only that column is scanned.
    """
    files = lines.inputFiles()
    days = [_DAY_FOLDER.search(f) for f in files]
    if files and all(days):
        return {dt.date.fromisoformat(m.group(1)) for m in days}
    return {r[0] for r in lines.select("dt").distinct().collect()}


def resolve_as_of(lines: DataFrame, as_of=None, days: set[dt.date] | None = None) -> int:
    """Run time in epoch ms. Without one, the run is the midnight after the
    latest filed day, i.e. the nightly run that follows the newest data."""
    if as_of is not None:
        return to_epoch_ms(as_of)
    days = days if days is not None else filed_days(lines)
    latest = max((d for d in days if d is not None), default=None)
    if latest is None:
        raise ValueError("the source holds no filed day")
    return to_epoch_ms(latest + dt.timedelta(days=1))


def day_range(as_of_ms: int, days_init: int, days_end: int) -> tuple[dt.date, dt.date]:
    """Inclusive day range ``[as_of - days_init, as_of - days_end]``."""
    if days_init < days_end:
        raise ValueError(f"inverted day range: days_init={days_init} < days_end={days_end}")
    as_of_day = dt.datetime.fromtimestamp(as_of_ms / 1000, dt.timezone.utc).date()
    return as_of_day - dt.timedelta(days=days_init), as_of_day - dt.timedelta(days=days_end)


def in_range(df: DataFrame, lo: dt.date, hi: dt.date, col: str = "dt") -> DataFrame:
    """Rows whose day lies in ``[lo, hi]``; the predicate reaches the scan."""
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def day_label(day_col, fmt: str = "yyyy-MM-dd"):
    return F.date_format(day_col, fmt)
