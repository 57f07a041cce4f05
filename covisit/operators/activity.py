"""Activity sessions: a visitor's events split where the time between two
consecutive events exceeds a gap.

Events are first grouped into (user, bucket) cells with ``bucket =
floor(ts / gap)``. Two events of one cell are less than one gap apart, so a
cell never splits; it reduces to (first, last, count) with map-side partial
aggregation, however many events a busy visitor sends. Consecutive cells then
join one session when the next cell starts at most one gap after the previous
one ends. A visitor has at most one cell per gap of wall-clock time, so the
per-visitor window runs over a span-bounded number of rows, never over raw
events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60 * 1000


def activity_cells(events: DataFrame, gap_ms: int = GAP_MS, latest: tuple[str, ...] = ()) -> DataFrame:
    """Events (user, ts_ms, item or NULL) summed per user, cell and item:
    first_ms, last_ms, n, and the maximum of each column named in ``latest``.
    Cells of several inputs can be put together with a union."""
    cell = F.floor(F.col("ts_ms") / F.lit(gap_ms)).cast("bigint").alias("cell")
    return events.groupBy("user", cell, "item").agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.count(F.lit(1)).alias("n"),
        *[F.max(c).alias(c) for c in latest])


def sessions_of_cells(parts: DataFrame, gap_ms: int = GAP_MS, latest: tuple[str, ...] = ()) -> DataFrame:
    """Sessions from the rows of :func:`activity_cells`: user, start_ms, end_ms,
    events, items (distinct non-null items of the session) and ``latest``."""
    newest = [F.max(c).alias(c) for c in latest]
    cells = parts.groupBy("user", "cell").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("n").alias("n"), *newest)
    by_user = Window.partitionBy("user").orderBy("cell")
    opens = (F.lag("last_ms").over(by_user).isNull()
             | ((F.col("first_ms") - F.lag("last_ms").over(by_user)) > F.lit(gap_ms)))
    placed = (cells.withColumn("opens", opens.cast("int"))
              .withColumn("session", F.sum("opens").over(by_user.rowsBetween(Window.unboundedPreceding, 0))))
    sessions = placed.groupBy("user", "session").agg(
        F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("end_ms"), F.sum("n").alias("events"), *newest)
    cell_items = (parts.where(F.col("item").isNotNull()).select("user", "cell", "item").distinct()
                  .join(placed.select("user", "cell", "session"), ["user", "cell"]))
    items = (cell_items.select("user", "session", "item").distinct()
             .groupBy("user", "session").agg(F.count(F.lit(1)).alias("items")))
    return (sessions.join(items, ["user", "session"], "left")
            .select("user", "start_ms", "end_ms", F.col("events").cast("bigint"),
                    F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"), *latest))


def activity_sessions(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Input: user, ts_ms, item (item viewed, or NULL). Output: user, start_ms,
    end_ms, events, items (distinct non-null items of the session)."""
    return sessions_of_cells(activity_cells(events, gap_ms), gap_ms)
