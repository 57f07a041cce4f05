"""From raw tracker lines to typed events, rejects and interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.functions import events as E


def typed_lines(lines: DataFrame, keep_line: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``(dt, line)`` rows once into flat typed fields.

    Columns: dt, [line], [carry...], json_ok, tracker, user, event_type,
    ts_present, local_ms, order_id, view_item, products, quantities, query.

    The typed fields leave through a one-element ``explode``. The optimizer
    moves filters below projections by inlining the projected expression, which
    would parse each line once for the filter and again for the output; a
    filter on a generator's output stays above it, so each line is parsed once.
    """
    keep = (["dt", "line"] if keep_line else ["dt"]) + list(carry)
    parsed = lines.select(*keep, E.parse_event_column(F.col("line")).alias("_parsed"))
    fields = F.struct(*E.typed_columns("_parsed"))
    return (parsed.select(*keep, F.explode(F.array(fields)).alias("_t"))
            .select(*keep, "_t.*"))


def parsed_events(typed: DataFrame) -> DataFrame:
    """One row per line that is exactly one JSON object, any tracker or type."""
    return typed.where(F.col("json_ok")).select(
        "dt", "event_type", "tracker", "user", "local_ms", "order_id", "view_item",
        E.size_or_null(F.col("products")).alias("n_products"),
        E.size_or_null(F.col("quantities")).alias("n_quantities"),
        "query",
    )


def with_reason(typed: DataFrame) -> DataFrame:
    return typed.withColumn("reason", E.rejection_reason())


def quarantine(typed_with_line: DataFrame) -> DataFrame:
    """Lines the neighbour job cannot use, with the first check they fail."""
    return (with_reason(typed_with_line).where(F.col("reason").isNotNull())
            .select("dt", "line", "reason"))


def valid_events(typed: DataFrame) -> DataFrame:
    """Lines passing the tracker, user and event-time checks, any event type."""
    return with_reason(typed).where(F.col("reason").isNull()).drop("reason")


def view_interactions(valid: DataFrame) -> DataFrame:
    return (valid.where((F.col("event_type") == F.lit(E.VIEW)) & F.col("view_item").isNotNull())
            .select("dt", "user", F.col("view_item").alias("item_key"), "local_ms"))


def order_interactions(valid: DataFrame) -> DataFrame:
    """Each product of an order up to the first without a group id."""
    orders = valid.where(F.col("event_type") == F.lit(E.ORDER))
    return (orders.select("dt", "user", "order_id", "local_ms",
                          F.posexplode(E.order_prefix_items()).alias("pos", "item_key"))
            .select("dt", "user", "order_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "item_key", "local_ms"))


def interactions(valid: DataFrame) -> DataFrame:
    """Views and order lines in one pass: dt, user, event_type, item_key, local_ms."""
    return (valid.where(F.col("event_type").isin(E.VIEW, E.ORDER))
            .select("dt", "user", "event_type", "local_ms",
                    F.explode(E.interaction_items()).alias("item_key")))


def scored_interactions(valid: DataFrame, as_of_ms: int, w_browse: float = 0.5,
                        w_purchase: float = 6.0, decay: float = 0.03) -> DataFrame:
    """Per-entry weighted, time-decayed scores: dt, user, item_key, age_days, score."""
    age = E.age_days(F.col("local_ms"), as_of_ms)
    return (interactions(valid)
            .select("dt", "user", "item_key", age.alias("age_days"), "event_type")
            .select("dt", "user", "item_key", "age_days",
                    E.decayed_weight(F.col("event_type"), F.col("age_days"),
                                     w_browse, w_purchase, decay).alias("score")))


def sales_orders(typed: DataFrame) -> DataFrame:
    """Order lines the top-seller job counts (any non-null event time)."""
    return typed.where(E.is_sales_order())


def order_line_quantities(orders: DataFrame) -> DataFrame:
    """Products zipped with quantities, cut to the shorter list; an order with
    any product lacking a group id or any unreadable quantity gives no rows.

    Input columns: dt, order_id, products (array<struct<group_id>>),
    quantities (array<bigint>, NULL elements for unreadable values).
    """
    ok = (F.col("products").isNotNull() & F.col("quantities").isNotNull()
          & F.expr("forall(products, p -> p.group_id IS NOT NULL)")
          & F.expr("forall(quantities, q -> q IS NOT NULL)"))
    n = F.least(F.size("products"), F.size("quantities"))
    zipped = F.arrays_zip(F.slice(F.col("products.group_id"), 1, n).alias("item_key"),
                          F.slice(F.col("quantities"), 1, n).alias("quantity"))
    return (orders.where(ok)
            .select("dt", "order_id", "local_ms", F.posexplode(zipped).alias("pos", "line"))
            .select("dt", "order_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("line.item_key").alias("item_key"),
                    F.col("line.quantity").cast("bigint").alias("quantity"), "local_ms"))
