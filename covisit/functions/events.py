"""Typed access to raw tracker lines.

A line is valid JSON only if it is exactly one object, optionally surrounded by
white space. Spark's JSON reader stops after the first value, so the line is
parsed inside brackets as an array of events that ends with a mark holding the
line's length: text after the object, a closing bracket, a second object, a bare
``null`` or a blank line then fail or give an array without the mark in place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from covisit.schemas import EVENT_LINE_ARRAY

MS_PER_DAY = 86_400_000
# Years 1 to 9999. A clock beyond them (nanoseconds, say) tells no event time.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

# The tracker whose events the jobs use, and the two event types they score.
TRACKER = "fish"
VIEW = "productview"
ORDER = "orderconfirmation"


def variant_long_sql(x: str) -> str:
    """SQL text turning a JSON value held as VARIANT into a BIGINT.

    Accepted: a JSON integer, a fraction (truncated toward zero) or a string of
    an optional sign and digits. Anything else, including JSON null, booleans,
    other strings and out-of-range values, gives NULL.
    """
    kind = f"schema_of_variant({x})"
    text = f"variant_get({x}, '$', 'string')"
    return (
        f"CASE WHEN {x} IS NULL OR is_variant_null({x}) THEN NULL "
        f"WHEN {kind} = 'STRING' THEN CASE WHEN {text} RLIKE '^[+-]?[0-9]+\\\\z' "
        f"THEN try_cast({text} AS BIGINT) END "
        f"WHEN {kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') "
        f"OR {kind} LIKE 'DECIMAL%' THEN try_variant_get({x}, '$', 'bigint') END"
    )


def variant_string_sql(x: str) -> str:
    """SQL text giving the text of a VARIANT that is a JSON string, else NULL."""
    return f"CASE WHEN schema_of_variant({x}) = 'STRING' THEN variant_get({x}, '$', 'string') END"


def parse_event_column(line: Column) -> Column:
    """Array of parsed events for a line (size one for a valid object)."""
    mark = F.concat(F.lit("end of "), F.length(line).cast("string"))
    wrapped = F.concat(F.lit("["), line, F.lit(', {"event": {"type": "'), mark, F.lit('"}}]'))
    parsed = F.from_json(wrapped, EVENT_LINE_ARRAY, {"allowSingleQuotes": "false"})
    # The array of one lets the parsed value be named, so the line is parsed once.
    whole = F.transform(F.array(parsed), lambda events: F.when(
        (F.size(events) == 2) & (F.try_element_at(events, F.lit(2))["event"]["type"] == mark),
        F.slice(events, 1, 1)))
    return F.element_at(whole, 1)


def typed_columns(parsed: str = "_parsed") -> list[Column]:
    """Flat typed fields from the parsed array column ``parsed``."""
    ev = f"try_element_at({parsed}, 1).event"
    return [
        F.expr(f"coalesce(size({parsed}) = 1 AND try_element_at({parsed}, 1) IS NOT NULL, false)")
        .alias("json_ok"),
        F.expr(f"{ev}.source.tracker").alias("tracker"),
        F.expr(variant_string_sql(f"{ev}.identifiers.djUCID.value")).alias("user"),
        F.expr(f"{ev}.type").alias("event_type"),
        F.expr(f"{ev}.local_timestamp IS NOT NULL AND NOT is_variant_null({ev}.local_timestamp)")
        .alias("ts_present"),
        F.expr(variant_long_sql(f"{ev}.local_timestamp")).alias("local_ms"),
        F.expr(f"{ev}.details.order_id").alias("order_id"),
        F.expr(variant_string_sql(f"{ev}.details.product.group_id")).alias("view_item"),
        F.expr(f"transform({ev}.details.products, p -> named_struct("
               f"'group_id', try_variant_get(p, '$.group_id', 'string')))").alias("products"),
        F.expr(f"transform({ev}.details.quantities, q -> {variant_long_sql('q')})")
        .alias("quantities"),
        F.expr(f"{ev}.details.query").alias("query"),
    ]


def rejection_reason() -> Column:
    """First check a typed line fails for the neighbour job, or NULL."""
    return (
        F.when(~F.col("json_ok"), F.lit("not_json"))
        .when(~F.coalesce(F.col("tracker") == F.lit(TRACKER), F.lit(False)), F.lit("wrong_tracker"))
        .when(F.col("user").isNull() | (F.col("user") == F.lit("")), F.lit("no_user"))
        .when(~F.col("ts_present"), F.lit("no_timestamp"))
        .when(F.col("local_ms").isNull() | ~F.col("local_ms").between(FIRST_MS, LAST_MS), F.lit("bad_timestamp"))
    )


def is_sales_order() -> Column:
    """The top-seller job's line check: any non-null event time counts."""
    return (
        F.col("json_ok")
        & F.coalesce(F.col("tracker") == F.lit(TRACKER), F.lit(False))
        & F.coalesce(F.col("event_type") == F.lit(ORDER), F.lit(False))
        & F.coalesce(F.col("user") != F.lit(""), F.lit(False))
        & F.col("ts_present")
    )


def order_prefix_items(products: str = "products") -> Column:
    """Group ids of an order's products up to the first one without a group id."""
    first_bad = f"array_position(transform({products}, p -> p.group_id IS NULL), true)"
    return F.expr(
        f"slice({products}.group_id, 1, "
        f"CASE WHEN {first_bad} = 0 THEN size({products}) ELSE {first_bad} - 1 END)"
    )


def interaction_items() -> Column:
    """Items an event contributes to the user matrix: the viewed group, or the
    order's products up to the first broken one; empty for other types."""
    view = F.when(F.col("view_item").isNull(), F.array().cast("array<string>")).otherwise(
        F.array(F.col("view_item")))
    return (F.when(F.col("event_type") == F.lit(VIEW), view)
            .when(F.col("event_type") == F.lit(ORDER), order_prefix_items()))


def utc_day(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant, whatever the session
    time zone; NULL outside years 1 to 9999."""
    known = F.when(ms.between(FIRST_MS, LAST_MS), ms)
    return F.date_from_unix_date(F.floor(known / F.lit(float(MS_PER_DAY))).cast("int"))


def age_days(local_ms: Column, as_of_ms: int) -> Column:
    """Whole 24-hour periods between the event and the run time, floored;
    negative for events after the run time."""
    return F.floor((F.lit(as_of_ms) - local_ms) / F.lit(float(MS_PER_DAY))).cast("bigint")


def decayed_weight(event_type: Column, age: Column, w_browse: float, w_purchase: float,
                   decay: float) -> Column:
    weight = F.when(event_type == F.lit(VIEW), F.lit(float(w_browse))).otherwise(
        F.lit(float(w_purchase)))
    return weight * F.exp(F.lit(-float(decay)) * age)


def size_or_null(arr: Column) -> Column:
    """Array length, NULL for a NULL array (independent of legacy settings)."""
    return F.when(arr.isNull(), F.lit(None)).otherwise(F.size(arr)).cast("int")


def size_or_zero(arr: Column) -> Column:
    """Array length, 0 for a NULL array."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")
