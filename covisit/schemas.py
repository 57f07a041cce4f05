"""Declared schemas: what the jobs read from raw event lines, and the shapes
they publish. Every field is nullable."""

from __future__ import annotations

from pyspark.sql import types as T

# The fields of one tracker event that any job reads. Values whose JSON type
# matters (the event time and the order quantities, which may be numbers or
# numeric strings, and the visitor id and the viewed group, which must be strings)
# are read as VARIANT so that the JSON type can be checked. So are an order's
# products, of which one that is no object must not void the others.
EVENT_FIELDS = T.StructType([
    T.StructField("event", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("local_timestamp", T.VariantType()),
        T.StructField("source", T.StructType([
            T.StructField("tracker", T.StringType()),
        ])),
        T.StructField("identifiers", T.StructType([
            T.StructField("djUCID", T.StructType([
                T.StructField("value", T.VariantType()),
            ])),
        ])),
        T.StructField("details", T.StructType([
            T.StructField("order_id", T.StringType()),
            T.StructField("query", T.StringType()),
            T.StructField("product", T.StructType([
                T.StructField("group_id", T.VariantType()),
            ])),
            T.StructField("products", T.ArrayType(T.VariantType())),
            T.StructField("quantities", T.ArrayType(T.VariantType())),
        ])),
    ])),
])

# A line is wrapped in brackets and parsed as an array of events, so that text
# after the object, a second object, a bare null or a blank line cannot pass.
EVENT_LINE_ARRAY = T.ArrayType(EVENT_FIELDS)

SCORE_ENTRY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("score", T.FloatType()),
])

# Published user matrix: one sparse vector per user.
USER_MATRIX = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("interacted_items", T.ArrayType(SCORE_ENTRY)),
])

# The user matrix as stored per day, with its ``dt`` partition column.
DAILY_USER_MATRIX = T.StructType(USER_MATRIX.fields + [T.StructField("dt", T.DateType())])

# Published neighbour lists.
NEIGHBOR_LISTS = T.StructType([
    T.StructField("item_key", T.StringType()),
    T.StructField("similarity_items", T.ArrayType(SCORE_ENTRY)),
])

# Published top-seller ranking.
TOP_SELLERS = T.StructType([
    T.StructField("item_key", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

RATINGS = T.StructType([
    T.StructField("fv", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("score", T.FloatType()),
])

NAME_SLUG = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("slug", T.StringType()),
])
PRICE = T.StructType([
    T.StructField("current", T.DoubleType()),
    T.StructField("previous", T.DoubleType()),
])

_IDENTIFIER = "struct<value: string, type: string>"
_PATHS = "array<struct<name: string, slug: string>>"
_PRODUCT = ("brand: struct<name: string>, price: struct<current: double, previous: double>, group_id: string, "
            f"skus: array<string>, main_category_path: {_PATHS}")

# The files of the session export, with their folders' columns dt and kind.
EXPORTED_EVENTS = (
    "event struct<schema_version: bigint, user: struct<gender: string>, "
    f"identifiers: struct<bid: {_IDENTIFIER}, customer_user_id: {_IDENTIFIER}, djUCID: {_IDENTIFIER}>, "
    "device: struct<client: string, os: string, origin: string>, "
    "source: struct<tracker: string, url: string, url_referrer: string>, "
    "created_at: bigint, local_timestamp: bigint, type: string, "
    f"details: struct<product: struct<title: string, {_PRODUCT}, categories: {_PATHS}, url: string, images: array<string>>, "
    f"order_id: string, products: array<struct<{_PRODUCT}>>, quantities: array<bigint>, query: string, query_type: string>>, "
    "created_at bigint, dt date, kind string")

# Nested web-analytics sessions as stored: one row per session and shard day.
WEB_SESSIONS = T.StructType([
    T.StructField("fullvisitorid", T.StringType()),
    T.StructField("visitid", T.LongType()),
    T.StructField("visitstarttime", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("device", T.StructType([
        T.StructField("browser", T.StringType()),
        T.StructField("operatingSystem", T.StringType()),
        T.StructField("deviceCategory", T.StringType()),
    ])),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("hitNumber", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("page", T.StructType([T.StructField("pagePath", T.StringType())])),
        T.StructField("ecommerceaction", T.StructType([
            T.StructField("action_type", T.StringType()),
        ])),
        T.StructField("transaction", T.StructType([
            T.StructField("transactionId", T.StringType()),
        ])),
        T.StructField("product", T.ArrayType(T.StructType([
            T.StructField("productSKU", T.StringType()),
            T.StructField("v2ProductName", T.StringType()),
            T.StructField("v2productCategory", T.StringType()),
            T.StructField("productBrand", T.StringType()),
            T.StructField("productPrice", T.LongType()),
            T.StructField("productQuantity", T.LongType()),
        ]))),
    ]))),
])


def prune(schema: T.DataType, paths: list[str]) -> T.DataType:
    """The part of ``schema`` holding the dotted ``paths`` (array levels are
    passed through), so a Parquet scan reads only those leaf columns."""
    if isinstance(schema, T.ArrayType):
        return T.ArrayType(prune(schema.elementType, paths), schema.containsNull)
    if not isinstance(schema, T.StructType):
        return schema
    fields = []
    for f in schema.fields:
        wanted = [p for p in paths if p == f.name or p.startswith(f.name + ".")]
        if not wanted:
            continue
        if f.name in wanted:
            fields.append(f)
        else:
            rest = [p[len(f.name) + 1:] for p in wanted]
            fields.append(T.StructField(f.name, prune(f.dataType, rest), f.nullable))
    return T.StructType(fields)
