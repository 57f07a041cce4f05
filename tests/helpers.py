"""Small builders for hand-made test input."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

DAY_MS = 86_400_000


def line(user="u", etype="productview", ts=1, tracker="fish", item=None, products=None,
         quantities=None, order_id=None, drop=()) -> str:
    """One tracker line; ``drop`` lists event keys to leave out."""
    details = {}
    if item is not None:
        details["product"] = {"group_id": item}
    if products is not None:
        details["products"] = [p if isinstance(p, dict) else {"group_id": p} for p in products]
    if quantities is not None:
        details["quantities"] = quantities
    if order_id is not None:
        details["order_id"] = order_id
    event = {"source": {"tracker": tracker}, "identifiers": {"djUCID": {"value": user}},
             "local_timestamp": ts, "type": etype, "details": details}
    for k in drop:
        event.pop(k, None)
    return json.dumps({"event": event, "created_at": 1})


def lines_df(spark: SparkSession, rows: list[tuple[dt.date, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "dt date, line string")


def day(n: int) -> dt.date:
    return dt.date(2026, 11, 1) + dt.timedelta(days=n)
