"""Items that stand in the same orders, for orders of any size.

The items of an order are dealt into blocks by a hash, and every two blocks of an
order meet in a group of their own. So a long order is paired by many tasks, each
with a bounded number of items, and an ordinary order is a single group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of an order that form a block, on average.
BLOCK_ITEMS = 100


def order_items(order_lines: DataFrame) -> DataFrame:
    """Distinct (order_id, item_key); lines without an order id belong to no order."""
    return order_lines.where(F.col("order_id").isNotNull()).select("order_id", "item_key").distinct()


def basket_pairs(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Every two items of each order: item_a < item_b, one row for each order."""
    sizes = items.groupBy("order_id").agg(F.ceil(F.count("*") / block_items).cast("int").alias("blocks"))
    dealt = (items.join(sizes, "order_id")
             .withColumn("block", F.pmod(F.xxhash64("item_key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    groups = dealt.groupBy("order_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
                           ).agg(F.array_sort(F.collect_list(F.struct("item_key", "block"))).alias("items"))
    firsts = groups.select("low", "high", "items", F.posexplode("items").alias("at", "a"))
    pairs = firsts.select("low", "high", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    # Two items of one block meet in the group of that block alone.
    return (pairs.where((F.col("low") == F.col("high")) | (F.col("a.block") != F.col("b.block")))
            .select(F.col("a.item_key").alias("item_a"), F.col("b.item_key").alias("item_b")))


def pair_lift(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """item_a, item_b, orders (with both), orders_a, orders_b and lift: how many times
    more often they meet than items that are ordered independently."""
    n = items.select(F.countDistinct("order_id")).scalar()
    alone = items.groupBy("item_key").agg(F.count("*").alias("orders"))
    of = lambda side: alone.select(F.col("item_key").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}"))
    together = basket_pairs(items, block_items).groupBy("item_a", "item_b").agg(F.count("*").alias("orders"))
    lift = F.col("orders") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (together.join(of("a"), "item_a").join(of("b"), "item_b")
            .select("item_a", "item_b", "orders", "orders_a", "orders_b", lift.alias("lift")))
