"""User-item score matrices in long form: (user, item_key, score)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_user_scores(scored: DataFrame) -> DataFrame:
    """Summed scores per filed day, user and item (map-side partial sums)."""
    return scored.groupBy("dt", "user", "item_key").agg(F.sum("score").alias("score"))


def merged_user_scores(scored: DataFrame) -> DataFrame:
    """Summed scores per user and item across all days of the input."""
    return scored.groupBy("user", "item_key").agg(F.sum("score").alias("score"))


def user_item_counts(matrix: DataFrame, user: str = "user") -> DataFrame:
    """Distinct items per user of a matrix with one row per (user, item)."""
    return matrix.groupBy(user).agg(F.count(F.lit(1)).cast("int").alias("n_items"))


def keep_active_users(matrix: DataFrame, min_items: int = 2, max_items: int = 20,
                      user: str = "user") -> DataFrame:
    """Rows of users with ``min_items..max_items`` distinct items.

    The per-user count is a partial aggregate, so a visitor with a huge share of
    the rows costs one row per map task. The join then ships at most one row
    per (user, item); a heavy user has no more rows than the catalogue has
    items, and adaptive execution splits such a partition if it is large.
    It is an inner join with the (unique) kept user keys rather than a semi
    join: the optimizer may move a semi join below the aggregation that builds
    the matrix, which would shuffle raw events by user.
    """
    kept = (user_item_counts(matrix, user)
            .where(F.col("n_items").between(min_items, max_items)).select(user))
    return matrix.join(kept, on=user, how="inner").select(*matrix.columns)


def active_users(matrix: DataFrame, min_items: int = 2, max_items: int = 20) -> DataFrame:
    return user_item_counts(matrix).where(F.col("n_items").between(min_items, max_items))


def nest_vectors(matrix: DataFrame, user: str = "user", out_user: str = "user_id") -> DataFrame:
    """One row per user with ``interacted_items`` = [{key, score FLOAT}], sorted by key."""
    entry = F.struct(F.col("item_key").alias("key"), F.col("score").cast("float").alias("score"))
    return (matrix.groupBy(user)
            .agg(F.sort_array(F.collect_list(entry)).alias("interacted_items"))
            .withColumnRenamed(user, out_user))
