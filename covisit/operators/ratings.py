"""Similarity from ready-made ratings (user, sku, score).

Norms are taken over all users, while only users with 2..200 distinct items
generate pairs; this mirrors the exploratory variant of the neighbour job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.operators import scoring as sc
from covisit.operators import similarity as sim
from covisit.operators.ordering import dense_index

MIN_ITEMS, MAX_ITEMS = 2, 200


def usable(ratings: DataFrame) -> DataFrame:
    """Rows with user, item and score all present."""
    return ratings.where(F.col("fv").isNotNull() & F.col("sku").isNotNull()
                         & F.col("score").isNotNull())


def ratings_matrix(ratings: DataFrame) -> DataFrame:
    """(user, item_key, score) with repeated (user, item) rows summed.

    No sum is null. The filter keeps the sums in steps that only count items, so Spark
    can shuffle the ratings once for all steps."""
    return (usable(ratings).groupBy(F.col("fv").alias("user"), F.col("sku").alias("item_key"))
            .agg(F.sum(F.col("score").cast("double")).alias("score")).where(F.col("score").isNotNull()))


def active_raters(ratings: DataFrame, min_items: int = MIN_ITEMS,
                  max_items: int = MAX_ITEMS) -> DataFrame:
    """user, n_items (distinct items), n_rows, for users within the limits."""
    return (usable(ratings).groupBy(F.col("fv").alias("user"))
            .agg(F.countDistinct("sku").cast("int").alias("n_items"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_items").between(min_items, max_items)))


def item_stats(matrix: DataFrame, threshold: float) -> DataFrame:
    """Per item with a nonzero norm over all users: item_key, norm, n_items,
    gamma, p, q."""
    return sim.sampling_stats(matrix, threshold).select("item_key", "norm", "n_items", "gamma",
                                                         "p", "q")


def similarity(matrix: DataFrame, threshold: float | None, seed: int = 42,
               min_items: int = MIN_ITEMS, max_items: int = MAX_ITEMS) -> DataFrame:
    """item_a, item_b, score. Exact: sum of normalised products over kept users
    (pairs with a zero sum kept). Sampled: DIMSUM with stats over all users,
    only positive sums kept."""
    kept = sc.keep_active_users(matrix, min_items, max_items)
    if threshold is None or threshold <= sim.EXACT_THRESHOLD:
        norms = sim.item_norms(matrix).where(F.col("norm") > 0).select("item_key", "norm")
        entries = kept.join(norms, "item_key").select(
            "user", "item_key", (F.col("score") / F.col("norm")).alias("value"))
        return sim.pair_sums(entries, "value").select("item_a", "item_b", F.col("total").alias("score"))
    stats = sim.sampling_stats(matrix, threshold).select("item_key", "p", "q")
    entries = (kept.join(stats, "item_key")
               .where(sim.uniform_draw(seed, "user", "item_key") < F.col("p"))
               .select("user", "item_key", (F.col("score") / F.col("q")).alias("scaled")))
    return (sim.pair_sums(entries, "scaled").where(F.col("total") > 0)
            .select("item_a", "item_b", F.col("total").alias("score")))


def query_ratings(ratings: DataFrame, sql: str, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over the ratings, visible as the view ``ratings``
    (named parameters such as ``:sku`` are bound from ``args``)."""
    ratings.createOrReplaceTempView("ratings")
    return ratings.sparkSession.sql(sql, args=args or {})


def preview(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n read for inspection)."""
    return (df.orderBy(*order) if order else df).limit(n)


def most_rated_item(ratings: DataFrame):
    """Scalar subquery: the non-null sku with most rows, ties to the smallest."""
    counts = ratings.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("sku")).limit(1).select("sku").scalar()


def ratings_for_item(ratings: DataFrame, sku=None) -> DataFrame:
    """Every rating row of one item (repeats and NULL scores included)."""
    key = F.lit(sku) if sku is not None else most_rated_item(ratings)
    return ratings.where(F.col("sku") == key).select("fv", "score")


def item_index(ratings: DataFrame) -> DataFrame:
    """item_key, n_rows, idx: dense index by popularity ascending, then key."""
    counts = (ratings.where(F.col("sku").isNotNull())
              .groupBy(F.col("sku").alias("item_key")).agg(F.count(F.lit(1)).alias("n_rows")))
    return dense_index(counts, ["n_rows", "item_key"]).select("item_key", "n_rows", "idx")
