"""Reports and similarity over the ready-made ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import ratings as rt
from covisit.operators import scoring as sc
from covisit.operators import similarity as sim
from covisit.sources.tables import read_ratings

THRESHOLD, SEED = 0.1, 42


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.ratings_matrix(read_ratings(spark, data_dir))


def ratings_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated item with a nonzero norm: item_key, norm, n_items, gamma, p, q (threshold 0.1)."""
    return rt.item_stats(_matrix(spark, data_dir), THRESHOLD)


def ratings_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters with 2 to 200 distinct items: user, n_items, n_rows."""
    return rt.active_raters(read_ratings(spark, data_dir))


def ratings_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept rater's summed scores as one nested vector: user_id, interacted_items."""
    kept = sc.keep_active_users(_matrix(spark, data_dir), rt.MIN_ITEMS, rt.MAX_ITEMS)
    return sc.nest_vectors(kept)


def ratings_for_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of the most-rated item (the default lookup)."""
    return rt.ratings_for_item(read_ratings(spark, data_dir))


def ratings_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-based item index by row count, then key: item_key, n_rows, idx."""
    return rt.item_index(read_ratings(spark, data_dir))


def ratings_similarity_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ratings similarity, norms over all raters, pairs from raters with 2..200 items:
    item_a, item_b, score."""
    return rt.similarity(_matrix(spark, data_dir), None)


def ratings_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """DIMSUM-sampled ratings similarity at threshold 0.1."""
    return rt.similarity(_matrix(spark, data_dir), THRESHOLD, SEED)


def ratings_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ratings similarity published like the nightly job's output: one
    row per item with its neighbours sorted by score, then key."""
    pairs = rt.similarity(_matrix(spark, data_dir), None)
    return sim.neighbor_lists(sim.directed_pairs(pairs))
