"""Item-to-item cosine similarity, exact and DIMSUM-sampled.

Pairs are generated per user from that user's (bounded) list of entries with
``posexplode`` and ``explode`` over array slices, so no self join is needed;
every pair product then goes through one aggregation keyed by the pair, which
combines map-side. Items are numbered for it, so that a product is shuffled as
two numbers and not with two keys.
Norms and sampling statistics are attached to entries, never to pairs, so the
join is one row per (user, item) rather than one per pair.

DIMSUM is Zadeh and Carlsson, "Dimension Independent Matrix Square using
MapReduce" (arXiv:1304.1467).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.sources.sinks import stored

EXACT_THRESHOLD = 1e-6
# Products that a task makes and sums before they are shuffled.
PRODUCTS_PER_TASK = 4_000_000


def item_norms(matrix: DataFrame) -> DataFrame:
    """item_key, norm = sqrt(sum score^2), users = rows of the item."""
    return matrix.groupBy("item_key").agg(
        F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("norm"),
        F.count(F.lit(1)).alias("users"))


def gamma_column(n_items: Column, threshold: float) -> Column:
    """DIMSUM oversampling factor sqrt(10 ln n / threshold); infinite at or
    below the exact threshold; NULL without items."""
    if threshold <= EXACT_THRESHOLD:
        return F.when(n_items > 0, F.lit(math.inf))
    return F.when(n_items > 0, F.sqrt(F.lit(10.0) * F.log(n_items.cast("double"))
                                      / F.lit(float(threshold))))


def oversampling_factor(matrix: DataFrame, threshold: float = 0.1) -> DataFrame:
    """One row: n_items (distinct items of the matrix), threshold, gamma."""
    n = matrix.select(F.countDistinct("item_key").alias("n_items"))
    return n.select(F.col("n_items"), F.lit(float(threshold)).alias("threshold"),
                    gamma_column(F.col("n_items"), threshold).alias("gamma"))


def sampling_stats(matrix: DataFrame, threshold: float = 0.1,
                   norms: DataFrame | None = None) -> DataFrame:
    """Per item with a nonzero norm: item_key, norm, p = gamma / norm,
    q = min(gamma, norm), n_items, gamma. ``n_items`` counts those items and is
    attached as a scalar subquery, evaluated once. ``norms`` may pass the
    item norms already materialised, so the count does not rebuild them."""
    norms = (norms if norms is not None else item_norms(matrix)).where(F.col("norm") > 0)
    n = norms.select(F.count(F.lit(1))).scalar()
    gamma = gamma_column(n, threshold)
    return (norms.withColumn("n_items", n).withColumn("gamma", gamma)
            .withColumn("p", F.col("gamma") / F.col("norm"))
            .withColumn("q", F.least(F.col("gamma"), F.col("norm"))))


def uniform_draw(seed: int, *cols: str) -> Column:
    """A reproducible uniform number in [0, 1) from the seed and the key columns.

    It depends only on the values, so reruns, retries and any partitioning give
    the same sample; it is computed in the JVM with 64-bit xxHash.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))


def normalized_entries(matrix: DataFrame) -> DataFrame:
    """(user, item_key, value = score / norm) for items with a nonzero norm."""
    norms = item_norms(matrix).where(F.col("norm") > 0).select("item_key", "norm")
    return (matrix.join(norms, "item_key")
            .select("user", "item_key", (F.col("score") / F.col("norm")).alias("value")))


def sampled_entries(matrix: DataFrame, threshold: float = 0.1, seed: int = 42,
                    norms: DataFrame | None = None) -> DataFrame:
    """DIMSUM sample of the matrix: each entry kept with probability min(1, p)
    of its item and scaled by 1 / q: (user, item_key, scaled)."""
    stats = sampling_stats(matrix, threshold, norms).select("item_key", "p", "q")
    return (matrix.join(stats, "item_key")
            .where(uniform_draw(seed, "user", "item_key") < F.col("p"))
            .select("user", "item_key", (F.col("score") / F.col("q")).alias("scaled")))


def pair_sums(entries: DataFrame, value: str) -> DataFrame:
    """Every pair of items with a common user, item_a < item_b in binary string
    order: item_a, item_b, users (common ones), total (the sum, over these, of the
    product of both values).

    Each user's entries are nested once, sorted by the item's number (how many
    is bounded by the user filter applied upstream); every entry is then paired
    with the entries after it by two code-generated ``explode`` steps, so no
    self join and no lambda function is needed. Few entries make many products,
    so the number of tasks follows the products.
    """
    entries = stored(entries.select("user", "item_key", F.col(value).alias("v")), "pair-entries")
    items = stored(entries.select("item_key").distinct().withColumn("k", F.monotonically_increasing_id()), "pair-items")
    of_user = entries.groupBy("user").agg(F.count("*").alias("n"))
    products = of_user.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    tasks = max(products // PRODUCTS_PER_TASK, entries.sparkSession.sparkContext.defaultParallelism)
    nested = (entries.join(items, "item_key").select("user", "k", "v").repartition(tasks, "user")
              .groupBy("user").agg(F.array_sort(F.collect_list(F.struct("k", "v"))).alias("e")))
    firsts = nested.select("e", F.posexplode("e").alias("i", "a"))
    later = F.slice(F.col("e"), F.col("i") + 2, F.size("e"))
    sums = (firsts.select("a", F.explode(later).alias("b"))
            .groupBy(F.col("a.k").alias("a"), F.col("b.k").alias("b"))
            .agg(F.count(F.lit(1)).alias("users"), F.sum(F.col("a.v") * F.col("b.v")).alias("total")))
    first = items.select(F.col("k").alias("a"), F.col("item_key").alias("first"))
    second = items.select(F.col("k").alias("b"), F.col("item_key").alias("second"))
    return sums.join(first, "a").join(second, "b").select(
        F.least("first", "second").alias("item_a"), F.greatest("first", "second").alias("item_b"), "users", "total")


def pair_products(matrix: DataFrame) -> DataFrame:
    """item_a, item_b, users (shared users), dot (sum of score products)."""
    return pair_sums(matrix, "score").withColumnRenamed("total", "dot")


def cosine_pairs(matrix: DataFrame) -> DataFrame:
    """Exact cosine of every item pair sharing a user: item_a, item_b, cosine."""
    return pair_sums(normalized_entries(matrix), "value").select("item_a", "item_b", F.col("total").alias("cosine"))


def cosine_pairs_sampled(matrix: DataFrame, threshold: float = 0.1, seed: int = 42,
                         norms: DataFrame | None = None) -> DataFrame:
    """DIMSUM estimate of :func:`cosine_pairs`: item_a, item_b, estimate."""
    return (pair_sums(sampled_entries(matrix, threshold, seed, norms), "scaled")
            .select("item_a", "item_b", F.col("total").alias("estimate")))


def similarity(matrix: DataFrame, threshold: float | None = None, seed: int = 42,
               norms: DataFrame | None = None) -> DataFrame:
    """Exact cosine when ``threshold`` is None or at most 1e-6, else the DIMSUM
    estimate; columns item_a, item_b, score."""
    if threshold is None or threshold <= EXACT_THRESHOLD:
        return cosine_pairs(matrix).withColumnRenamed("cosine", "score")
    return (cosine_pairs_sampled(matrix, threshold, seed, norms)
            .withColumnRenamed("estimate", "score"))


def directed_pairs(pairs: DataFrame, score: str = "score") -> DataFrame:
    """Both directions of each pair: item_key, neighbor_key, score."""
    both = F.array(
        F.struct(F.col("item_a").alias("item_key"), F.col("item_b").alias("neighbor_key")),
        F.struct(F.col("item_b").alias("item_key"), F.col("item_a").alias("neighbor_key")))
    return (pairs.select(F.col(score).alias("score"), F.explode(both).alias("d"))
            .select("d.item_key", "d.neighbor_key", "score"))


def neighbor_lists(directed: DataFrame) -> DataFrame:
    """item_key, similarity_items = [{key, score FLOAT}] sorted by score
    descending, then key ascending. Neither keys nor scores are null, so both are
    collected side by side, which shuffles less than a struct for each neighbour."""
    lists = directed.groupBy("item_key").agg(F.collect_list(-F.col("score").cast("float")).alias("neg"),
                                             F.collect_list("neighbor_key").alias("key"))
    nested = lists.select("item_key", F.sort_array(F.arrays_zip("neg", "key")).alias("s"))
    return nested.select(
        "item_key",
        F.expr("transform(s, x -> named_struct('key', x.key, 'score', -x.neg))")
        .alias("similarity_items"))


def similarity_error(exact: DataFrame, sampled: DataFrame, threshold: float) -> DataFrame:
    """Pairs with exact score >= threshold: exact, sampled (0 when missing) and
    the relative error."""
    e = exact.where(F.col("score") >= F.lit(float(threshold))).select(
        "item_a", "item_b", F.col("score").alias("exact"))
    s = sampled.select("item_a", "item_b", F.col("score").alias("sampled"))
    return (e.join(s, ["item_a", "item_b"], "left")
            .select("item_a", "item_b", "exact",
                    F.coalesce(F.col("sampled"), F.lit(0.0)).alias("sampled"))
            .withColumn("rel_error", F.abs(F.col("exact") - F.col("sampled")) / F.col("exact")))


def pair_savings(matrix: DataFrame, thresholds, seed: int = 42) -> DataFrame:
    """Pair rows emitted by exact and sampled similarity for several thresholds.

    One row per threshold: threshold, gamma, kept_entries, pair_rows (pair
    products emitted before the pair aggregation), distinct_pairs,
    exact_pair_rows, exact_pairs and saving = 1 - pair_rows / exact_pair_rows.
    Every threshold shares the same per-entry draw, as a rerun with the same
    seed would.
    """
    norms = item_norms(matrix).where(F.col("norm") > 0).select("item_key", "norm")
    n = norms.select(F.count(F.lit(1))).scalar()
    levels = F.explode(F.array(F.lit(0.0), *[F.lit(float(t)) for t in thresholds]))
    gamma = F.when(F.col("threshold") <= F.lit(EXACT_THRESHOLD), F.lit(math.inf)).otherwise(
        F.sqrt(F.lit(10.0) * F.log(n.cast("double")) / F.col("threshold")))
    stats = (norms.select("item_key", "norm", levels.alias("threshold"))
             .withColumn("gamma", gamma).withColumn("p", F.col("gamma") / F.col("norm")))
    kept = (matrix.join(stats, "item_key")
            .where(uniform_draw(seed, "user", "item_key") < F.col("p"))
            .select("threshold", "gamma", "user", "item_key", F.lit(1.0).alias("one")))
    per_user = kept.groupBy("threshold", "user").agg(F.count(F.lit(1)).alias("k"))
    emitted = per_user.groupBy("threshold").agg(
        F.sum("k").alias("kept_entries"),
        F.sum(F.col("k") * (F.col("k") - 1) / 2).cast("bigint").alias("pair_rows"))
    of_threshold = kept.select(F.struct("threshold", "user").alias("user"),
                               F.struct("threshold", "item_key").alias("item_key"), "one")
    distinct = (pair_sums(of_threshold, "one").groupBy(F.col("item_a.threshold").alias("threshold"))
                .agg(F.count(F.lit(1)).alias("distinct_pairs")))
    gammas = stats.select("threshold", "gamma").distinct()
    report = (gammas.join(emitted, "threshold", "left").join(distinct, "threshold", "left")
              .na.fill(0, ["kept_entries", "pair_rows", "distinct_pairs"]))
    exact = report.where(F.col("threshold") == 0.0)
    return (report.where(F.col("threshold") > 0.0)
            .withColumn("exact_pair_rows", exact.select("pair_rows").scalar())
            .withColumn("exact_pairs", exact.select("distinct_pairs").scalar())
            .withColumn("saving", F.lit(1.0) - F.col("pair_rows") / F.col("exact_pair_rows"))
            .select("threshold", "gamma", "kept_entries", "pair_rows", "distinct_pairs",
                    "exact_pair_rows", "exact_pairs", "saving"))
