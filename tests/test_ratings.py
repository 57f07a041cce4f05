"""Ratings similarity, limits and the dense item index."""

import math
import random

from covisit.operators import ratings as rt
from covisit.operators import scoring as sc
from covisit.plans import ratings as plans


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, "fv string, sku string, score float")


def test_repeats_are_summed_and_pairs_are_canonical(spark):
    rows = [("u", "b", 1.0), ("u", "a", 2.0), ("u", "b", 1.0), ("u", "a", 2.0), ("v", "a", 1.0),
            ("v", "b", 3.0), ("w", None, 1.0), ("w", "a", None)]
    sim = rt.similarity(rt.ratings_matrix(ratings_df(spark, rows)), None).collect()
    assert [(r.item_a, r.item_b) for r in sim] == [("a", "b")]
    na, nb = math.sqrt(16 + 1), math.sqrt(4 + 9)
    assert math.isclose(sim[0].score, (4 * 2 + 1 * 3) / (na * nb), rel_tol=1e-12)


def test_norms_over_all_users_limits_over_kept(spark):
    rows = [(f"u{n}", f"i{k}", 1.0) for n in (1, 2, 200, 201) for k in range(n)]
    df = ratings_df(spark, rows)
    users = {r.user for r in rt.active_raters(df).collect()}
    assert users == {"u2", "u200"}
    stats = {r.item_key: r.norm for r in rt.item_stats(rt.ratings_matrix(df), 0.1).collect()}
    assert math.isclose(stats["i0"], 2.0)
    sim = {(r.item_a, r.item_b): r.score for r in rt.similarity(rt.ratings_matrix(df), None).collect()}
    assert math.isclose(sim[("i0", "i1")], 2 / (2 * math.sqrt(3)))


def test_sampled_ratings_similarity_is_unbiased_and_exact_below_gamma(spark, sf001):
    """Every rated item here has a norm above gamma, so most pairs are
    estimates; they must average to the exact values, never add pairs, and be
    exact wherever both norms are at most gamma."""
    exact = {(r.item_a, r.item_b): r.score for r in plans.ratings_similarity_exact(spark, sf001).collect()}
    sampled = {(r.item_a, r.item_b): r.score for r in plans.ratings_similarity(spark, sf001).collect()}
    stats = {r.item_key: r for r in plans.ratings_item_stats(spark, sf001).collect()}
    assert set(sampled) <= set(exact)
    for k, v in sampled.items():
        a, b = stats[k[0]], stats[k[1]]
        if a.norm <= a.gamma and b.norm <= b.gamma:
            assert math.isclose(v, exact[k], rel_tol=1e-6)
    big = [k for k, v in exact.items() if v >= 0.1]
    mean_ratio = sum(sampled.get(k, 0.0) / exact[k] for k in big) / len(big)
    assert 0.9 <= mean_ratio <= 1.1


def test_lookup_of_one_item(spark):
    df = ratings_df(spark, [("u", "a", 1.0), ("v", "a", None), ("w", "b", 2.0), ("u", "a", 1.0)])
    assert sorted((r.fv, r.score) for r in rt.ratings_for_item(df).collect()) == \
        sorted([("u", 1.0), ("v", None), ("u", 1.0)])
    assert [r.fv for r in rt.ratings_for_item(df, "b").collect()] == ["w"]


def test_ratings_are_shuffled_once_for_counts_and_scores(spark):
    kept = sc.keep_active_users(rt.ratings_matrix(ratings_df(spark, [("u", "a", 1.0), ("u", "b", 2.0), ("v", "a", 3.0)])))
    assert sorted(map(tuple, kept.collect())) == [("u", "a", 1.0), ("u", "b", 2.0)]
    assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
