"""Cosine and DIMSUM on hand-made matrices and on the sample tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from covisit.operators import scoring as sc
from covisit.operators import similarity as sim
from covisit.plans import neighbors

# The merged 4x4 matrix of the two-day example (users 0..3, items 0..3).
MATRIX = [[0.5, 1, 0.5, 2], [1, 2, 1, 0.5], [6, 1, 0.5, 0.5], [1, 1, 6, 6]]
COSINES = {("0", "1"): 0.580576, ("0", "2"): 0.270640, ("0", "3"): 0.266776,
           ("1", "2"): 0.555492, ("1", "3"): 0.564218, ("2", "3"): 0.968665}


def matrix_df(spark, m=MATRIX):
    rows = [(str(u), str(i), float(v)) for u, r in enumerate(m) for i, v in enumerate(r) if v]
    return spark.createDataFrame(rows, "user string, item_key string, score double")


def test_four_by_four_cosines(spark):
    got = {(r.item_a, r.item_b): r.cosine for r in sim.cosine_pairs(matrix_df(spark)).collect()}
    assert got.keys() == COSINES.keys()
    for k, v in COSINES.items():
        assert math.isclose(got[k], v, abs_tol=1e-6)


def test_cosines_match_numpy(spark):
    rng = np.random.default_rng(3)
    m = rng.random((30, 12)) * (rng.random((30, 12)) < 0.3)
    got = {(r.item_a, r.item_b): r.cosine for r in
           sim.cosine_pairs(matrix_df(spark, m.tolist())).collect()}
    norms = np.linalg.norm(m, axis=0)
    for a in range(12):
        for b in range(12):
            ka, kb = str(a), str(b)
            if ka < kb:
                shared = np.any((m[:, a] > 0) & (m[:, b] > 0))
                assert ((ka, kb) in got) == bool(shared)
                if shared:
                    assert math.isclose(got[(ka, kb)], m[:, a] @ m[:, b] / (norms[a] * norms[b]),
                                        rel_tol=1e-9)


def test_pairs_use_binary_string_order(spark):
    df = spark.createDataFrame([("u", "9", 1.0), ("u", "10", 1.0)], "user string, item_key string, score double")
    assert [(r.item_a, r.item_b) for r in sim.cosine_pairs(df).collect()] == [("10", "9")]


def test_gamma_column(spark):
    rows = spark.createDataFrame([(4,), (0,)], "n long").select("n", sim.gamma_column(F.col("n"), 0.11).alias("g"),
                                                                sim.gamma_column(F.col("n"), 0.0).alias("exact"))
    got = {r.n: r for r in rows.collect()}
    assert math.isclose(got[4].g, 11.226164, rel_tol=1e-6) and got[4].exact == math.inf
    assert got[0].g is None


def test_sampling_stats_and_exact_threshold(spark):
    stats = {r.item_key: r for r in sim.sampling_stats(matrix_df(spark), 0.9).collect()}
    assert math.isclose(stats["0"].gamma, 3.924700, rel_tol=1e-6)
    assert math.isclose(stats["1"].p, 3.924700 / 2.645751, rel_tol=1e-6)
    assert stats["1"].q == pytest.approx(2.645751, rel=1e-6)
    exact = sim.oversampling_factor(matrix_df(spark), 1e-7).first()
    assert math.isinf(exact.gamma)


def test_empty_matrix_gives_empty_results(spark):
    empty = spark.createDataFrame([], "user string, item_key string, score double")
    assert sim.cosine_pairs_sampled(empty, 0.1).count() == 0
    row = sim.oversampling_factor(empty, 0.1).first()
    assert row.n_items == 0 and row.gamma is None


def test_sample_is_the_same_on_any_partitioning(spark, sf001):
    kept = neighbors.kept_matrix(spark, sf001)
    one = {(r.user, r.item_key): r.scaled for r in
           sim.sampled_entries(kept.repartition(1), 0.9, 7).collect()}
    seven = {(r.user, r.item_key): r.scaled for r in
             sim.sampled_entries(kept.repartition(7), 0.9, 7).collect()}
    assert one.keys() == seven.keys()
    # Summation order of a user's daily scores may change the last bit.
    assert all(math.isclose(one[k], seven[k], rel_tol=1e-12) for k in one)


def test_sampled_counts_within_four_deviations(spark, sf001):
    kept = neighbors.kept_matrix(spark, sf001)
    stats = {r.item_key: r for r in sim.sampling_stats(kept, 0.9).collect()}
    entries = {r.item_key: r.users for r in sim.item_norms(kept).collect()}
    kept_n = {r.item_key: r["count"] for r in
              sim.sampled_entries(kept, 0.9, 11).groupBy("item_key").count().collect()}
    for item, s in stats.items():
        m = entries[item]
        if s.p >= 1:
            assert kept_n.get(item, 0) == m
        else:
            sd = math.sqrt(m * s.p * (1 - s.p))
            assert abs(kept_n.get(item, 0) - m * s.p) <= 4 * sd + 1e-9


@pytest.mark.parametrize("threshold", [0.1, 0.9])
def test_dimsum_bounds(spark, sf001, threshold):
    kept = neighbors.kept_matrix(spark, sf001)
    exact = {(r.item_a, r.item_b): r.cosine for r in sim.cosine_pairs(kept).collect()}
    est = {(r.item_a, r.item_b): r.estimate for r in
           sim.cosine_pairs_sampled(kept, threshold, 42).collect()}
    stats = {r.item_key: r for r in sim.sampling_stats(kept, threshold).collect()}
    assert set(est) <= set(exact)
    for (a, b), v in est.items():
        if stats[a].norm <= stats[a].gamma and stats[b].norm <= stats[b].gamma:
            assert math.isclose(v, exact[(a, b)], rel_tol=1e-9)


def test_mean_of_estimates_approaches_cosine(spark):
    m = matrix_df(spark)
    runs = [{(r.item_a, r.item_b): r.estimate for r in sim.cosine_pairs_sampled(m, 0.9, s).collect()}
            for s in range(60)]
    for pair, cos in COSINES.items():
        mean = sum(r.get(pair, 0.0) for r in runs) / len(runs)
        assert abs(mean - cos) < 0.25 * cos + 0.05


def test_directed_pairs_and_lists(spark):
    pairs = sim.cosine_pairs(matrix_df(spark)).withColumnRenamed("cosine", "score")
    directed = sim.directed_pairs(pairs).collect()
    assert len(directed) == 12 and all(r.item_key != r.neighbor_key for r in directed)
    lists = {r.item_key: r.similarity_items for r in
             sim.neighbor_lists(sim.directed_pairs(pairs)).collect()}
    assert [e.key for e in lists["2"]] == ["3", "1", "0"]
    scores = [e.score for e in lists["0"]]
    assert scores == sorted(scores, reverse=True)


def test_ties_sort_by_key(spark):
    df = spark.createDataFrame([("x", "9", 0.5), ("x", "10", 0.5)],
                               "item_a string, item_b string, score double")
    lists = sim.neighbor_lists(sim.directed_pairs(df)).where(F.col("item_key") == "x").first()
    assert [e.key for e in lists.similarity_items] == ["10", "9"]


def test_users_outside_limits_are_dropped(spark):
    rows = [(f"u{n}", f"i{k}", 1.0) for n in (1, 2, 20, 21) for k in range(n)]
    df = spark.createDataFrame(rows, "user string, item_key string, score double")
    kept = {r.user for r in sc.keep_active_users(df, 2, 20).select("user").distinct().collect()}
    assert kept == {"u2", "u20"}


def test_sampled_neighbour_job_meets_error_bound(spark, sf001):
    report = neighbors.similarity_error(spark, sf001).collect()
    assert report
    within = sum(1 for r in report if r.rel_error <= 0.2)
    assert within >= 0.95 * len(report)


def test_pair_savings_report(spark, sf001):
    rows = {r.threshold: r for r in neighbors.sampling_pair_savings(spark, sf001).collect()}
    assert set(rows) == set(neighbors.SAVINGS_THRESHOLDS)
    assert all(r.pair_rows <= r.exact_pair_rows for r in rows.values())
    assert rows[0.9].pair_rows <= rows[0.1].pair_rows


def test_exact_cosine_matches_mllib(spark):
    from pyspark.mllib.linalg.distributed import RowMatrix
    rng = np.random.default_rng(9)
    m = rng.random((40, 9)) * (rng.random((40, 9)) < 0.4)
    rows = spark.sparkContext.parallelize([r.tolist() for r in m], 4)
    mllib = {(str(e.i), str(e.j)): e.value for e in
             RowMatrix(rows).columnSimilarities().entries.collect()}
    ours = {(r.item_a, r.item_b): r.cosine for r in sim.cosine_pairs(matrix_df(spark, m.tolist())).collect()}
    assert ours.keys() == {k for k, v in mllib.items() if v != 0}
    for k, v in ours.items():
        assert math.isclose(v, mllib[k], rel_tol=1e-9)


def test_zero_view_weight_skips_view_only_items(spark):
    from covisit.operators import events as ev
    from tests.helpers import day, line, lines_df
    rows = [line(user="a", item="V"), line(user="a", etype="orderconfirmation", products=["P", "Q"]),
            line(user="b", item="V"), line(user="b", item="W")]
    valid = ev.valid_events(ev.typed_lines(lines_df(spark, [(day(0), r) for r in rows])))
    matrix = sc.merged_user_scores(ev.scored_interactions(valid, 86_400_000, 0.0, 6.0, 0.03))
    pairs = {(r.item_a, r.item_b) for r in sim.cosine_pairs(matrix).collect()}
    assert pairs == {("P", "Q")}
    assert sim.cosine_pairs_sampled(matrix.where("false"), 0.1).count() == 0


def test_sampled_job_lists_against_exact_job(spark, sf001):
    exact = {(r.item_key, e.key): e.score for r in neighbors.item_neighbors(spark, sf001).collect()
             for e in r.similarity_items}
    sampled = {(r.item_key, e.key): e.score for r in
               neighbors.item_neighbors_sampled(spark, sf001).collect() for e in r.similarity_items}
    stats = {r.item_key: r for r in neighbors.item_sampling_stats(spark, sf001).collect()}
    gamma = math.sqrt(10 * math.log(next(iter(stats.values())).n_items) / 0.1)
    assert set(sampled) <= set(exact)
    for (a, b), v in sampled.items():
        assert (b, a) in sampled and sampled[(b, a)] == v
        if stats[a].norm <= gamma and stats[b].norm <= gamma:
            assert math.isclose(v, exact[(a, b)], rel_tol=1e-5)


def test_products_are_shuffled_without_keys(spark):
    """Few items and many users: what is summed by pair is numbers, and texts come back at the end."""
    rows = [(f"u{n}", item, float(n)) for n in range(1, 4) for item in ("é", "b", "a")[:n]]
    sums = sim.pair_sums(spark.createDataFrame(rows, "user string, item_key string, score double"), "score")
    assert {tuple(r) for r in sums.collect()} == {("b", "é", 2, 13.0), ("a", "b", 1, 9.0), ("a", "é", 1, 9.0)}
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line and "total" in line]
    assert grouped and not any("item_key" in line for line in grouped)


def test_long_lists_keep_keys_with_their_scores(spark):
    pairs = spark.range(60_000).repartition(7).select(
        (F.col("id") % 300).cast("string").alias("item_key"), F.col("id").cast("string").alias("neighbor_key"),
        (F.col("id") * 7919 % 1000).cast("double").alias("score"))
    for row in sim.neighbor_lists(pairs).collect():
        keys = [str(i) for i in range(int(row.item_key), 60_000, 300)]
        want = sorted((-(int(k) * 7919 % 1000), k) for k in keys)
        assert [(-n.score, n.key) for n in row.similarity_items] == want
