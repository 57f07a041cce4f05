"""Nearest neighbours by inner product from robust-pruned graphs.

Vectors are dealt into shards of bounded size. In each, a directed graph is
grown: a greedy search for a new vector proposes neighbours, and pruning keeps
those that no kept neighbour is much closer to, so edges point in different
directions. A query runs a beam search in every shard; the best of all count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.llm.embedding_links import usable
from covisit.llm.tables import read_table, stored

SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
DEGREE = 40
BUILD_BEAM = 80
SEARCH_BEAM = 320
RELAXED = 1.2  # how much closer a kept neighbour must be to shut out another
TOGETHER = 256  # vectors that are searched for at once
EXPANDED = 4  # beam entries that are followed at once


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points found for each query and their squared distances,
    nearest first; places that are not filled have point -1."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, start] = seen[:, -1] = True
    found = np.full((len(queries), beam), -1)
    found[:, 0] = start
    far = np.full((len(queries), beam), np.inf, np.float32)
    far[:, 0] = ((queries - points[start]) ** 2).sum(axis=1)
    followed = np.ones((len(queries), beam), bool)
    followed[:, 0] = False
    norms = np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)[:, None]
    while not followed.all():
        # The nearest entries not yet followed; where there are fewer, -1.
        pick = np.argsort(followed, axis=1, kind="stable")[:, :EXPANDED]
        at = np.where(followed[rows, pick], -1, found[rows, pick])
        followed[rows, pick] = True
        new = np.where(at[:, :, None] >= 0, graph[at], -1).reshape(len(queries), -1)
        new = np.where(seen[rows, new], -1, new)
        seen[rows, new] = True
        distance = own + norms[new] - 2 * np.einsum("qrd,qd->qr", points[new], queries)
        distance[new < 0] = np.inf
        new_far, new_found = np.concatenate([far, distance], axis=1), np.concatenate([found, new], axis=1)
        done = np.concatenate([followed, new < 0], axis=1)
        best = np.argsort(new_far, axis=1, kind="stable")[:, :beam]
        far, found, followed = new_far[rows, best], new_found[rows, best], done[rows, best]
        # The same neighbour of two followed entries comes twice; one is enough.
        twice = (found[:, 1:] == found[:, :-1]) & (found[:, 1:] >= 0)
        far[:, 1:][twice], followed[:, 1:][twice], found[:, 1:][twice] = np.inf, True, -1
    return found, far


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours for each point in ``of`` from its candidates
    (-1: none): the nearest one is kept, and all that are closer to it than to
    the point, allowing for RELAXED, are shut out; and so on."""
    rows = np.arange(len(of))[:, None]
    near = points[candidates]
    far = ((near - points[of][:, None]) ** 2).sum(axis=2)
    far[(candidates < 0) | (candidates == of[:, None])] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    far, candidates, near = far[rows, order], candidates[rows, order], near[rows, order]
    norms = np.einsum("qcd,qcd->qc", near, near)
    between = norms[:, :, None] + norms[:, None] - 2 * near @ near.transpose(0, 2, 1)
    alive = np.isfinite(far)
    kept = np.full((len(of), degree), -1)
    for place in range(degree):
        first = alive.argmax(axis=1)
        some = alive[rows[:, 0], first]
        if not some.any():
            break
        kept[some, place] = candidates[rows[:, 0], first][some]
        alive &= (RELAXED ** 2 * between[rows[:, 0], first] > far) | ~some[:, None]
        alive[rows[:, 0], first] = False
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> tuple[np.ndarray, int]:
    """Neighbours of each point (-1: none) and the point where searches start."""
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.full((len(points), degree), -1)
    order = np.random.default_rng(0).permutation(len(points))
    order = order[order != start]
    done = 0
    while done < len(order):
        new = order[done:done + min(max(1, done), TOGETHER)]
        found, _ = beam_search(points, graph, start, points[new], beam)
        graph[new] = robust_prune(points, new, found, degree)
        # Edges back; a point with too many neighbours is pruned again.
        source, target = np.repeat(new, degree), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        points_to, first, count = np.unique(target, return_index=True, return_counts=True)
        wide = np.full((len(points_to), count.max()), -1)
        wide[np.repeat(np.arange(len(points_to)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        both = np.concatenate([graph[points_to], wide], axis=1)
        fits = (both >= 0).sum(axis=1) <= degree
        packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
        graph[points_to[fits]] = packed[fits][:, :degree]
        for at in range(0, len(points_to), TOGETHER):
            full = np.flatnonzero(~fits[at:at + TOGETHER]) + at
            if len(full):
                graph[points_to[full]] = robust_prune(points, points_to[full], both[full], degree)
        done += len(new)
    return graph, start


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row: the shard's ids, distinct vectors and graph as bytes."""
    rows = rows.sort_values("id", kind="stable")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float32)
    distinct, which = np.unique(vectors, axis=0, return_inverse=True)
    members = np.argsort(which.ravel(), kind="stable")
    counts = np.bincount(which.ravel(), minlength=len(distinct))
    # With one more coordinate all have the same length; then the nearest point
    # is the one with the largest inner product.
    norms = np.einsum("ij,ij->i", distinct, distinct)
    points = np.concatenate([distinct, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]], axis=1)
    graph, start = build_graph(points)
    return pd.DataFrame({
        "shard": [int(rows["shard"].iloc[0])], "start": [start], "width": [points.shape[1]],
        "points": [points.astype(np.float32).tobytes()], "graph": [graph.astype(np.int32).tobytes()],
        "ids": [rows["id"].to_numpy(np.int64)[members].tobytes()], "counts": [counts.astype(np.int64).tobytes()]})


def _search_shard(neighbours: int):
    def search(queries: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
        found = []
        for shard in shards.itertuples():
            points = np.frombuffer(shard.points, np.float32).reshape(-1, shard.width)
            graph = np.frombuffer(shard.graph, np.int32).reshape(len(points), -1)
            ids, counts = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.counts, np.int64)
            ends = np.cumsum(counts)
            for at in range(0, len(queries), TOGETHER):
                some = queries.iloc[at:at + TOGETHER]
                vectors = np.stack(some["vector"].to_numpy()).astype(np.float32)
                asked = np.concatenate([vectors, np.zeros((len(some), 1), np.float32)], axis=1)
                near, _ = beam_search(points, graph, shard.start, asked, max(SEARCH_BEAM, 2 * neighbours))
                for query, vector, places in zip(some["id"], vectors.astype(np.float64), near):
                    places = places[places >= 0]
                    scores = np.einsum("ij,j->i", points[places, :-1].astype(np.float64), vector)
                    # Of equal vectors, one more than asked for: the query may be among them.
                    take = np.minimum(counts[places], neighbours + 1)
                    begin = np.repeat(ends[places] - counts[places], take)
                    begin += np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)
                    rows = pd.DataFrame({"vec_id": ids[begin], "score": np.repeat(scores, take)})
                    rows = rows[rows["vec_id"] != query].sort_values(["score", "vec_id"], ascending=[False, True])
                    found.append(rows.head(neighbours).assign(query_id=query))
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(found or [empty])[["query_id", "vec_id", "score"]]
    return search


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, neighbours: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the vectors with the largest
    inner products that the search finds, itself left out, ties to smaller ids.

    Both tables have integer ids and vectors. Null, zero and non-finite vectors
    take no part; vectors of different length are never compared. Equal vectors
    are one point of the graph, and all of them can be found."""
    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(usable(F.col("vector")))

    points = valid(embeddings)
    number = max(1, -(-points.count() // SHARD_ROWS))
    of_length = (F.size("vector") * F.lit(number)).cast("long")
    graphs = stored(
        points.withColumn("shard", of_length + F.pmod(F.xxhash64("id"), F.lit(number)))
        .groupBy("shard").applyInPandas(_build_shard, "shard long, start long, width long, points binary, "
                                        "graph binary, ids binary, counts binary"), "neighbour-graphs")
    asked = valid(queries)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    # Every block of queries meets every shard of its vectors' length.
    dealt = asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.explode(
        F.sequence(of_length, of_length + number - 1)).alias("shard"))
    copies = graphs.withColumn("block", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = dealt.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block")).applyInPandas(
        _search_shard(neighbours), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))
