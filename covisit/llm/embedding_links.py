"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors of length 1 are projected on random directions and cut into steps; close
vectors fall into the same steps in at least one of several tables. Vectors that
share a bucket are compared exactly. Their links give the components, and all
vectors of a component are then compared for the number of links of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.groups import connected_components, in_tiles, local_stars, whole_tiles
from covisit.llm.tables import read_table, stored

STEP = 2.0  # width of the steps along a direction


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite part, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def same_step(distance: float) -> float:
    """Chance that two points at this distance share a step of a random direction."""
    r = STEP / distance
    below = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * below - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Directions in a table and number of tables. A table has enough directions
    that a vector meets about one unrelated vector in it; there are enough tables
    that two vectors at the threshold meet in one with probability ``recall``."""
    unrelated, near = same_step(1.3), same_step(math.sqrt(2 - 2 * cosine))
    directions = max(4, math.ceil(math.log(max(rows, 2)) / -math.log(unrelated)))
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - near ** directions))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def bucket_links(vectors: DataFrame, cosine: float, recall: float, seed: int) -> DataFrame:
    """Links (a, b) that join all vectors found to be near, few for each vector."""
    directions, tables = table_sizes(vectors.count(), cosine, recall)

    def hashed(batches: Iterable[pa.RecordBatch], with_vector: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                unit = _matrix(part.column("vector"))
                random = np.random.default_rng([seed, unit.shape[1]])
                lines = random.standard_normal((unit.shape[1], tables * directions))
                steps = np.floor((unit @ lines + random.uniform(0, STEP, tables * directions)) / STEP)
                mix = random.integers(1, 1 << 62, tables * directions, dtype=np.int64) | 1
                keys = (steps.astype(np.int64) * mix).reshape(len(part), tables, directions).sum(axis=2)
                keys = keys * tables + np.arange(tables)
                rows = pa.array(np.repeat(np.arange(len(part)), tables))
                columns = {"group": pa.array(keys.ravel()), "id": part.column("id").take(rows)}
                if with_vector:
                    columns["vector"] = part.column("vector").take(rows)
                yield pa.RecordBatch.from_pydict(columns)

    # Vectors of different length are never compared: the group has the length.
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, starts in whole_tiles(batches):
            ids, found = tiles.column("id").to_numpy(), []
            if np.all(np.diff(starts) < 2):
                continue
            unit, sizes = _matrix(tiles.column("vector")), np.diff(starts)
            tile_of = np.repeat(np.arange(len(sizes)), sizes)
            small = sizes[tile_of] <= 16
            for gap in range(1, 16):
                left = np.flatnonzero((tile_of[:-gap] == tile_of[gap:]) & small[:-gap])
                if not len(left):
                    break
                near = left[np.einsum("ij,ij->i", unit[left], unit[left + gap]) >= cosine]
                found.append((ids[near], ids[near + gap]))
            for tile in np.flatnonzero(sizes > 16):
                rows = slice(starts[tile], starts[tile + 1])
                first = local_stars(unit[rows] @ unit[rows].T >= cosine)
                found.append((ids[rows], ids[rows][first]))
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    wide = vectors.mapInArrow(lambda batches: hashed(batches, True), "group long, id long, vector array<float>")
    keys = vectors.mapInArrow(lambda batches: hashed(batches, False), "group long, id long")
    return in_tiles(wide, keys).mapInArrow(link, "a long, b long")


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(id, n) for rows (group, id, copies, vector): how many other rows of the
    group are near, each counted as often as it has copies."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, starts in whole_tiles(batches):
            ids, copies, part = (tiles.column(c).to_numpy() for c in ("id", "copies", "part"))
            lo, hi = tiles.column("lo").to_numpy(), tiles.column("hi").to_numpy()
            unit, found = _matrix(tiles.column("vector")), np.zeros(len(ids), np.int64)
            for start, stop in zip(starts[:-1], starts[1:]):
                rows = slice(start, stop)
                near = unit[rows] @ unit[rows].T >= cosine
                np.fill_diagonal(near, False)
                if lo[start] != hi[start]:  # pairs within a part are counted elsewhere
                    near &= part[rows][:, None] != part[rows]
                found[rows] = near @ copies[rows]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["id", "n"])

    tiles = in_tiles(members, members.select("group", "id"))
    return tiles.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def link_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.95, recall: float = 0.95, seed: int = 0) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Two vectors are linked if their cosine is at least ``cosine``. n_links counts
    the other vectors linked directly, component_id is the smallest id that links
    reach, kept marks it. Null, zero and non-finite vectors, and vectors of other
    lengths, link with nothing. Ids are integers; of rows with equal ids each
    counts. Equal vectors are compared once, however many there are."""
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    valid = rows.where(usable(F.col("vector")))
    distinct = stored(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    lengths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    parts = [bucket_links(distinct.where(F.size("vector") == n), cosine, recall, seed) for n in lengths]
    links = parts[0] if parts else rows.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    for part in parts[1:]:
        links = links.unionByName(part)
    components = stored(connected_components(links).withColumnRenamed("id", "of"), "vector-components")
    members = (distinct.join(components, F.col("id") == F.col("of"))
               .select(F.col("component").alias("group"), "id", "copies", "vector"))
    counts = count_links(members, cosine)
    per_vector = (distinct.join(components, F.col("id") == F.col("of"), "left")
                  .join(counts.withColumnRenamed("id", "counted"), F.col("id") == F.col("counted"), "left")
                  .select(F.col("vector").alias("same"), F.coalesce("component", "id").alias("component_id"),
                          (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(per_vector, F.col("vector") == F.col("same"), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark, data_dir: str) -> DataFrame:
    """For every embedding: links at a cosine of 0.95 or more, and its group."""
    return link_embeddings(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
