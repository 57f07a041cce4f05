"""Groups of rows that are compared with each other, and groups of linked rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.tables import stored

# Most rows of one part of a group; a task compares two parts at a time.
PART_ROWS = 2000

# Bits of one row that Spark's bitmap functions return, and the most bits of a table.
BITMAP_BITS, MOST_BITS = 1 << 15, 1 << 30


def may_contain(keys: DataFrame, key: str, value: str) -> Column:
    """Whether the column ``value`` may be among the long numbers in ``keys``: true for
    all that are and for about one in 16 of the others.

    A join with few keys then shuffles few rows of a wide table. The keys are told to
    all tasks as one bit each, in a table of up to 4 bytes a key."""
    bits = min(MOST_BITS, max(BITMAP_BITS, 1 << (16 * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    table = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in rows:
        table[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table.reshape(-1))

    @F.pandas_udf("boolean")
    def taken(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return taken(F.pmod(F.xxhash64(value), F.lit(bits)))


def in_tiles(rows: DataFrame, keys: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Bring the rows of each group together, so that any two meet in some task.

    ``rows`` has the columns group and id; ``keys`` the groups again, without
    the wide columns. A group of up to ``part_rows`` rows is one tile. A larger
    one is split into parts by id, and each pair of parts is a tile: columns lo
    and hi name the tile, part the part that the row is in. Partitions are sorted
    by tile."""
    large = stored(keys.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > part_rows)
                   .select(F.col("group").alias("large"), F.ceil(F.col("n") / part_rows).cast("int").alias("parts")),
                   "large-groups")
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.lit(0))
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return (rows.join(large, F.col("group") == F.col("large"), "left").withColumn("part", part)
            .withColumn("other", F.explode(others))
            .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
            .drop("large", "parts", "other")
            .repartition("group", "lo", "hi").sortWithinPartitions("group", "lo", "hi", "part", "id"))


def whole_tiles(batches: Iterable[pa.RecordBatch], rows: int = 4000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of whole tiles from a sorted partition, with the n + 1 places where
    tiles begin; each run has about ``rows`` rows or is one tile."""
    waiting: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        names = [table.column(c).to_numpy() for c in ("group", "lo", "hi")]
        new = np.zeros(len(table), bool)
        for values in names:
            new[1:] |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(new), [len(table)]])
        if not last:  # the last tile may go on in the next batch
            starts = starts[:-1]
        return table.slice(0, starts[-1]), starts, table.slice(starts[-1])

    for batch in batches:
        for at in range(0, len(batch), rows):
            waiting.append(batch.slice(at, rows))
            if sum(map(len, waiting)) >= rows:
                whole, starts, rest = cut(pa.Table.from_batches(waiting), False)
                if len(whole):
                    yield whole, starts
                    waiting = rest.to_batches()
    if sum(map(len, waiting)):
        whole, starts, _ = cut(pa.Table.from_batches(waiting), True)
        yield whole, starts


def local_stars(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: the first row that each row reaches."""
    first = np.full(len(linked), -1)
    for seed in range(len(linked)):
        if first[seed] < 0:
            first[seed], front = seed, np.array([seed])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (first < 0))
                first[front] = seed
    return first


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): component is the
    smallest id that it reaches.

    Stars are contracted in turns: each id's neighbours are linked to the least
    of them, first the larger ones, then the smaller. The number of turns grows
    with the logarithm of the longest chain. Links to a very frequent id are
    summed by partial aggregates and joined with runtime skew splitting."""
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).select("of", F.least("of", "m").alias("m"))
        larger = (both.join(least, F.col("a") == F.col("of")).where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())
        larger = stored(larger, "links")
        least = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        joined = larger.join(least, F.col("a") == F.col("of"))
        stars = stored(joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                       F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s"))
                       .select("s.*").where("a != b").distinct(), "links")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
