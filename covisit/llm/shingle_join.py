"""Joining documents whose sets of word shingles are similar, without loss.

Two sets with a Jaccard similarity above the threshold differ in a bounded
number of shingles. Each set is cut by hash into one segment more than that, so
similar sets agree on a whole segment; documents that share a segment form
candidate groups. Within a group, similar sets are found by T-occurrence search:
inverted lists are merged for the short ones and probed for the long ones
(DivideSkip), and documents that reach the needed overlap are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.groups import PART_ROWS, connected_components, in_tiles, may_contain, whole_tiles
from covisit.llm.tables import read_table, release_shuffles, stored
from covisit.llm.text_arrays import MIX, mixed, shingle_sets, text_chunks

# Weight of probing against merging when long lists are set apart.
PROBE_WEIGHT = 0.01
# Shingles in this many of so many sampled documents are frequent; at most so
# many of them are told to all tasks.
OFTEN, SAMPLE_DOCUMENTS, MOST_FREQUENT = 4, 10_000, 500_000


def signatures(values: np.ndarray, offsets: np.ndarray, percent: int,
               frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two different sets at ``percent`` similarity or more
    share one, and for each the number of its set.

    Sets fall into bands of size such that similar ones are in the same band or
    the next. For each pair of bands that a set belongs to, its shingles without
    the ``frequent`` ones (sorted) are cut into more segments than similar sets
    can differ in. The key of a segment stands for all shingles in it. Segments
    with a single one have none, unless the others are so few that similar sets
    might share none of them. A set that has too few even so adds its first
    shingles in hash order, of which similar sets share one. So frequent shingles
    change the work, never the result."""
    sizes = np.diff(offsets)
    ratio = 100 / percent * 1.0001
    band = np.floor(np.log(np.maximum(sizes, 1)) / math.log(ratio)).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rare = np.ones(len(values), bool)
    if frequent is not None and len(frequent):
        rare = frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] != values
    keys, owners = [], []
    for lower in (band, band - 1):
        largest = ratio ** (lower + 1.0)
        differ = np.floor((100 - percent) / (100 + percent) * largest * (1 + ratio) + 1e-6).astype(np.int64)
        parts = differ + 2 + differ // 12
        active = (sizes > 0) & (differ > 0) & (lower >= 0)
        use = rare & active[owner]
        flat, whose = values[use], owner[use]
        segment = ((flat >> np.uint64(32)) * parts[whose].astype(np.uint64)) >> np.uint64(32)
        new = np.ones(len(flat), bool)
        new[1:] = (segment[1:] != segment[:-1]) | (whose[1:] != whose[:-1])
        starts = np.flatnonzero(new)
        count = np.diff(np.append(starts, len(flat)))
        several = np.bincount(whose[starts[count > 1]], minlength=len(sizes))
        filled = (count > 1) | (several <= differ)[whose[starts]]
        if len(starts):
            sums = np.add.reduceat(mixed(flat), starts)[filled]
            starts = starts[filled]
            tag = (segment[starts] << np.uint64(16)) + lower[whose[starts]].astype(np.uint64)
            keys.append(mixed(sums + tag * MIX))
            owners.append(whose[starts])
        without = parts - np.bincount(whose[starts], minlength=len(sizes))
        for row in np.flatnonzero(active & (without >= parts - differ)):
            first = values[offsets[row]:offsets[row + 1]][:differ[row] + 1]
            keys.append(mixed(first + lower[row:row + 1].astype(np.uint64) * MIX + MIX))
            owners.append(np.full(len(first), row))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _set_numbers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set of shingles; equal sets have the same."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values + MIX), dtype=np.uint64)])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its group, where links at ``percent``
    similarity or more make the groups. Links within a group that is already
    known to be connected are not looked for."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order])
    _, token = np.unique(flat, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    lists = owner[np.argsort(token, kind="stable")]  # inverted lists, each in order of size
    ends = np.concatenate([[0], np.cumsum(np.bincount(token))])
    at = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(sets))
    for x in range(len(sets)):
        largest = np.searchsorted(sizes, sizes[x] * 100 // percent, side="right")
        if np.all(group[x + 1:largest] == group[x]):
            continue
        mine = token[at[x]:at[x + 1]]
        lengths = ends[mine + 1] - ends[mine]
        mine = mine[np.argsort(lengths, kind="stable")]
        needed = -(-2 * percent * int(sizes[x]) // (100 + percent))  # overlap with an equally large set
        long = min(needed - 1, int(needed / (PROBE_WEIGHT * math.log2(lengths.max() + 1) + 1)))
        short = mine[:len(mine) - long]
        merged = np.concatenate([lists[ends[t]:ends[t + 1]] for t in short])
        counts = np.bincount(merged[(merged > x) & (merged < largest)], minlength=len(sets))
        found = np.flatnonzero((counts >= needed - long) & (group != group[x]))
        if not len(found):
            continue
        overlap = counts[found]
        for t in mine[len(mine) - long:]:
            members = lists[ends[t]:ends[t + 1]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            overlap = overlap + (members[place] == found)
        linked = found[100 * overlap >= percent * (sizes[x] + sizes[found] - overlap)]
        group[np.isin(group, group[linked])] = group[x]
    first = np.empty(len(sets), np.int64)
    first[order] = order[group]
    return first


def _link_similar(percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, starts in whole_tiles(batches, 500):
            ids = tiles.column("id").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in tiles.column("shingles").to_pylist()]
            for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist()):
                first = ids[start:stop][similar_sets(sets[start:stop], percent)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[start:stop]), pa.array(first)], ["a", "b"])
    return link


def _by_size(standing: DataFrame, percent: int) -> DataFrame:
    """(standing, standing mark, node, group): candidate groups, the large ones divided by size.

    Similar sets are in the same band of sizes or the next, so a set of a large
    group is compared in its own band and in the one below."""
    large = stored(standing.groupBy(F.col("component").alias("large")).agg(F.count("*").alias("rows"))
                   .where(F.col("rows") > PART_ROWS).select("large"), "large-candidates")
    band = F.floor(F.log("n") / math.log(100 / percent * 1.0001))
    return (standing.join(large, F.col("component") == F.col("large"), "left")
            .withColumn("band", F.explode(F.when(F.col("large").isNull(), F.array(F.lit(0).cast("long")))
                                          .otherwise(F.array(band, band - 1))))
            .select("standing", "standing mark", "node", F.xxhash64("component", "band").alias("group")))


def _first_of_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, node) sorted by key: each node with the first of its key."""
    last_key, last_first = None, None
    for batch in batches:
        if not len(batch):
            continue
        keys, nodes = batch.column("key").to_numpy(), batch.column("node").to_numpy()
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = nodes[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))].copy()
        if keys[0] == last_key:
            same = len(keys) if new.sum() == 1 else np.flatnonzero(new)[1]
            first[:same] = last_first
        last_key, last_first = keys[-1], first[-1]
        links = np.unique(np.stack([nodes, first])[:, nodes != first], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def group_similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per document: the size of its set of
    shingles and the smallest id that links reach.

    Words are what lies between ASCII white space, in small ASCII letters. Two
    documents link when 100 * |A and B| >= percent * |A or B|. Fewer words than a
    shingle has are one shingle; a document without words links with nothing.
    Shingles are compared by 64-bit hashes. Equal sets are compared once. Rows
    with equal ids are one document if their texts are equal too."""
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                              F.xxhash64(text_col).alias("mark"))  # tells texts with equal ids apart
    id_type, spark = source.dtypes[0][1], documents.sparkSession

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            values, offsets = shingle_sets(chunk.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("id"), chunk.column("mark"), pa.array(np.diff(offsets)),
                 pa.array(_set_numbers(values, offsets))], ["id", "mark", "n_shingles", "node"])

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a task give their keys once
        for chunk in text_chunks(batches, "text"):
            values, offsets = shingle_sets(chunk.column("text"), shingle_words)
            nodes = _set_numbers(values, offsets)
            fresh = np.array([not (n in seen or seen.add(n)) for n in nodes.tolist()], bool)
            keys, owners = signatures(values, offsets, percent, frequent.value)
            keep = fresh[owners]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[keep].view(np.int64)), pa.array(nodes[owners[keep]])], ["key", "node"])

    def single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            values, _ = shingle_sets(chunk.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["shingle"])

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()  # rows equal in id and text give their set once
        for chunk in text_chunks(batches, "text"):
            pairs = zip(chunk.column("group").to_pylist(), chunk.column("node").to_pylist())
            chunk = chunk.filter(pa.array([p not in seen and not seen.add(p) for p in pairs], pa.bool_()))
            values, offsets = shingle_sets(chunk.column("text"), shingle_words)
            shingles = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("group"), chunk.column("node"), pa.array(shingles, pa.binary())],
                ["group", "id", "shingles"])

    # Shingles of passages that very many documents share, from a sample. They
    # would only bring unrelated documents together as candidates.
    share = SAMPLE_DOCUMENTS / max(1, source.count())
    sample = source.where(F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53) < share)
    often = (sample.mapInArrow(single, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
             .where(F.col("n") >= OFTEN).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle"))
    frequent = spark.sparkContext.broadcast(np.sort(often.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)))

    read_docs = stored(source.mapInArrow(read, f"id {id_type}, mark long, n_shingles long, node long"), "shingle-sets")
    # Keys take more room than the texts, so they are shuffled but not stored.
    shared = (source.mapInArrow(keyed, "key long, node long").repartition("key")
              .sortWithinPartitions("key", "node").mapInArrow(_first_of_key, "a long, b long"))
    candidates = stored(connected_components(shared).withColumnRenamed("id", "candidate"), "shingle-candidates")
    release_shuffles(spark)
    # One document stands for all with the same set.
    standing = stored(read_docs.join(candidates, F.col("node") == F.col("candidate"))
                      .groupBy("node", "component")
                      .agg(F.min("mark").alias("standing mark"), F.min_by("id", "mark").alias("standing"),
                           F.first("n_shingles").alias("n")),
                      "shingle-candidates")
    wanted = may_contain(standing, "standing mark", "mark")
    standing = _by_size(standing, percent)
    wide = (source.where(wanted).join(standing, (F.col("mark") == F.col("standing mark")) & F.col("id").eqNullSafe(F.col("standing")))
            .select("group", "node", "text")
            .mapInArrow(sets, "group long, id long, shingles binary"))
    links = in_tiles(wide, standing.select("group", F.col("node").alias("id"))).mapInArrow(
        _link_similar(percent), "a long, b long")
    # The links are stored first, so the texts are joined and compared once.
    linked = connected_components(links).withColumnRenamed("id", "linked")
    placed = read_docs.select("id", "n_shingles", "node").join(linked, F.col("node") == F.col("linked"), "left")
    placed = stored(placed.select("id", "n_shingles", F.coalesce("component", "node").alias("set")), "shingle-groups")
    smallest = placed.where("n_shingles > 0").groupBy(F.col("set").alias("of")).agg(F.min("id").alias("least"))
    return (placed.join(smallest, (F.col("set") == F.col("of")) & (F.col("n_shingles") > 0), "left")
            .select("id", "n_shingles", F.coalesce("least", "id").alias("component_id")))


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by 85% or more."""
    return group_similar_documents(read_table(spark, data_dir, "documents"), shingle_words=4,
                                   percent=85).withColumnRenamed("id", "doc_id")
