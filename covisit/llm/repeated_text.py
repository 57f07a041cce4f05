"""Removing passages that also stand in an earlier document, byte by byte.

A string of ``length`` bytes counts as repeated if it also starts in a document
with a smaller id. Every such string holds an anchor: its piece with the least
hash. Strings that follow each other and have the same anchor form a run, and the
same run in two documents is found by one hash. Where runs have an anchor in
common but differ, their strings are sorted as suffixes, byte by byte, and equal
ones become neighbours. The strings of very frequent anchors are spread over all
tasks and sorted by Spark instead, so no task holds them in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.groups import whole_tiles
from covisit.llm.tables import read_table, release_shuffles, stored
from covisit.llm.text_arrays import MIX, mixed, text_bytes, text_chunks

ANCHOR = 26  # bytes of an anchor; strings are at least that long
# Anchors are told apart by 48 bits, which saves shuffled bytes; others with the same
# bits are compared with them in vain.
ANCHOR_BITS = np.uint64(0xFFFFFFFFFFFF0000)
# Places in a text have so many bits, with the length of a run; the text's mark is above.
PLACE_BITS = 44
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def hash_tables(data: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Polynomial hashes of all pieces of 1, 2, 4, ... bytes, up to ``longest``."""
    tables, size, power = {1: _VALUES[data]}, 1, np.array([MIX])
    while 2 * size <= min(longest, len(data)):
        half = tables[size]
        tables[2 * size] = half[:-size] * power + half[size:]
        size, power = 2 * size, power * power
    return tables


def piece_hashes(tables: dict[int, np.ndarray], size: int, places: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the pieces of ``size`` bytes at the given places, or at all."""
    count, at, total = len(tables[1]) - size + 1, 0, None
    for part in sorted(tables, reverse=True):
        while size - at >= part:
            more = tables[part][at:at + count] if places is None else tables[part][places + at]
            total = more.copy() if total is None else mixed(total) * MIX + more
            at += part
    return total


def find_runs(text: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Runs of strings of ``length`` bytes with one anchor: number of the text,
    places of the first and last string in it, hashes of anchor and run."""
    data, offsets = text_bytes(text)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return dict.fromkeys(("text", "first", "last", "anchor", "whole"), none)
    tables = hash_tables(data, ANCHOR)
    anchors = piece_hashes(tables, ANCHOR)
    low = np.uint64(32)
    least = (mixed(anchors) >> low << low) | np.arange(len(anchors), dtype=np.uint64)
    size, width = 1, length - ANCHOR + 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(text)), np.diff(offsets))
    inside = np.flatnonzero(owner[:len(place)] == owner[length - 1:])
    place, owner = place[inside], owner[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    first, last = inside[starts], inside[np.append(starts[1:], len(inside)) - 1] if len(starts) else none
    place, owner = place[starts], owner[starts]
    whole = mixed(mixed(piece_hashes(tables, length, first)) + piece_hashes(tables, length, last) * MIX
                  + ((place - first) * 4096 + last - first).astype(np.uint64))
    return {"text": owner, "first": first - offsets[owner], "last": last - offsets[owner],
            "anchor": (anchors[place] & ANCHOR_BITS).view(np.int64), "whole": whole.view(np.int64)}


def _text_marks(text: pa.Array) -> np.ndarray:
    """16 bits of each text's checksum, high up in a long: rows with the same id
    and different texts keep their runs apart."""
    data, offsets = text_bytes(text)
    return np.array([(crc32(data[a:b]) & 0xFFFF) << PLACE_BITS for a, b in zip(offsets[:-1], offsets[1:])], np.int64)


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes, and tell
    which equal the one before."""
    strings = np.lib.stride_tricks.sliding_window_view(data, length)[starts].view(f"S{length}")[:, 0]
    order = strings.argsort(kind="stable")
    strings = strings[order]
    equal = np.zeros(len(order), bool)
    equal[1:] = strings[1:] == strings[:-1]
    return order, equal


def _compare_runs(batches: Iterable[pa.RecordBatch], most_runs: int) -> Iterator[pa.RecordBatch]:
    """From runs sorted by anchor, hash and document: those that an earlier
    document has too (repeated), and those that differ from another run with the
    same anchor and must be compared closely (close, with the anchor). Others are left
    out. An anchor with more than ``most_runs`` to compare closely is given alone.

    Only the first document of the last run is kept from batch to batch."""
    held = np.zeros((4, 0), np.int64)  # first document's rows of the last run
    several = False  # whether its anchor has had another run
    given = 0  # runs of its anchor to compare closely

    def rows(doc: np.ndarray | None, repeated: np.ndarray | None, close: np.ndarray | None,
             anchor: np.ndarray | None) -> pa.RecordBatch:
        size = len(next(c for c in (doc, anchor) if c is not None))
        return pa.RecordBatch.from_arrays([pa.nulls(size, pa.int64()) if c is None else pa.array(c)
                                           for c in (doc, repeated, close, anchor)], ["doc", "repeated", "close", "anchor"])

    for batch in batches:
        if not len(batch):
            continue
        old = held.shape[1]
        anchor, whole, doc, run = np.concatenate(
            [held, [batch.column(c).to_numpy() for c in ("anchor", "whole", "doc", "run")]], axis=1)
        new_anchor, new = np.ones(len(doc), bool), np.ones(len(doc), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new[1:] = new_anchor[1:] | (whole[1:] != whole[:-1])
        earliest = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
        repeated = doc > earliest
        yield rows(doc[repeated], run[repeated], None, None)
        which = np.cumsum(new_anchor) - 1
        many = np.bincount(which, weights=new) > 1
        many[0] |= several and old > 0
        close = ~repeated & many[which]
        if several:  # those held were given out before
            close[:old] = False
        yield rows(doc[close], None, run[close], anchor[close])
        counts = np.bincount(which, weights=close)
        counts[0] += given
        frequent = anchor[new_anchor][counts > most_runs]
        yield rows(None, None, None, frequent)
        given = counts[-1]
        last = np.flatnonzero(new)[-1]
        kept = last + np.flatnonzero(~repeated[last:])
        # Rows of the last run are given out now if its anchor has several runs.
        held, several = np.stack([anchor, whole, doc, run])[:, kept], bool(many[-1])


def _sort_strings(length: int):
    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings of runs with a common anchor that an earlier document has."""
        for tiles, _ in whole_tiles(batches, 20_000):
            text = tiles.column("piece").combine_chunks()
            data, offsets = text_bytes(text)
            doc, first = tiles.column("doc").to_numpy(), tiles.column("first").to_numpy()
            count = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            # A string whose hash stands alone here has no equal; only others are sorted.
            values = piece_hashes(hash_tables(data, length), length)[offsets[row] + within]
            order = np.argsort(values)
            same = values[order[1:]] == values[order[:-1]]
            paired = np.zeros(len(row), bool)
            paired[order[1:][same]] = paired[order[:-1][same]] = True
            row, within = row[paired], within[paired]
            if not len(row):
                continue
            # Equal strings have the same anchor, so all groups are sorted together.
            ids, equal = suffix_order(data, offsets[row] + within, length)
            doc, first = doc[row][ids], first[row][ids] + within[ids]
            begins = np.flatnonzero(~equal)
            earliest = np.repeat(np.minimum.reduceat(doc, begins), np.diff(np.append(begins, len(doc))))
            mark = tiles.column("mark").to_numpy()[row][ids]
            found = doc > earliest
            yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array((mark + first)[found])], ["doc", "found"])
    return sort


def _later_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From strings of one length sorted by their bytes and document: those that an
    earlier document has. Only the last string is kept from batch to batch."""
    last, earliest = None, 0
    for batch in batches:
        if not len(batch):
            continue
        data = text_bytes(batch.column("piece"))[0].reshape(len(batch), -1)
        doc, place = batch.column("doc").to_numpy(), batch.column("place").to_numpy()
        new = np.ones(len(doc), bool)
        new[1:] = (data[1:] != data[:-1]).any(axis=1)
        new[0] = last is None or (data[0] != last).any()
        first = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
        if not new[0]:
            first[:np.argmax(new) if new.any() else len(new)] = earliest
        last, earliest = data[-1].copy(), first[-1]
        found = doc > first
        yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(place[found])], ["doc", "found"])


def remove_repeated_text(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         length: int = 50, keep_text: bool = True, most_runs: int = 20_000) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) per document.

    Each byte goes that lies in a string of ``length`` bytes which also starts in
    a document with a smaller id, judged on the input. n_spans counts the runs of
    bytes removed; kept holds the rest as bytes, unless ``keep_text`` is off.
    Null texts are empty. Ids are integers; a text with a null id is kept whole
    and removes nothing, and so do rows with equal ids from each other. A task holds
    about ``most_runs`` runs in memory; this changes the work, never the result."""
    source = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    known = source.where("doc IS NOT NULL AND text IS NOT NULL")

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            found = find_runs(chunk.column("text"), length)
            marks, owner = _text_marks(chunk.column("text")), found["text"]
            doc, first = chunk.column("doc").to_numpy(), found["first"]
            yield pa.RecordBatch.from_pydict({"anchor": found["anchor"], "whole": found["whole"], "doc": doc[owner],
                                              "run": marks[owner] + first * most_strings + found["last"] - first})

    def pieces(batches: Iterable[pa.RecordBatch], spread: bool = False) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            text = chunk.column("text")
            marks = _text_marks(text)
            data, offsets = text_bytes(text)
            owner, run, mine = _found(chunk.column("runs"), marks)
            anchor = chunk.column("anchors").flatten().to_numpy()[mine]
            here = np.isin(anchor, frequent.value) == spread
            owner, anchor = owner[here], anchor[here]
            first, more = np.divmod(run[here], most_strings)
            if spread:
                count = more + 1
                owner = np.repeat(owner, count)
                first = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(owner))
                for some in range(0, len(owner), 50_000):
                    whose, place = owner[some:some + 50_000], first[some:some + 50_000]
                    strings = data[(offsets[whose] + place)[:, None] + np.arange(length)]
                    yield pa.RecordBatch.from_pydict({
                        "piece": pa.array(list(map(bytes, strings)), pa.binary()),
                        "doc": chunk.column("doc").to_numpy()[whose], "place": marks[whose] + place})
                continue
            starts, stops = offsets[owner] + first, offsets[owner] + first + more + length
            raw = data.tobytes()
            yield pa.RecordBatch.from_pydict({
                "group": anchor, "doc": chunk.column("doc").to_numpy()[owner], "mark": marks[owner],
                "first": first, "piece": pa.array([raw[a:b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary())})

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            text = chunk.column("text")
            marks = _text_marks(text)
            data, offsets = text_bytes(text)
            edges = np.zeros(len(data) + 1, np.int64)
            owner, run, _ = _found(chunk.column("repeated"), marks)
            first, more = np.divmod(run, most_strings)
            np.add.at(edges, offsets[owner] + first, 1)
            np.add.at(edges, offsets[owner] + first + more + length, -1)
            owner, place, _ = _found(chunk.column("strings"), marks)
            strings = offsets[owner] + place
            np.add.at(edges, strings, 1)
            np.add.at(edges, strings + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            rows = []
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                out = gone[start:stop]
                kept = data[start:stop][~out].tobytes()
                spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
                rows.append((stop - start, int(out.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows))[:5 if keep_text else 4]
            yield pa.RecordBatch.from_arrays([chunk.column("doc"), *map(pa.array, columns)], names[:len(columns) + 1])

    most_strings = length - ANCHOR + 1  # of one run
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    compared = (known.mapInArrow(runs, "anchor long, whole long, doc long, run long").repartition("anchor")
                .sortWithinPartitions("anchor", "whole", "doc", "run")
                .mapInArrow(lambda batches: _compare_runs(batches, most_runs),
                            "doc long, repeated long, close long, anchor long"))
    close = F.when(F.col("anchor").isNotNull(), F.struct(F.col("close").alias("run"), "anchor"))
    compared = stored(compared.groupBy(F.col("doc").alias("of")).agg(
        F.collect_list("repeated").alias("repeated"), F.collect_list(close).alias("close")), "runs")
    release_shuffles(source.sparkSession)
    frequent = sorted({run["anchor"] for row in compared.where("of IS NULL").collect() for run in row["close"]})
    frequent = source.sparkSession.sparkContext.broadcast(np.array(frequent, np.int64))
    close = compared.where("of IS NOT NULL AND size(close) > 0").select(
        "of", F.col("close.run").alias("runs"), F.col("close.anchor").alias("anchors"))
    close = known.join(close, F.col("doc") == F.col("of")).drop("of")
    strings = (close.mapInArrow(pieces, "group long, doc long, mark long, first long, piece binary")
               .withColumns({"lo": F.lit(0), "hi": F.lit(0)})
               .repartition("group").sortWithinPartitions("group")
               .mapInArrow(_sort_strings(length), "doc long, found long"))
    if len(frequent.value):
        strings = strings.unionByName(
            close.mapInArrow(lambda batches: pieces(batches, True), "piece binary, doc long, place long")
            .repartition("piece").sortWithinPartitions("piece", "doc").mapInArrow(_later_strings, "doc long, found long"))
    strings = stored(strings.groupBy(F.col("doc").alias("in")).agg(F.collect_list("found").alias("strings")), "strings")
    release_shuffles(source.sparkSession)
    marked = (source.join(compared.drop("close"), F.col("doc") == F.col("of"), "left").join(strings, F.col("doc") == F.col("in"), "left")
              .select("doc", "text", "repeated", "strings"))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    return marked.mapInArrow(remove, schema)


def _found(lists: pa.Array, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers found for the texts of a batch: the text's row, the number without
    its mark, and which of all listed numbers these are. Others belong to different
    texts with the same id."""
    rows = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    mine = values >> PLACE_BITS << PLACE_BITS == marks[rows]
    return rows[mine], values[mine] & ((1 << PLACE_BITS) - 1), mine


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """What remains of each document without the strings of 50 bytes that an
    earlier document has."""
    return remove_repeated_text(read_table(spark, data_dir, "documents"), keep_text=False).withColumnRenamed("id", "doc_id")
