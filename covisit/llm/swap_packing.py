"""Packing documents into as few training sequences as possible.

Only documents longer than a sequence are cut. All shorter pieces are dealt into
groups of bounded size; a group is packed best fit, long pieces first, and then
improved by a local search: the emptiest sequence moves pieces into others, or
exchanges one or two of its pieces for a smaller load, so that the sum of squared
fills grows, until it is empty and falls away.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.spaced_parts import PARTS_CHUNK, ByteTokenizer
from covisit.llm.tables import read_table, stored
from covisit.llm.text_arrays import text_chunks
from covisit.llm.tokens import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2
# Pieces that one task packs together. A group wastes less than a sequence or so.
GROUP_PIECES = 50_000
# Effort of the local search: the small pieces of a bin that are tried in pairs, and
# the bins that give pieces away in a round.
PAIRED_PIECES, GIVERS = 12, 64


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, longest first, goes where the least room
    that suffices is left."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = length, len(bins)
            bins.append([])
        bins[at].append(piece)
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


class Exchange:
    """Bins that take part in exchanges. For each size, ``most`` has the room of the
    roomiest bin that can give it back: nothing (size 0), one piece, or two."""

    def __init__(self, bins: list[list[int]], sizes: np.ndarray, length: int):
        self.sizes, self.length = sizes.tolist(), length
        self.bins: dict[int, list[int]] = {}
        self.room: dict[int, int] = {}
        self.holders: dict[tuple[int, int], set[int]] = defaultdict(set)
        self.most = np.full((2, length + 1), -1)
        self.used = 0
        for pieces in bins:
            self.put(self.new_number(), pieces)

    def new_number(self) -> int:
        self.used += 1
        return self.used - 1

    def _gives(self, number: int) -> set[tuple[int, int]]:
        """(0, size) for nothing or one piece, (1, size) for two. Of bins with many
        pieces, only pairs of the smallest count."""
        pieces = sorted(self.sizes[p] for p in self.bins[number])
        return {(0, 0), *((0, size) for size in pieces),
                *((1, a + b) for a, b in combinations(pieces[:PAIRED_PIECES], 2))}

    def put(self, number: int, pieces: list[int]) -> None:
        room = self.length - sum(self.sizes[p] for p in pieces)
        self.bins[number], self.room[number] = pieces, room
        for gift in self._gives(number):
            self.holders[gift].add(number)
            self.most[gift] = max(self.most[gift], room)

    def take(self, number: int) -> list[int]:
        for gift in self._gives(number):
            self.holders[gift].remove(number)
            if self.most[gift] == self.room[number]:
                self.most[gift] = max((self.room[n] for n in self.holders[gift]), default=-1)
        del self.room[number]
        return self.bins.pop(number)

    def _pair(self, pieces: list[int], size: int) -> tuple[int, ...]:
        return next(pair for pair in combinations(sorted(pieces, key=self.sizes.__getitem__), 2)
                    if sum(self.sizes[p] for p in pair) == size)

    def step(self, giver: list[int]) -> bool:
        """Move the largest load that fits from ``giver`` to another bin: one piece for
        nothing or a smaller one, else one for two, else two for one. One piece may go
        for two of the same size together, as these fit more easily. False if there is
        no such exchange."""
        single = {self.sizes[p]: (p,) for p in giver}
        double = {self.sizes[p] + self.sizes[q]: (p, q)
                  for p, q in combinations(sorted(giver, key=self.sizes.__getitem__)[:PAIRED_PIECES], 2)}
        # Two pieces for one come last, as large pieces are hard to place.
        for offers, kind, least in ((single, 0, 1), (single, 1, 0), (double, 0, 1)):
            given = np.array(list(offers), np.int64)
            gain = given[:, None] - np.arange(self.length + 1)
            gain[gain > self.most[kind]] = -1
            if len(given) and gain.max() >= least:
                break
        else:
            return False
        row, size = divmod(int(gain.argmax()), self.length + 1)
        moved = offers[int(given[row])]
        room = self.most[kind, size]
        number = min(n for n in self.holders[kind, size] if self.room[n] == room)
        pieces = self.take(number)
        if kind:
            returned = self._pair(pieces, size)
        else:
            returned = tuple(p for p in pieces if self.sizes[p] == size)[:1]
        self.put(number, [p for p in pieces if p not in returned] + list(moved))
        giver[:] = [p for p in giver if p not in moved] + list(returned)
        return True


def packed_bins(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Bins of piece numbers, none above ``length``.

    In a round, the emptiest bins (``GIVERS``, or a third if there are few) give what
    they can to the others, one after the other, and what they keep is packed anew.
    Rounds end when no fewer bins can hold the pieces or a round saves none."""
    bins = best_fit(sizes, length)
    least = -(-int(sizes.sum()) // length)
    exchange = Exchange(bins, sizes, length)
    while len(exchange.bins) > least:
        rest: list[int] = []
        givers = min(GIVERS, 1 + len(exchange.bins) // 3)
        for _ in range(givers):
            giver = exchange.take(max(exchange.room, key=lambda n: (exchange.room[n], -n)))
            while giver and exchange.step(giver):
                pass
            rest += giver
        again = best_fit(sizes[rest], length)
        for pieces in again:
            exchange.put(exchange.new_number(), [rest[p] for p in pieces])
        if len(again) >= givers:
            break
    return list(exchange.bins.values())


def pack_whole_documents(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                         length: int = SEQUENCE_LENGTH, end_id: int = END_ID, group_pieces: int = GROUP_PIECES,
                         keep_ids: bool = True) -> DataFrame:
    """Pieces of all documents, placed in few sequences of at most ``length`` tokens.

    A document is one piece unless it has more tokens than a sequence; then all
    its pieces but the first are full sequences. A row has doc_id, piece (from 0),
    start (ids of its document before it), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), token_ids unless ``keep_ids`` is off,
    sequence_id and offset within the sequence. Every document ends with the end
    id; a null or empty text has it alone. Rows with equal or null ids are packed
    one by one. Other columns are not read."""
    id_type = documents.select(id_col).dtypes[0][1]
    columns = [f"doc_id {id_type}", "piece int", "start long", "length long", "ids_crc32 long",
               *["token_ids array<int>"] * keep_ids, "sequence_id long"]
    names = [column.split()[0] for column in columns]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = ByteTokenizer(tokenizer), TaskContext.get().partitionId() << 36
        for chunk in text_chunks(batches, text_col, PARTS_CHUNK):
            ids, offsets = encoder.text_ids(chunk.column(text_col))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            pieces = -(-sizes // length)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # The first piece holds what is left over after the full ones.
            stop = sizes[owner] - (pieces[owner] - 1 - piece) * length
            start = np.where(piece == 0, 0, stop - length)
            at = offsets[owner] + start
            slices = [ids[a:b] for a, b in zip(at.tolist(), (at + stop - start).tolist())]
            arrays = [chunk.column(id_col).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start),
                      pa.array(stop - start), pa.array([zlib.crc32(part) for part in slices], pa.int64())]
            if keep_ids:
                ends = np.append(0, np.cumsum(stop - start)).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(ends, ids.astype(np.int32)))
            arrays.append(pa.array(np.arange(next_id, next_id + len(owner))))
            next_id += len(owner)
            yield pa.RecordBatch.from_arrays(arrays, names)

    def fill(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        # The result doesn't depend on the order in which rows arrive.
        pieces = pieces.sort_values("sequence_id", ignore_index=True)
        sizes = pieces["length"].to_numpy()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for number, together in enumerate(packed_bins(sizes, length)):
            sequence[together] = (1 << 62) + (int(key[0]) << 36) + number
            offset[together] = np.cumsum(sizes[together]) - sizes[together]
        return pieces.assign(sequence_id=sequence, offset=offset)

    wanted = documents.select(F.col(id_col), F.col(text_col))
    pieces = stored(wanted.mapInArrow(cut, ", ".join(columns)), "document-pieces")
    short = pieces.where(F.col("length") < length)
    groups = max(1, -(-short.count() // group_pieces))
    packed = short.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).applyInPandas(
        fill, ", ".join([*columns, "offset long"]))
    full = pieces.where(F.col("length") == length).withColumn("offset", F.lit(0).cast("long"))
    return full.unionByName(packed)


def tightly_packed_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into few sequences of at most 1024 tokens, cut only
    where one is longer: which piece lies where, with a checksum of its ids."""
    documents = read_table(spark, data_dir, "documents")
    return pack_whole_documents(documents, tokenizer_path(BYTE_TOKENIZER), keep_ids=False)
