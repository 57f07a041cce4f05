"""Packing tokenized documents into training sequences of fixed length.

Bounded-space online packing: a task reads its documents in order and keeps a
fixed number of open sequences. A document's full-length parts are sequences of
their own; the rest goes into the open sequence that it fills best. When it fits
into none, the fullest one is closed and a new one opened. What is still open at
the end of the tasks is packed once more, by groups of tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.tables import in_small_batches, read_table, stored
from covisit.llm.text_arrays import text_chunks
from covisit.llm.tokens import tokenizer_path, word_tokenizer

SEQUENCE_LENGTH = 2048
END_ID = 1
OPEN_SEQUENCES = 256
# Tasks whose open sequences are packed together at the end.
TASKS_PER_MERGE = 16


class OpenSequences:
    """At most ``limit`` sequences that still have room (None: any number)."""

    def __init__(self, length: int, limit: int | None, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.room: list[tuple[int, int]] = []  # (free tokens, sequence id), sorted
        self.pieces: dict[int, list[tuple]] = {}

    def new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, piece: tuple, size: int) -> Iterator[tuple]:
        """Put a piece into the sequence with the least room that suffices.
        Yields the pieces, with sequence id and offset, of sequences closed by
        this: one that is full, or the fullest if a new one had to be opened."""
        at = bisect_left(self.room, (size, -1))
        if at < len(self.room):
            free, sequence = self.room.pop(at)
        else:
            if len(self.room) == self.limit:
                yield from self.pieces.pop(self.room.pop(0)[1])
            free, sequence = self.length, self.new_id()
            self.pieces[sequence] = []
        self.pieces[sequence].append((*piece, sequence, self.length - free))
        if free > size:
            insort(self.room, (free - size, sequence))
        else:
            yield from self.pieces.pop(sequence)

    def rest(self) -> Iterator[tuple]:
        for pieces in self.pieces.values():
            yield from pieces


def _columns(id_type: str, keep_ids: bool) -> list[str]:
    return [f"doc_id {id_type}", "start long", "length long", "ids_crc32 long", "doc_tokens long",
            *["token_ids array<int>"] * keep_ids, "sequence_id long", "offset long"]


def pack_documents(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_LENGTH, end_id: int = END_ID, open_sequences: int = OPEN_SEQUENCES,
                   keep_ids: bool = True) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``length`` tokens.

    A row has doc_id, start (ids of its document before it), length, ids_crc32
    (of the ids as little-endian 32-bit numbers), doc_tokens (all ids of the
    document, with the end id), token_ids unless ``keep_ids`` is off,
    sequence_id and offset within the sequence. A null or empty text has the end
    id alone. Rows with equal ids are packed one by one. Other columns are not
    read."""
    columns = _columns(documents.select(id_col).dtypes[0][1], keep_ids)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        encoder, sequences = word_tokenizer(tokenizer), OpenSequences(length, open_sequences, task << 36)
        rows: list[tuple] = []

        def place(doc, ids: np.ndarray) -> None:
            for start in range(0, len(ids), length):
                part = ids[start:start + length]
                piece = (doc, start, len(part), zlib.crc32(part), len(ids), *[part.astype(np.int32)] * keep_ids)
                if len(part) == length:
                    rows.append((*piece, sequences.new_id(), 0, False, task))
                else:
                    rows.extend((*row, False, task) for row in sequences.place(piece, len(part)))

        for chunk in text_chunks(batches, text_col):
            id_type = chunk.column(id_col).type
            ids, offsets = encoder.ids(chunk.column(text_col))
            # Every text is followed by the end id.
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            for doc, start, stop in zip(chunk.column(id_col).to_pylist(), offsets[:-1], offsets[1:]):
                place(doc, ids[start:stop])
            if rows:
                yield _batch(rows, schema, id_type)
                rows.clear()
        rows.extend((*row, True, task) for row in sequences.rest())
        if rows:
            yield _batch(rows, schema, id_type)

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        """Pack the pieces that were left open by a group of tasks, long ones first."""
        pieces = pieces.sort_values(["length", "sequence_id", "offset"], ascending=[False, True, True])
        sequences = OpenSequences(length, None, (1 << 62) + (int(key[0]) << 36))
        placed = {}
        for row, size in enumerate(pieces["length"].tolist()):
            placed.update((r, (sequence, offset)) for r, sequence, offset in sequences.place((row,), size))
        placed.update((r, (sequence, offset)) for r, sequence, offset in sequences.rest())
        pieces[["sequence_id", "offset"]] = np.array([placed[r] for r in range(len(pieces))], np.int64)
        return pieces.drop(columns=["still_open", "task"])

    wanted = documents.select(F.col(id_col), F.col(text_col))
    schema = ", ".join([*columns, "still_open boolean", "task long"])
    placed = stored(in_small_batches(wanted).mapInArrow(pack, schema), "packed-pieces")
    left = placed.where("still_open").groupBy(F.expr(f"task div {TASKS_PER_MERGE}")).applyInPandas(
        merge, ", ".join(columns))
    return placed.where("NOT still_open").drop("still_open", "task").unionByName(left)


def _batch(rows: list[tuple], schema: str, id_type: pa.DataType) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    ids, *columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *map(pa.array, columns)], names)


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: which part of
    which document lies where, with a checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), keep_ids=False)
