"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut twice at the ends of lines, and its parts are written with the
middle last. Texts may be very long, so a text's lines and characters are counted
once for fixed blocks of bytes and kept in Fenwick trees: a descent by powers of
two finds the block of a cut, and only that block is searched for its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.tables import read_table
from covisit.llm.text_arrays import text_bytes, text_chunks

BLOCK_BYTES = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_END = 10


def fenwick_tree(counts: np.ndarray) -> list[int]:
    """Element i (from 1) holds the sum of the counts i - lowbit(i) to i - 1."""
    sums = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(len(sums))
    return (sums - sums[at - (at & -at)]).tolist()


class LineIndex:
    """Finds the byte and the character at which any line of a text begins."""

    def __init__(self, text: np.ndarray, block: int = BLOCK_BYTES):
        self.text, self.block = text, block
        starts = np.arange(0, len(text), block)
        ends_line, begins_char = text == LINE_END, (text & 0xC0) != 0x80
        lines, chars = (np.add.reduceat(flags, starts, dtype=np.int64) if len(text) else np.zeros(0, np.int64)
                        for flags in (ends_line, begins_char))
        self.lines, self.chars = fenwick_tree(lines), fenwick_tree(chars)
        self.n_chars = int(chars.sum())
        # A last line without a line end counts, too.
        self.n_lines = int(lines.sum()) + int(len(text) > 0 and text[-1] != LINE_END)

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if lines == 0:
            return 0, 0
        if lines == self.n_lines:
            return len(self.text), self.n_chars
        block = chars = 0
        step = 1 << (len(self.lines) - 1).bit_length()
        while step:
            if block + step < len(self.lines) and self.lines[block + step] < lines:
                block += step
                lines -= self.lines[block]
                chars += self.chars[block]
            step >>= 1
        here = self.text[block * self.block:(block + 1) * self.block]
        size = int(np.flatnonzero(here == LINE_END)[lines - 1]) + 1
        return block * self.block + size, chars + int(np.count_nonzero((here[:size] & 0xC0) != 0x80))


def draws(seed: int, doc_id) -> list[int]:
    """Four reproducible 32-bit numbers for a document; a null id counts as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4)]


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Every document with its text rearranged: doc_id, n (lines of the text), form,
    prefix_chars, middle_chars and output.

    Form ``psm`` is <P>prefix<S>suffix<M>middle and ``spm`` is
    <S>suffix<P>prefix<M>middle. ``percent`` of the documents are rearranged, of these
    ``suffix_first_percent`` as spm. Others, empty and null texts and texts that hold one
    of the marks stay as they are: form ``plain`` without counts of characters. Cuts depend
    on the seed and the id alone, so rows with equal ids and texts get equal results. Other
    columns are not read."""
    id_type = documents.select(id_col).dtypes[0][1]
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = marks

    def rearranged(doc_id, text: np.ndarray) -> tuple:
        whole, lines = text.tobytes(), LineIndex(text)
        n = lines.n_lines
        one, two, chosen, order = draws(seed, doc_id)
        if not whole or chosen % 100 >= percent or any(mark in whole for mark in marks):
            return n, "plain", None, None, whole
        first, last = sorted((one % (n + 1), two % (n + 1)))
        (a, before), (b, until) = lines.after(first), lines.after(last)
        prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
        if order % 100 < suffix_first_percent:
            return n, "spm", before, until - before, b"".join([s, suffix, p, prefix, m, middle])
        return n, "psm", before, until - before, b"".join([p, prefix, s, suffix, m, middle])

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, text_col):
            data, offsets = text_bytes(chunk.column(text_col))
            ids = chunk.column(id_col)
            rows = [rearranged(doc_id, data[a:b]) for doc_id, a, b in zip(ids.to_pylist(), offsets[:-1], offsets[1:])]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col(id_col), F.col(text_col)).mapInArrow(rearrange, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def fill_in_middle_digests(spark, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle: lines, form, characters of
    prefix and middle, and checksums of the output and of the text restored from it."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
