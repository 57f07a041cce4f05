"""Which tokens of two tokenizers end together, and how often over a whole corpus.

Tokenizer A works on bytes, tokenizer B on pieces with single bytes for the rest.
The places where tokens of both end cut a text into groups, and the last tokens of
a group are linked. Most groups are one token of each with the same bytes. A table
made once from the two vocabularies recognises these, and they are counted in one
vector as long as vocabulary A. Only links of all other groups are counted as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from covisit.llm.spaced_parts import ByteTokenizer, spaced_parts, spread
from covisit.llm.tables import read_table, stored
from covisit.llm.text_arrays import text_bytes, text_chunks
from covisit.llm.tokens import tokenizer_path

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Pairs that make up at least one in so many links go to all tasks; there can't be
# more of them than this number. The other pairs are joined.
FREQUENT_PAIRS = 1 << 16
# Distinct pairs that a task counts before it passes them on.
PAIRS_IN_MEMORY = 1 << 20


def _flat(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a vocabulary, and where each token starts and its size."""
    sizes = np.array([len(token) for token in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


class TokenPair:
    """Both tokenizers and the table from ids of A to ids of B with the same bytes."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        self.a = ByteTokenizer(byte_tokenizer, plain=True)
        self.b = SentencePieceProcessor(model_file=piece_tokenizer)
        pieces = [self._bytes(number) for number in range(self.b.vocab_size())]
        self.b_data, self.b_starts, self.b_sizes = _flat(pieces)
        # Of several pieces with the same bytes, a whole one goes before a single byte.
        number = {piece: k for k, piece in enumerate(pieces) if self.b.is_byte(k)}
        number |= {piece: k for k, piece in enumerate(pieces) if not self.b.is_byte(k) and not self.b.is_control(k)}
        self.same = np.array([number.get(token, -1) for token in self.a.tokens])

    def _bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(number) else piece.replace(SPACE_MARK, " ").encode()

    def encode_b(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids by tokenizer B, which puts the space before each part itself, and counts."""
        found = self.b.encode([part[1:] for part in parts.to_pylist()], num_threads=1)
        return np.array([n for ids in found for n in ids], np.int64), np.array([len(ids) for ids in found], np.int64)


class AlignedParts:
    """Groups and links of distinct parts, all of which begin with a space."""

    def __init__(self, pair: TokenPair, parts: pa.Array):
        data, offsets = text_bytes(parts)
        ids, starts, self.n_a = pair.a.encode(parts)
        a = ids[spread(starts, self.n_a)].astype(np.int64)
        b, self.n_b = pair.encode_b(parts)
        # Tokenizer B may change text. Such parts have no groups.
        sizes = np.diff(offsets)
        b_part = np.repeat(np.arange(len(parts)), self.n_b)
        self.differs = np.bincount(b_part, pair.b_sizes[b], len(parts)) != sizes
        a, b = a[~np.repeat(self.differs, self.n_a)], b[~np.repeat(self.differs, self.n_b)]
        left = np.flatnonzero(~self.differs)
        written = pair.b_data[spread(pair.b_starts[b], pair.b_sizes[b])]
        wrong = written != data[~np.repeat(self.differs, sizes)]
        if wrong.any():
            changed = np.zeros(len(parts), bool)
            changed[np.repeat(left, sizes[left])[wrong]] = True
            a, b = a[~np.repeat(changed[left], self.n_a[left])], b[~np.repeat(changed[left], self.n_b[left])]
            self.differs |= changed
            left = np.flatnonzero(~self.differs)
        # Places where tokens of both end: the last tokens of the groups.
        a_ends, b_ends = np.cumsum(pair.a.sizes[a]), np.cumsum(pair.b_sizes[b])
        found = np.searchsorted(b_ends, a_ends)
        last_a = np.flatnonzero(b_ends[found] == a_ends) if len(a) else found
        last_b = found[last_a]
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        self.link_a, self.link_b = a[last_a], b[last_b]
        self.direct = (in_a == 1) & (in_b == 1) & (pair.same[self.link_a] == self.link_b)
        ends = np.searchsorted(a_ends[last_a], np.cumsum(sizes[left])) + 1
        self.starts, self.groups = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        self.groups[left] = np.diff(ends, prepend=0)
        self.starts[left] = ends - self.groups[left]
        self.texts = self._texts(a, b, last_a, last_b)

    def _texts(self, a, b, last_a, last_b) -> list[str]:
        """The groups of each part as text, ``a1,a2|b1;a3|b2,b3``."""
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups, i, j = [], 0, 0
        for x, y in zip((last_a + 1).tolist(), (last_b + 1).tolist()):
            groups.append(f"{','.join(a_text[i:x])}|{','.join(b_text[j:y])}")
            i, j = x, y
        return [";".join(groups[s:s + n]) for s, n in zip(self.starts.tolist(), self.groups.tolist())]


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each slice between two ends."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def align_texts(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id",
                text_col: str = "text", keep_groups: bool = True) -> DataFrame:
    """The groups of every document: row (a number of its own), doc_id, n_a, n_b, n_groups,
    groups_sha256, groups (text, unless ``keep_groups`` is off), direct (ids of A in groups
    of one token each with the same bytes, as 32-bit numbers) and linked (id of A and id of
    B of all other links, likewise).

    Both tokenizers see the text after one space. Null and empty texts, and texts that
    tokenizer B changes, have no tokens. Other columns are not read."""
    id_type = documents.select(id_col).dtypes[0][1]
    columns = ["row long", f"doc_id {id_type}", "n_a long", "n_b long", "n_groups long", "groups_sha256 string",
               *["groups string"] * keep_groups, "direct binary", "linked binary"]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = TokenPair(byte_tokenizer, piece_tokenizer), TaskContext.get().partitionId() << 36
        for chunk in text_chunks(batches, text_col):
            text = chunk.column(text_col).to_pylist()
            filled = pa.array([f" {t}" if t else "" for t in text], pa.string())
            parts, codes, offsets = spaced_parts(filled)
            found = AlignedParts(pair, parts)
            changed = np.concatenate([[0], np.cumsum(found.differs[codes])])[offsets]
            aligned = np.diff(changed) == 0
            # Parts of documents with a changed part don't count.
            counts = np.where(np.repeat(aligned, np.diff(offsets))[:, None],
                              np.stack([found.n_a, found.n_b, found.groups], 1)[codes], 0)
            ends = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(counts, 0)])[offsets]
            n_a, n_b, n_groups = np.diff(ends, axis=0).T
            groups = [";".join([found.texts[c] for c in codes[i:j].tolist()]) if ok else ""
                      for ok, i, j in zip(aligned.tolist(), offsets[:-1].tolist(), offsets[1:].tolist())]
            links = spread(found.starts[codes], counts[:, 2])
            direct = found.direct[links]
            directs = np.concatenate([[0], np.cumsum(direct)])[ends[:, 2]]
            other = links[~direct]
            pairs = np.stack([found.link_a[other], found.link_b[other]], 1).astype("<u4")
            arrays = [pa.array(np.arange(row, row + len(text))), chunk.column(id_col), pa.array(n_a), pa.array(n_b),
                      pa.array(n_groups),
                      pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string()),
                      *[pa.array(groups, pa.string())] * keep_groups,
                      _binary(found.link_a[links[direct]].astype("<u4"), directs),
                      _binary(pairs.reshape(-1), 2 * (ends[:, 2] - directs))]
            row += len(text)
            yield pa.RecordBatch.from_arrays(arrays, [column.split()[0] for column in columns])

    return documents.select(F.col(id_col), F.col(text_col)).mapInArrow(align, ", ".join(columns))


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    """The numbers of all binary values of a column, ``width`` in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, width).astype(np.int64)


def _some(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that none has many links, however long its texts are."""
    for column in columns:
        batches = text_chunks(batches, column)
    return iter(batches)


def _owned(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers, and before them the place in the column that each row comes from."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // (4 * width)
    return np.repeat(np.arange(len(sizes)), sizes), _numbers(column, width)


def _codes(pairs: np.ndarray) -> np.ndarray:
    """One number for each pair of ids in the first two columns."""
    return pairs[:, 0] << 32 | pairs[:, 1]


def direct_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """How often each pair with the same bytes makes a group: a, b, n. Every task counts
    in one vector and passes on what isn't zero, at most the vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), np.int64)
        for batch in _some(batches, "direct"):
            total += np.bincount(_numbers(batch.column("direct"), 1)[:, 0], minlength=len(same))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(same[found]), pa.array(total[found])],
                                         ["a", "b", "n"])

    return (aligned.select("direct").mapInArrow(count, "a long, b long, n long")
            .groupBy("a", "b").agg(F.sum("n").alias("n")))


def linked_counts(aligned: DataFrame) -> DataFrame:
    """How often other links join each pair: a, b, n. Tasks add up their own pairs first."""

    def batch_of(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes >> 32), pa.array(codes & 0xFFFFFFFF), pa.array(counts)],
                                          ["a", "b", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _some(batches, "linked"):
            new, times = np.unique(_codes(_numbers(batch.column("linked"), 2)), return_counts=True)
            codes, place = np.unique(np.concatenate([codes, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(codes)).astype(np.int64)
            if len(codes) > PAIRS_IN_MEMORY:
                yield batch_of(codes, counts)
                codes, counts = codes[:0], counts[:0]
        yield batch_of(codes, counts)

    return (aligned.select("linked").mapInArrow(count, "a long, b long, n long")
            .groupBy("a", "b").agg(F.sum("n").alias("n")))


def pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """All linked pairs over the corpus: a, b, n (links), direct (whether the pair also
    makes groups of its own) and best (no id of A is linked to b more often)."""
    counts = direct_counts(aligned, same).withColumn("direct", F.lit(True)).unionByName(
        linked_counts(aligned).withColumn("direct", F.lit(False)))
    pairs = stored(counts.groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("direct").alias("direct")), "pair-counts")
    most = pairs.groupBy(F.col("b").alias("of")).agg(F.max("n").alias("most"))
    return pairs.join(most, F.col("b") == F.col("of")).select(
        "a", "b", "n", "direct", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, pairs: DataFrame, same: np.ndarray) -> DataFrame:
    """For each row of :func:`align_texts`: row, n_best (links whose pair is the best of
    its id of B) and count_sum (the corpus counts of all its links, added up).

    Every task looks up the pairs that make up one in ``FREQUENT_PAIRS`` links or more,
    which can't be more than that, and direct pairs, at most one for each id of A. The
    links of all other pairs are joined with the counts; none of these is frequent, so
    none fills a task."""
    session = aligned.sparkSession
    total = pairs.agg(F.sum("n")).first()[0] or 0
    common = pairs.where(F.col("direct") | (F.col("n") * FREQUENT_PAIRS >= total))
    rows = np.array([tuple(r) for r in common.select("a", "b", "n", "best").collect()], np.int64).reshape(-1, 4)
    rows = rows[np.argsort(_codes(rows))]
    # For each code the count and whether it is the best; the last one is never found.
    shared = session.sparkContext.broadcast((np.append(_codes(rows), 1 << 62), np.append(rows[:, 2:], [[0, 0]], 0)))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, values = shared.value
        by_a = np.zeros((len(same), 2), np.int64)
        direct = np.searchsorted(codes, np.arange(len(same)) << 32 | np.maximum(same, 0))
        hit = (same >= 0) & (codes[direct] == (np.arange(len(same)) << 32 | same))
        by_a[hit] = values[direct[hit]]
        for batch in _some(batches, "direct", "linked"):
            row = batch.column("row").to_numpy()
            sums = np.zeros((len(row), 2), np.int64)
            owner, ids = _owned(batch.column("direct"), 1)
            linked_owner, pairs_here = _owned(batch.column("linked"), 2)
            wanted = _codes(pairs_here)
            place = np.searchsorted(codes, wanted)
            known = codes[place] == wanted
            for owners, found in ((owner, by_a[ids[:, 0]]), (linked_owner[known], values[place[known]])):
                for k in range(2):
                    # Sums stay exact: cumulated as integers, not as weights of a count.
                    run = np.concatenate([[0], np.cumsum(found[:, k])])
                    ends = np.searchsorted(owners, np.arange(len(row) + 1))
                    sums[:, k] += np.diff(run[ends])
            rare, times = np.unique(np.stack([linked_owner[~known], wanted[~known]], 1), axis=0, return_counts=True)
            nothing, zeros = pa.nulls(len(row), pa.int64()), np.zeros(len(rare), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), nothing, nothing, nothing, pa.array(sums[:, 1]), pa.array(sums[:, 0])], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[rare[:, 0]]), pa.array(rare[:, 1] >> 32), pa.array(rare[:, 1] & 0xFFFFFFFF),
                 pa.array(times), pa.array(zeros), pa.array(zeros)], names)

    names = ["row", "a", "b", "times", "n_best", "count_sum"]
    found = stored(aligned.select("row", "direct", "linked").mapInArrow(look_up, " long, ".join(names) + " long"),
                   "link-counts")
    rare = found.where("a IS NOT NULL").select("row", "a", "b", "times").join(pairs, ["a", "b"]).select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    return (found.where("a IS NULL").select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def align_tokenizers(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text", keep_groups: bool = True) -> DataFrame:
    """How the tokens of two tokenizers meet in every document: doc_id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256 and, unless ``keep_groups`` is off, groups.
    See :func:`align_texts` and :func:`score_links`. Rows with equal or null ids are
    counted one by one."""
    aligned = stored(align_texts(documents, byte_tokenizer, piece_tokenizer, id_col, text_col, keep_groups), "aligned-texts")
    same = TokenPair(byte_tokenizer, piece_tokenizer).same
    scores = score_links(aligned, stored(pair_counts(aligned, same), "best-pairs"), same)
    return aligned.drop("direct", "linked").join(scores, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256",
        *["groups"] * keep_groups)


def tokenizer_alignment(spark, data_dir: str) -> DataFrame:
    """Groups and links between the tokens of a byte-level tokenizer and one of pieces, for
    every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER),
                            tokenizer_path(PIECE_TOKENIZER), keep_groups=False)
