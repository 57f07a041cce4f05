"""Token counts of documents that are edited, without encoding them anew.

Each document has a segment tree: leaves are pieces of some hundred characters
cut before white space, where no token can cross; every node has the characters
and tokens below it. An edit encodes only the leaves that it touches, with the
one before if it begins at their edge, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.text_arrays import text_chunks
from covisit.llm.tokens import word_tokenizer

LEAF = re.compile(r".{500}[^\x20\x09-\x0D]*", re.S)


def leaves(text: str) -> list[str]:
    """The text in pieces; all but the first begin with white space."""
    found = LEAF.findall(text)
    rest = text[sum(map(len, found)):]
    return found + [rest] if rest or not found else found


class SegmentTree:
    """Sums over leaves; node i has the children 2i and 2i + 1, node 1 is the root."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.first_leaf = len(nodes) // 2

    @classmethod
    def of(cls, values: list[int]) -> SegmentTree:
        size = 1 << max(0, len(values) - 1).bit_length()
        nodes = np.zeros(2 * size, np.int64)
        nodes[size:size + len(values)] = values
        for level in range(size.bit_length() - 1, 0, -1):
            low, high = 1 << (level - 1), 1 << level
            nodes[low:high] = nodes[high:2 * high:2] + nodes[high + 1:2 * high:2]
        return cls(nodes)

    @property
    def total(self) -> int:
        return int(self.nodes[1])

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a place, or the last one with anything, and the sum
        before it."""
        node, before = 1, 0
        while node < self.first_leaf:
            node *= 2
            if place >= before + self.nodes[node] and self.nodes[node + 1]:
                before += int(self.nodes[node])
                node += 1
        return node - self.first_leaf, before

    def set(self, leaf: int, value: int) -> None:
        node = leaf + self.first_leaf
        change = value - self.nodes[node]
        while node:
            self.nodes[node] += change
            node //= 2


def token_index(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, chars, tokens) per document: the segment trees of its text. A null or
    empty text has trees of one empty leaf."""
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for chunk in text_chunks(batches, "text"):
            pieces = [leaves(text) for text in chunk.column("text").to_pylist()]
            _, ends = encoder.ids(pa.array([leaf for text in pieces for leaf in text], pa.string()))
            counts, at, trees = np.diff(ends), 0, []
            for text in pieces:
                trees.append((SegmentTree.of(list(map(len, text))).nodes,
                              SegmentTree.of(counts[at:at + len(text)].tolist()).nodes))
                at += len(text)
            chars, tokens = zip(*trees)
            yield pa.RecordBatch.from_arrays([chunk.column("id"), pa.array(chars), pa.array(tokens)],
                                             ["id", "chars", "tokens"])

    return source.mapInArrow(index, f"id {source.dtypes[0][1]}, chars array<long>, tokens array<long>")


def changed_leaves(text: str, chars: SegmentTree, edits: list[dict]) -> dict[int, str]:
    """New texts of the leaves that the edits touch; ``chars`` is left as it was.
    Of edits that overlap, the later one begins where the earlier one ends. Edits
    that have a leaf in common change their leaves together."""
    changed: dict[int, str] = {}
    done = 0  # place in the text up to which all is in its leaf
    first = last = stop = -1  # leaves of the edits so far, and where the last one ends
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"], e["text"] or "")):
        start = min(max(edit["start"], done), len(text))
        end = max(start, min(edit["end"], len(text)))
        leaf, begin = chars.find(start)
        if start == begin and leaf:  # white space that parted two leaves may go
            leaf, begin = chars.find(start - 1)
        if leaf > last:
            if last >= 0:
                changed[first] += text[done:stop]
            first, done = leaf, begin
            changed[first] = ""
        changed[first] += text[done:start] + (edit["text"] or "")
        last, begin = chars.find(end)
        done, stop = end, begin + int(chars.nodes[chars.first_leaf + last])
        changed.update(dict.fromkeys(range(first + 1, last + 1), ""))
    if last >= 0:
        changed[first] += text[done:stop]
    return changed


def count_edited(documents: DataFrame, index: DataFrame, edits: DataFrame, tokenizer: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens_before, tokens_after, chars_encoded, chars, tokens) for each
    document of the index: counts, how much text was encoded, and the new trees.

    ``edits`` has rows (id, start, end, text) in code points of the old text: the
    part from start to end becomes text (null: nothing). Places beyond the text
    mean its end. Ids must be unique in documents and index."""
    by_document = (edits.groupBy(F.col("id").alias("edited"))
                   .agg(F.collect_list(F.struct("start", "end", "text")).alias("edits")))
    source = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(index.withColumnRenamed("id", "indexed"), F.col("id") == F.col("indexed"))
              .join(by_document, F.col("id") == F.col("edited"), "left").select("id", "text", "chars", "tokens", "edits"))

    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for chunk in text_chunks(batches, "text"):
            rows, encoded = [], []
            for text, chars, tokens, some in zip(*(chunk.column(c).to_pylist() for c in ("text", "chars", "tokens", "edits"))):
                trees = SegmentTree(np.array(chars)), SegmentTree(np.array(tokens))
                changed = changed_leaves(text, trees[0], some) if some else {}
                rows.append((*trees, trees[1].total, changed))
                encoded.extend(changed.values())
            _, ends = encoder.ids(pa.array(encoded, pa.string()))
            counts = iter(np.diff(ends).tolist())
            for chars, tokens, _, changed in rows:
                for leaf, text in changed.items():
                    chars.set(leaf, len(text))
                    tokens.set(leaf, next(counts))
            columns = zip(*((before, tokens.total, sum(map(len, changed.values())), chars.nodes, tokens.nodes)
                            for chars, tokens, before, changed in rows))
            yield pa.RecordBatch.from_arrays([chunk.column("id"), *map(pa.array, columns)], names)

    names = ["id", "tokens_before", "tokens_after", "chars_encoded", "chars", "tokens"]
    return source.mapInArrow(update, f"id {source.dtypes[0][1]}, tokens_before long, tokens_after long, "
                                     "chars_encoded long, chars array<long>, tokens array<long>")
