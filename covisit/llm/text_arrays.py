"""Arrow and NumPy helpers that work on many texts at once inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; working arrays take a small multiple of it.
CHUNK_BYTES = 2 << 20


def text_chunks(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of the
    text column (a longer text stands alone). Null texts become empty.

    Worker processes outlive their tasks, so memory that Arrow keeps for reuse is given
    back after each batch."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        text = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, column, text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])
        del batch, text, ends
        pa.default_memory_pool().release_unused()


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets."""
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int32)[text.offset:text.offset + len(text) + 1]
    offsets = offsets.astype(np.int64)
    if text.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(text.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_codes(text: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words between ASCII white space: the distinct words, the number of its
    distinct word for each word in order, and the n + 1 offsets of the texts.
    Text at the edges may give an empty word."""
    split = pc.ascii_split_whitespace(text)
    offsets = split.offsets.to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), offsets - offsets[0]


MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalizer of multiplications and shifts)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# A random number for each byte; capital ASCII letters have those of small ones,
# and white space has 0.
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTES[_SPACE] = 0


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word between ASCII white space, in order and without
    regard to ASCII case, and the n + 1 offsets of the texts."""
    data, offsets = text_bytes(text)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff([*starts, len(data)]))
    powers = np.full(int(place.max()) + 1, MIX)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTES[data[starts[0]:]] * powers[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``size`` words of each text, sorted within
    the text, and the n + 1 offsets. A text with fewer words has one run, all of
    them; one without words has none."""
    words, offsets = word_hashes(text)
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], runs)
    last = np.repeat(offsets[1:], runs)
    values = np.zeros(len(at), np.uint64)
    for step in range(size):
        place = at + step
        here = place < last
        values = values * MIX + np.where(here, words[np.minimum(place, len(words) - 1)], np.uint64(step)) if len(at) else values
    values = mixed(values)
    for start, stop in zip(ends[:-1][runs > 1].tolist(), ends[1:][runs > 1].tolist()):
        values[start:stop].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[ends[:-1][runs > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[ends]
