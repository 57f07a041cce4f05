"""Token ids of whole texts through their distinct parts.

A text is cut before every space that stands alone and has a visible character after
it. Neither a byte-level tokenizer nor one of pieces joins text across such a place, so
the ids of a text are those of its parts in order. Pieces may hold several spaces, so
there is no cut within a run of them. Each distinct part of a chunk of texts
is encoded once, which is several times faster than encoding running text.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken

from covisit.llm.text_arrays import text_bytes

# Bytes of text encoded together; the more, the fewer parts are encoded twice.
PARTS_CHUNK = 4 << 20
# Distinct parts are joined to texts of about this size before they are encoded.
JOINED_BYTES = 1 << 16

# Bytes that may begin a white-space character: after them a space is no edge. The
# lead bytes C2, E1, E2 and E3 also begin many visible characters, whose parts are
# then longer, not wrong.
_SPACE_START = [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
VISIBLE = np.ones(256, bool)
VISIBLE[_SPACE_START] = False


def spaced_parts(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct parts, the number of its distinct part for each part in order,
    and the n + 1 offsets of the texts. Empty texts have no parts."""
    data, offsets = text_bytes(text)
    begins = np.zeros(len(data), bool)
    begins[:-1] = (data[:-1] == 32) & VISIBLE[data[1:]]
    begins[1:] &= data[:-1] != 32
    filled = offsets[1:] > offsets[:-1]
    begins[offsets[1:][filled] - 1] = False
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    coded = parts.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the slices that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    positions = np.repeat(starts - ends + sizes, sizes)
    positions += np.arange(len(positions))
    return positions


def byte_alphabet() -> dict[str, int]:
    """The byte for each character in which byte-level vocabularies are written:
    printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


# How byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Ids of parts by a byte-level tokenizer file, in which ids grow in the order
    of merges. With ``plain``, the strings of special tokens are text like any other."""

    def __init__(self, path: str, plain: bool = False):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte = byte_alphabet()
        known = {bytes(byte[c] for c in token): number for token, number in content["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {token: number for token, number in known.items() if number not in special.values()}
        self.encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = set() if plain else set(special)
        self.tokens = [b""] * (1 + max([*known.values(), *special.values()]))
        for token, number in [*ranks.items(), *((text.encode(), number) for text, number in special.items())]:
            self.tokens[number] = token
        self.sizes = np.array([len(token) for token in self.tokens])

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())

    def encode(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in one array, and where each part's ids start and how many it has.

        Parts that begin with a space and a visible character are joined without
        anything between them; the sizes of the tokens tell where each ends."""
        data, offsets = text_bytes(parts)
        sizes = np.diff(offsets)
        if not len(parts):
            return np.zeros(0, np.uint32), sizes, sizes
        second = np.minimum(offsets[:-1] + 1, len(data) - 1)
        joins = (sizes > 1) & (data[offsets[:-1]] == 32) & VISIBLE[data[second]]
        joined, alone = np.flatnonzero(joins), np.flatnonzero(~joins)
        text, ends = text_bytes(parts.take(pa.array(joined)))
        ends = ends[1:]
        cuts = ends[np.searchsorted(ends, np.arange(JOINED_BYTES, len(text), JOINED_BYTES))].tolist()
        texts = [text[a:b].tobytes().decode() for a, b in zip([0, *cuts], [*cuts, len(text)])]
        found = [self._ids(text) for text in [*texts, *parts.take(pa.array(alone)).to_pylist()]]
        ids = np.concatenate(found).astype(np.uint32)
        starts, counts = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        counts[alone] = [len(some) for some in found[len(texts):]]
        in_joined = len(ids) - int(counts[alone].sum())
        stops = np.searchsorted(np.cumsum(self.sizes[ids[:in_joined]]), ends) + 1
        counts[joined] = np.diff(stops, prepend=0)
        starts[joined] = stops - counts[joined]
        starts[alone] = in_joined + np.cumsum(counts[alone]) - counts[alone]
        return ids, starts, counts

    def text_ids(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n + 1 offsets."""
        parts, codes, offsets = spaced_parts(text)
        ids, starts, counts = self.encode(parts)
        ends = np.concatenate([[0], np.cumsum(counts[codes])])
        return ids[spread(starts[codes], counts[codes])], ends[offsets]
