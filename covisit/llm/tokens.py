"""Token ids of whole texts through a table of known words.

The word tokenizer drops white space and never joins text across it, so a text's
ids are those of its words in order. Each distinct word is encoded once and
remembered, which is several times faster than encoding running text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from covisit.llm.text_arrays import word_codes

WORD_TOKENIZER = "word_bpe_49k.json"
# Between words that are encoded together; words holding it are encoded alone.
MARK = "\x01"
# Full stops and commas that end a word are tokens of their own, except after a capital
# I with a dot: its small form ends with a mark that joins them.
WORD_END = r"([^\PLİ]|\pN)([.,]+)(\s|$)"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Ids of words, remembered up to ``limit`` words; beyond it the table
    starts anew, which costs time but changes no result."""

    def __init__(self, path: str, limit: int = 250_000):
        self.tokenizer = Tokenizer.from_file(path)
        # Words of small ASCII letters need no normalizing and only one split. Both
        # tokenizers share one vocabulary in memory.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.limit = limit
        self.known: dict[str, bytes] = {"": b""}  # ids as 16-bit numbers

    def _encode(self, words: list[str]) -> None:
        letters, others = [], []
        for word in words:
            if word.isascii() and word.isalpha():
                letters.append(word)
            elif MARK in word:
                self.known[word] = self._coded(self.tokenizer, word).tobytes()
            else:
                others.append(word)
        self._encode_joined(self.letters, letters, ".")
        self._encode_joined(self.tokenizer, others, MARK)

    @staticmethod
    def _coded(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)

    def _encode_joined(self, tokenizer: Tokenizer, words: list[str], mark: str) -> None:
        between = self._coded(tokenizer, mark)[0]
        for start in range(0, len(words), 5000):
            some = words[start:start + 5000]
            ids = self._coded(tokenizer, f" {mark} ".join(some))
            cuts = 2 * np.flatnonzero(ids == between)
            starts, stops = [0, *(cuts + 2).tolist()], [*cuts.tolist(), 2 * len(ids)]
            coded = ids.tobytes()
            self.known.update(zip(some, (coded[a:b] for a, b in zip(starts, stops))))

    def ids(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the n + 1 offsets."""
        text = pc.replace_substring_regex(pc.ascii_lower(text), WORD_END, r"\1 \2\3")
        words, codes, offsets = word_codes(text)
        if len(self.known) > self.limit:
            self.known = {"": b""}
        self._encode([w for w in words if w not in self.known])
        parts = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 2
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(parts), np.uint16)
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(starts[codes] - ends[:-1], lengths)
        take += np.arange(ends[-1])
        return flat[take].astype(np.uint32), ends[offsets]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, kept between its tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def release_tokenizers() -> None:
    """Free the tokenizers of this process. Worker processes outlive their tasks, so
    what one step remembers would stay beside the model of the next."""
    _tokenizers.clear()
