"""Tokenising whole corpora with a ready-made byte-level BPE vocabulary.

Such a tokenizer first cuts a text into words and then merges bytes inside each word, so a word's ids do
not depend on its neighbours. A worker therefore asks the tokenizers library once for each distinct word
it meets and looks the ids of all further occurrences up in arrays. Cuts are made only where the
tokenizer always cuts too: before a single white-space character between two other characters, and
before ASCII punctuation after an ASCII letter or digit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from fieldwork.llm.words import blocks, hash_spans

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Distinct words a worker remembers before it starts afresh.
MAX_CACHED = 500_000
_ASCII = np.arange(256)
_WHITE = np.isin(_ASCII, [*range(9, 14), *range(28, 33)])
_ALNUM = np.array([chr(c).isalnum() and c < 128 for c in _ASCII])
_PUNCTUATION = (_ASCII > 32) & (_ASCII < 127) & ~_ALNUM


def default_tokenizer() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _white_space(data: np.ndarray) -> np.ndarray:
    """Marks every byte of a white-space character, those beyond ASCII included."""
    white = _WHITE[data]
    for lead, seconds in ((0xC2, (0x85, 0xA0)), (0xE1, None), (0xE2, None), (0xE3, None)):
        at = np.flatnonzero(data == lead)
        if seconds:
            at = at[np.isin(data[at + 1], seconds)]
            white[at] = white[at + 1] = True
        elif len(at):
            code = ((data[at].astype(np.int64) & 15) << 12) | ((data[at + 1].astype(np.int64) & 63) << 6) \
                | (data[at + 2] & 63)
            known = np.isin(code, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
            for k in range(3):
                white[at[known] + k] = True
    return white


class WordEncoder:
    """Ids of whole texts, remembering the ids of every distinct word met so far."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        specials = self.tokenizer.get_added_tokens_decoder()
        self.specials = [t.content.encode() for t in specials.values()]
        pieces = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(pieces.values(), default=0) + 1, bool)
        white = {chr(256 + c) for c in range(33)}  # how byte-level vocabularies spell control bytes
        self.opens[[i for piece, i in pieces.items() if piece[0] in white]] = True
        self._clear()

    def _clear(self) -> None:
        self.slots = np.full(1 << 20, -1, np.int32)
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key in the cache, -1 where it is not there."""
        mask = len(self.slots) - 1
        place = (keys & np.uint64(mask)).astype(np.int64)
        found = self.slots[place]
        if not len(self.keys):
            return found
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(open_):
            place[open_] = (place[open_] + 1) & mask
            found[open_] = now = self.slots[place[open_]]
            open_ = open_[(now >= 0) & (self.keys[now] != keys[open_])]
        return found

    def _remember(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        base = len(self.keys)
        self.keys = np.concatenate([self.keys, keys])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids])
        rows = np.arange(base, len(self.keys), dtype=np.int32)
        if 2 * len(self.keys) > len(self.slots):
            self.slots = np.full(4 * len(self.slots), -1, np.int32)
            rows = np.arange(len(self.keys), dtype=np.int32)
        mask = len(self.slots) - 1
        place = (self.keys[rows] & np.uint64(mask)).astype(np.int64)
        while len(rows):
            free = self.slots[place] < 0
            self.slots[place[free]] = rows[free]
            left = self.slots[place] != rows
            rows, place = rows[left], (place[left] + 1) & mask

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray,
               white: np.ndarray) -> None:
        """Ask the tokenizer for new words: many at once where each shows its beginning in its ids."""
        inner = np.concatenate([[0], np.cumsum(white)])
        single = white[start] & (inner[end] - inner[start] == 1)
        text = data.tobytes()
        for joined in (True, False):
            pick = np.flatnonzero(single == joined)
            if not len(pick):
                continue
            words = [text[a:b].decode() for a, b in zip(start[pick].tolist(), end[pick].tolist())]
            texts = ["".join(words[i:i + 500]) for i in range(0, len(words), 500)] if joined else words
            got = [np.array(e.ids, np.uint32)
                   for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.concatenate(got)
            if joined:
                counts = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
            else:
                counts = np.array([len(g) for g in got])
            self._remember(keys[pick], counts, ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids, bounds`` of the documents at ``offsets``; ids of document i: ``bounds[i]:bounds[i+1]``."""
        n = len(data)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if any(s in data.tobytes() for s in self.specials):
            texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
            got = [np.array(e.ids, np.uint32)
                   for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.concatenate(got), np.concatenate([[0], np.cumsum([len(g) for g in got])])
        white = _white_space(data)
        cut = np.zeros(n + 1, bool)
        cut[1:n - 1] = (_WHITE[data[1:-1]] & ~white[:-2] & ~white[2:]) | (_PUNCTUATION[data[1:-1]]
                                                                         & _ALNUM[data[:-2]])
        # White space at the edge of a document has no neighbour there, so it stays with its word.
        edges = offsets[(offsets > 0) & (offsets < n)]
        cut[edges - 1] &= ~white[edges - 1]
        cut[offsets] = True
        cut[n] = False
        start = np.flatnonzero(cut)
        end = np.append(start[1:], n)
        keys = hash_spans(data, start, end)
        if len(self.keys) > MAX_CACHED:
            self._clear()
        found = self._find(keys)
        new = np.flatnonzero(found < 0)
        if len(new):
            distinct, at = np.unique(keys[new], return_index=True)
            at = new[at]
            self._learn(data, start[at], end[at], distinct, white)
            found[new] = self._find(keys[new])
        counts = np.diff(self.first)[found]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.first[found] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return WordEncoder(path)


def encode_texts(texts: pa.Array, path: str, end_id: int | None = None
                 ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, ids, bounds`` for runs of documents of a text column, ``end_id`` after each text."""
    for first, last, data, offsets in blocks(texts):
        ids, bounds = encoder(path).encode(data, offsets)
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            bounds = bounds + np.arange(len(bounds))
        yield first, last, ids, bounds
