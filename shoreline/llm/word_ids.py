"""Token ids of whole texts from a word-level BPE file, computed for many texts at once.

Such a tokenizer drops white space and never joins pieces across it, so the ids of a text
are those of its words.  Words are hashed together as arrays of bytes, and the ids of each
distinct word are looked up once a batch.  Only words not met before go through the
tokenizer.  A Python worker keeps what it has learnt from one task to the next.
"""

from __future__ import annotations

import sys
import types
import zlib

import numpy as np
from pyspark.sql import SparkSession

from shoreline.llm.shingles import BASE, BASE_INVERSE, IS_SPACE, VALUE, mix, powers

#: Learnt words take at most about this much memory in a worker.
CACHED_BYTES = 96 << 20
#: A comma or full stop after these bytes is a token of its own.
CLOSES_WORD = np.zeros(256, bool)
CLOSES_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class WordIds:
    """The tokenizer together with the ids of the words it has met."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = [self._ids([mark])[0][0] for mark in ",."]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word.  Words of letters only share calls: their last token carries the end-of-word mark."""
        out: list = [None] * len(words)
        plain = [i for i, word in enumerate(words) if word.isalpha()]
        if plain:
            joined = [" ".join(words[i] for i in plain[lo:lo + 32]) for lo in range(0, len(plain), 32)]
            ids = np.array([i for part in self._ids(joined) for i in part], np.uint32)
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == len(plain):
                for i, start, stop in zip(plain, [0, *stops.tolist()], stops.tolist()):
                    out[i] = ids[start:stop]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._ids([words[i] for i in rest])):
            out[i] = np.array(ids, np.uint32)
        return out

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add words, given by ascending keys that are all new."""
        if self.keys.nbytes * 3 + self.ids.nbytes > CACHED_BYTES:
            self._forget()
        found = self._encode_words(words)
        size = np.array([len(ids) for ids in found], np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *found])
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.at, self.size = np.insert(self.at, where, at), np.insert(self.size, where, size)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key among the known ones, and whether it is known."""
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text closed by ``end_id``, and the offsets past each text."""
        data = b" ".join(texts) + b" "
        raw = np.frombuffer(data, np.uint8)
        edge = np.flatnonzero(np.diff(np.concatenate(([True], IS_SPACE[raw])).astype(np.int8)))
        start, end = edge[::2], edge[1::2].copy()
        before = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))

        last, stem = raw[end - 1], raw[np.maximum(end - 2, 0)]
        accented = (raw[np.maximum(end - 3, 0)] == 0xC3) & (stem >= 0x80) & (stem != 0x97) & (stem != 0xB7)
        mark = np.where((end - start > 1) & (CLOSES_WORD[stem] | accented), (last == 44) + 2 * (last == 46), 0)
        end -= mark > 0

        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(VALUE[raw] * powers(BASE, len(raw)), dtype=np.uint64)))
        keys, first, word = np.unique(mix((total[end] - total[start]) * powers(BASE_INVERSE, len(raw) + 1)[start]),
                                      return_index=True, return_inverse=True)
        at, known = self._find(keys)
        if not known.all():
            def texts_of(which: np.ndarray) -> list[str]:
                return [data[a:b].decode("utf-8", "replace") for a, b in zip(start[first[which]].tolist(), end[first[which]].tolist())]
            self._learn(keys[~known], texts_of(~known))
            at, known = self._find(keys)
            if not known.all():  # older words were forgotten to make room
                self._learn(keys[~known], texts_of(~known))
                at, known = self._find(keys)

        size = self.size[at][word]
        place = np.cumsum(size + (mark > 0)) - size - (mark > 0)
        text_of_word = np.repeat(np.arange(len(texts)), np.diff(before, prepend=0))
        place += text_of_word
        filled = np.concatenate(([0], np.cumsum(size + (mark > 0))))
        stops = filled[before] + np.arange(1, len(texts) + 1)
        out = np.full(stops[-1] if len(texts) else 0, end_id, np.uint32)
        run = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(place, size) + run] = self.ids[np.repeat(self.at[at][word], size) + run]
        for code, token in enumerate(self.marks, 1):
            out[(place + size)[mark == code]] = token
        return out, stops


def shipped_tokenizer(spark: SparkSession, path: str):
    """A function that tasks call for the :class:`WordIds` of a file that only the driver needs to see."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    name, content = f"tokenizer_{zlib.crc32(definition.encode()):08x}", spark.sparkContext.broadcast(definition)

    def tokenizer() -> WordIds:
        kept = sys.modules.setdefault("shoreline_worker_state", types.ModuleType("shoreline_worker_state"))
        if not hasattr(kept, name):
            setattr(kept, name, WordIds(content.value))
        return getattr(kept, name)

    return tokenizer
