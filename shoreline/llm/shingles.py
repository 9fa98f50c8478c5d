"""Distinct word shingles of texts as 64-bit hashes, computed for many texts at once.

Words are the runs of bytes other than space, tab and the line breaks 0x0A-0x0D, after
lower-casing A-Z.  A text with fewer words than the width gives one shingle of all its
words; a NULL text or one without words gives none.
"""

from __future__ import annotations

import numpy as np

from shoreline.llm.common import slices

BATCH_BYTES = 1 << 18
SEED = np.random.default_rng(20240229)
#: A random value for every byte; capitals share the value of their small letters.
VALUE = SEED.integers(1, 2**63, 256, dtype=np.uint64)
VALUE[65:91] = VALUE[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of ``data``, which must end with a space."""
    raw = np.frombuffer(data, np.uint8)
    space = IS_SPACE[raw]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(VALUE[raw] * powers(BASE, len(raw)), dtype=np.uint64)))
    return start, mix((total[end] - total[start]) * powers(BASE_INVERSE, len(raw) + 1)[start])


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """For each text its distinct shingles, as an ascending array of 64-bit hashes."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    out: list[np.ndarray] = []
    for lo, hi in slices([len(r) + 1 for r in raw], BATCH_BYTES):
        part = raw[lo:hi]
        start, word = _word_hashes(b" ".join(part) + b" ")
        ends = np.searchsorted(start, np.cumsum([len(r) + 1 for r in part]))
        joined = np.zeros(max(0, len(word) - width + 1), np.uint64)
        for j in range(width):
            joined = joined * np.uint64(BASE) + word[j:j + len(joined)]
        joined = mix(joined)
        first = 0
        for end in ends.tolist():
            if end - first >= width:
                out.append(np.unique(joined[first:end - width + 1]))
            elif end > first:
                value = np.array([end - first], np.uint64)
                for w in word[first:end]:
                    value = mix(value * np.uint64(BASE) + w)
                out.append(value)
            else:
                out.append(np.zeros(0, np.uint64))
            first = end
    return out
