"""Word shingles of texts as sets of integers, computed with whole-batch array operations."""

from __future__ import annotations

import numpy as np

#: Consecutive words in a shingle.
SHINGLE_WORDS = 5

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240229)
# A random value for every byte, capital letters sharing those of small ones.
_OF_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_OF_BYTE[65:91] = _OF_BYTE[97:123]
_OF_BYTE[_BREAK] = 0
_OF_PLACE = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """Powers of an odd constant, modulo 2^64."""
    steps = np.full(n, _STEP, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 62-bit integers.

    Words are runs without white space, A-Z in lower case. A text with fewer words than a shingle has
    their whole sequence as its one shingle; one without words has an empty set.
    """
    parts = [(text or "").encode() for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8)
    broken = _BREAK[data]
    starts = np.nonzero(broken[:-1] & ~broken[1:])[0] + 1
    if not len(starts):
        return [np.zeros(0, dtype=np.int64) for _ in texts]
    ends = np.nonzero(~broken[:-1] & broken[1:])[0] + 1
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = _OF_BYTE[data[~broken]] * _powers(int(lengths.max()))[place]
    words = mix(np.add.reduceat(values, np.cumsum(lengths) - lengths))
    limits = np.searchsorted(starts, np.cumsum([1] + [len(p) + 1 for p in parts]))
    sequences = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        sequences += words[k:k + len(sequences)] * _OF_PLACE[k]
    hashes = (mix(sequences) >> np.uint64(2)).astype(np.int64)
    out = []
    for first, last in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        n = last - first
        if n >= SHINGLE_WORDS:
            out.append(np.unique(hashes[first:last - SHINGLE_WORDS + 1]))
        elif n:
            short = mix((words[first:last] * _OF_PLACE[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            out.append((short >> np.uint64(2)).astype(np.int64))
        else:
            out.append(np.zeros(0, dtype=np.int64))
    return out
