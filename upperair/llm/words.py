"""Word and shingle hashes of many texts at once, as numpy arrays.

A word is a run of characters other than the six ASCII blanks (space and
U+0009 to U+000D); A-Z count as a-z. All of these are single bytes in UTF-8, so
texts are read as bytes and a word's hash comes from prefix sums over them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_CODE = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODE[65:91] = _CODE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, CHUNK_BYTES + 1), _powers(_BASE_INVERSE, CHUNK_BYTES + 1)


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of at most ``limit`` bytes together; a longer text is alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) + 1 > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text where its words start (one more entry at the end)."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    n = len(data)
    blank = BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2] + 1, edges[1::2]
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
    sums = _CODE[data]
    sums *= up[:n]
    np.add.accumulate(sums, out=sums)
    hashes = mix((sums[ends] - sums[starts - 1]) * down[starts])
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, borders)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs of ``size``; a shorter text is one run."""
    if not len(words):
        return words
    n = min(size, len(words))
    out = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        out *= _SHINGLE_BASE
        out += words[i : len(words) - n + 1 + i]
    return np.unique(mix(out + np.uint64(n)))
