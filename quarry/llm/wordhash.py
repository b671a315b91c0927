"""Hashes of words and word n-grams for many texts at once.

A word is a run of ASCII letters, digits and non-ASCII characters; everything
else separates words. Letters are lower-cased first. Each word is a polynomial
over its bytes modulo 2**64, taken as a difference of prefix sums, so that no
Python code runs per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CHUNK = 1 << 20  # bytes hashed at once; bounds the working memory
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_TABLE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""

    def series(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _hash_buffer(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and word starts of a buffer that ends with a space."""
    data = np.frombuffer(buffer, np.uint8)
    edges = np.flatnonzero(np.diff(data != 0x20, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    size = CHUNK
    while size < len(data):
        size *= 2
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text begins in them.

    The second array has one more entry than there are texts. An empty text
    has no words.
    """
    encoded = [t.lower().encode("utf-8", "surrogatepass").translate(_TABLE) for t in texts]
    bounds = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    buffer = b" ".join([*encoded, b""])
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(buffer):
        end = buffer.find(b" ", min(at + CHUNK // 2, len(buffer) - 1)) + 1
        found, begins = _hash_buffer(buffer[at:end])
        hashes.append(found)
        starts.append(begins + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; the run at i starts with word i."""
    count = max(0, len(words) - n + 1)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = mix(total ^ words[k : k + count])
    return total
