"""Hashed word shingles of texts."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WIDTH = 5


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of ``text``, with A to Z in lower case.

    Words are runs of characters other than space and the control characters 9 to 13.
    """
    # Lower-casing and splitting bytes touches exactly those ASCII characters.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hash of every run of ``width`` words; of the whole text if it is shorter."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i]
    return mix(total)
