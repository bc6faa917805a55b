"""Hash functions for symbol n-grams and word shingles."""

from itertools import repeat

import numpy as np
import xxhash

_SEED = 42
# Odd 64-bit constants with well-mixed bits.
_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMBINE_MULTIPLIER = 0xBF58476D1CE4E5B9


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` symbols. The high bits are the best mixed.

    Each pass combines neighbouring hashes to cover windows up to twice as wide, so few passes are needed.
    """
    hashes = (symbols + np.uint64(1)) * _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        combined = hashes[:-step] * np.uint64(
            (_COMBINE_MULTIPLIER * (2 * width + 1)) % 2**64 | 3
        )
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lower_case_words(data: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return data.lower().split()


def shingle_hashes(data: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined word shingle.

    A text with fewer than ``shingle_size`` words yields a single shingle, or none if it has no words.
    """
    words = lower_case_words(data)
    shingle_size = min(shingle_size, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
