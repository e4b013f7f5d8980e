"""64-bit hashes of words and word n-grams, as numpy arrays."""

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into an order-sensitive hash of each pair."""
    return (first ^ (first >> 29)) * _ODD_MULTIPLIER + second


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by repeated doubling.

    The two windows combined in the last step may overlap.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values
