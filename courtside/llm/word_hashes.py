"""Words of a text and their hashes as numpy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word; words seen before are looked up."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:  # bounds the memory of a long-running task
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def utf8(column: pa.Array) -> list[bytes]:
    """A text column's values as UTF-8; null becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Doubling: runs of length 1, 2, 4, ... combined by the bits of ``size``.
    total, covered, run, length = None, 0, hashes, 1
    while size:
        if size & 1:
            part = run[covered:covered + n]
            total = part.copy() if total is None else scramble(total * MIX + part)
            covered += length
        size >>= 1
        if size:
            run = scramble(run[:-length] * MIX + run[length:]) if len(run) > length else run[:0]
            length *= 2
    return total


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The whole numbers from each ``low`` to its ``high``, with its index."""
    n = high - low + 1
    index = np.repeat(np.arange(len(low)), n)
    return index, low[index] + np.arange(len(index)) - (np.cumsum(n) - n)[index]
