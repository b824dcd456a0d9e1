"""Words of UTF-8 texts and 64-bit hashes of runs of words.

Texts travel as bytes: splitting and lower-casing bytes touches ASCII only,
which is what the word rules of this package ask for, and is several times
faster than working on decoded strings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None, lower: bool = False) -> list[bytes]:
    """Runs of bytes other than space and 0x09-0x0D; none for a null text."""
    if not text:
        return []
    return (text.lower() if lower else text).split()


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums and low bits are evenly spread."""
    v = values ^ (values >> np.uint64(31))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    return v ^ (v >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    cells = np.empty(len(words), dtype=object)
    cells[:] = words
    return pd.util.hash_array(cells, categorize=False)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _BASE
        total += hashes[k : k + n]
    return mix(total)
