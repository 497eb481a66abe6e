"""Hashes of runs of words, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from .arrays import sum_runs

_SPACES = bytes(0x20 if b in b" \t\n\v\f\r" else b for b in range(256))


def word_hashes(texts: list[bytes], key: str = "word-hash-key-01") -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word between ASCII white space, and the number of words of each text."""
    split = pc.split_pattern(pa.array([t.translate(_SPACES) for t in texts], pa.large_binary()), b" ")
    parts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.list_flatten(split).dictionary_encode()
    words = coded.dictionary.to_pylist()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    filled = np.array([len(w) > 0 for w in words], bool)[codes] if len(words) else np.zeros(0, bool)
    values = pd.util.hash_array(np.array(words, dtype=object), hash_key=key, categorize=False) if len(words) else np.zeros(0, np.uint64)
    return values[codes[filled]], sum_runs(filled, parts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` values, by the position where it starts.

    Runs are hashed as polynomials, so each costs the same whatever its size. Runs that cross from
    one text into the next are included; the caller leaves them out.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    factor, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    power = np.full(len(words), factor, np.uint64)
    back = np.full(len(words) - size + 1, inverse, np.uint64)
    power[0] = back[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words) * np.cumprod(power, dtype=np.uint64), dtype=np.uint64)])
    return mixed((total[size:] - total[:-size]) * np.cumprod(back, dtype=np.uint64))


def least_of_runs(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each `size` neighbouring values."""
    width, least = 1, values
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(values) - size + 1], least[size - width :])
