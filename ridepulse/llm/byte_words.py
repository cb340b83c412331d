"""Words of Arrow text columns as arrays of 64-bit hashes, without a Python object per word.

A word's hash is a polynomial of its bytes modulo 2**64 followed by a mixing
step.  Texts are handled in slices of a few megabytes, so memory does not
depend on the batch; one longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
STEP = 0xD6E8FEB86659FD93

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_values(separators: np.ndarray) -> np.ndarray:
    """Value of each byte in a word's hash: A-Z count as a-z, separators as nothing."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    values[separators] = 0
    return values


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i below ``length``, kept between calls."""
    if len(_powers["up"]) < length:
        size = max(length, SLICE_BYTES * 2)
        for key, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:length], _powers["down"][:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the texts in the bytes) of consecutive rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_starts(separator: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which words start; a text's end also ends its last word."""
    inside = ~separator
    starts = inside.copy()
    starts[1:] &= separator[:-1]
    first = offsets[:-1][offsets[:-1] < len(inside)]
    starts[first] = inside[first]
    return np.flatnonzero(starts)


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of the word at each start; separators up to the next start add nothing."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    return mix(np.add.reduceat(values[data] * up, starts) * down[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; past the end there is nothing."""
    total = np.zeros(len(words), np.uint64)
    for shift in range(min(size, len(words))):
        total[:len(words) - shift] += words[shift:] * np.uint64(pow(STEP, shift, 1 << 64))
    return mix(total)
