"""Hashes of words and character n-grams of UTF-8 text, computed on whole byte arrays.

Arrow hands a batch of texts to Python as one block of bytes. The functions here view
each text as a NumPy array inside that block, so no Python string is made per document
or per word. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
STEP = 0xD1342543DE82EF95
INVERSE_STEP = pow(STEP, -1, 2**64)

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text of an Arrow string column as a view of its UTF-8 bytes; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1 + column.offset)[column.offset:]
    block = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield block[start:end]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _grow_powers(length: int) -> None:
    global _powers, _inverses
    if len(_powers) < length:
        size = 1 << (length - 1).bit_length()
        steps = np.full(size, STEP, np.uint64), np.full(size, INVERSE_STEP, np.uint64)
        for s in steps:
            s[0] = 1
        _powers, _inverses = (np.multiply.accumulate(s) for s in steps)


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of ``text``: equal bytes give equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    _grow_powers(len(text) + 1)
    sums = np.empty(len(text) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers[:len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def runs(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of one non-zero kind per byte."""
    if not len(kinds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, [len(kinds)]))
    wanted = kinds[edges[:-1]] != 0
    return edges[:-1][wanted], edges[1:][wanted]


def word_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of the white-space separated words, with A-Z taken as a-z."""
    starts, ends = runs((~WHITESPACE[text]).view(np.uint8))
    return span_hashes(LOWER[text], starts, ends)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words; fewer words count as one sequence."""
    length = min(length, len(words))
    if not length:
        return words
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = total * MULTIPLIER + words[k:len(words) - length + 1 + k]
    return mix(total)
