"""Hashes of word runs for whole Arrow batches, computed with numpy on the UTF-8 bytes.

Words are separated by spaces, tabs and line ends, and the letters A to Z count as lower case. A word's
hash is a difference of prefix sums over the bytes, so the cost doesn't depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document is hashed by itself.
SLICE_BYTES = 2 << 20
#: The same for token sets, whose hashes take up to fifty times the room of the text while they are made.
SET_BYTES = 256 << 10
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well spread 64-bit values, another permutation for each seed."""
    x = values ^ np.uint64(seed * 0xD1B54A32D192ED03 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2**64; only tables for texts of common length are kept."""
    make = _powers if count <= 2 * SLICE_BYTES else _powers.__wrapped__
    return make(base, max(8, 1 << count.bit_length()))[:count]


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a string column as (first row, bytes, offsets), a few megabytes at a time."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words(NamedTuple):
    """The words of some texts in order."""

    hashes: np.ndarray
    first: np.ndarray  # for each text the index of its first word, and the number of all words
    starts: np.ndarray  # bytes
    stops: np.ndarray


def byte_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Prefix sums whose differences, times a power of the inverse base, are hashes of substrings."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _LETTERS)[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = byte_sums(data, fold_case=True)
    hashes = mixed((sums[stops] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, stops)


def merged(ranges: np.ndarray) -> np.ndarray:
    """Rows of (begin, end), sorted, with those that touch or overlap made one."""
    ranges = ranges[np.lexsort((ranges[:, 1], ranges[:, 0]))]
    ends = np.maximum.accumulate(ranges[:, 1])
    first = np.flatnonzero(np.append(True, ranges[1:, 0] > ends[:-1])) if len(ranges) else np.zeros(0, np.int64)
    return np.column_stack([ranges[first, 0], ends[np.append(first[1:], len(ranges)) - 1]]) if len(ranges) else ranges


def without(data: bytes, ranges: np.ndarray) -> bytes:
    """``data`` without the bytes in ``ranges``, which are merged."""
    edges = [0, *(int(x) for x in ranges.ravel()), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The set of hashed ``width``-word runs of each text, sorted.

    A text with fewer words has one run of all its words; a text without words has an empty set.
    """
    spread = powers(0xA0761D6478BD642F, width)
    for _, data, offsets in text_slices(column, SET_BYTES):
        words, first, _, _ = split_words(data, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * spread[k]
        runs = mixed(runs)
        for begin, end in zip(first[:-1], first[1:], strict=True):
            if end - begin >= width:
                own = np.sort(runs[begin : end - width + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            else:
                short = words[begin:end] * spread[: end - begin]
                yield mixed(short.sum(keepdims=True, dtype=np.uint64), int(end - begin)) if end > begin else short
