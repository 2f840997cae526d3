"""Word and n-gram hashes of whole Arrow text columns.

Words are maximal runs of bytes other than space and the control characters
0x09-0x0D, with A-Z lower-cased. All words of many documents are hashed at
once from their shared byte buffer, so the cost per word is a few array
operations and no string is built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer document is hashed alone.
CHUNK_BYTES = 1 << 19
#: Spans of more bytes are digested one by one: the running sums cannot tell some texts of repeating patterns apart.
LONG_SPAN = 64

_rng = np.random.default_rng(20240229)
#: Random values of the bytes; in the second table capital letters have those of the small ones.
EXACT_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUES = EXACT_VALUES.copy()
LOWER_VALUES[65:91] = EXACT_VALUES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_POWER_TABLE = _PowerTable()


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, document offsets) for runs of rows of about CHUNK_BYTES; null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) bytes of every word, and for each document the index of its first word."""
    if len(data) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    change = inside[1:] != inside[:-1]
    # A document border cuts a run of word bytes that continues across it.
    borders = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    borders = borders[inside[borders] & inside[borders + 1]]
    edges = np.flatnonzero(change)
    if len(borders):
        edges = np.sort(np.concatenate([edges, borders, borders]))
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


class SpanHashes:
    """64-bit hashes of any spans of one text, from running sums that are computed once."""

    def __init__(self, data: np.ndarray, values: np.ndarray = EXACT_VALUES) -> None:
        self.data, self.lowers = data, values is LOWER_VALUES
        up, self.down = _POWER_TABLE.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(values[data], up[: len(data)], out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes data[start:end] of every span."""
        hashes = mix((self.sums[ends] - self.sums[starts]) * self.down[starts])
        for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
            text = self.data[starts[i] : ends[i]].tobytes()
            hashes[i] = int.from_bytes(hashlib.blake2b(text.lower() if self.lowers else text, digest_size=8).digest(), "little")
        return hashes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT_VALUES) -> np.ndarray:
    """A 64-bit hash of the bytes data[start:end] of every span."""
    return SpanHashes(data, values)(starts, ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each document the index of its first word."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends, LOWER_VALUES), first


def shingle_sets(column: pa.Array, n: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its n-word shingles) for every row.

    A row of fewer than n words has its whole word sequence as its one
    shingle; a row without words has none.
    """
    for row, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets)
        grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            grams += words[k : k + len(grams)] * _PLACES[k]
        grams = mix(grams)
        for i in range(len(offsets) - 1):
            a, b = first[i], first[i + 1]
            if b - a >= n:
                own = np.sort(grams[a : b - n + 1])
                if len(own) > 1:
                    keep = np.empty(len(own), bool)
                    keep[0] = True
                    np.not_equal(own[1:], own[:-1], out=keep[1:])
                    own = own[keep]
            elif b > a:
                own = mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                own = words[:0]
            yield row + i, own
