"""Apply a byte-pair encoder once per distinct stretch of text.

Encoders of this family split a text by a pattern and encode each match by
itself. A white-space run and the word after it always lie between two splits,
so texts are cut there, distinct stretches are encoded once per task, and each
document's ids are put together from them. The result is that of encoding the
whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from cartwheel.llm.shingles import span_hashes, text_chunks

#: Distinct stretches a worker remembers before it starts anew.
REMEMBERED = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Last bytes that surely end a character other than white space, given the byte before.
_ASCII_WORD = ~_SPACE & (np.arange(256) < 128)
_ASCII_WORD[28:32] = False
_LEADS_WORD = (np.arange(256) >= 0xC3) & (np.arange(256) < 0xE0)


def cut_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where stretches start: document starts, and white space after a word character."""
    if len(data) == 0:
        return np.empty(0, np.int64)
    starts = np.zeros(len(data), bool)
    word = _ASCII_WORD[data[:-1]]
    word[1:] |= _LEADS_WORD[data[:-2]] & (data[1:-1] >= 128)
    starts[1:] = _SPACE[data[1:]] & word
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


def can_join(stretch: bytes) -> bool:
    """Whether a stretch starts and ends so that others like it may stand before and after it."""
    last = stretch[-1]
    return bool(_SPACE[stretch[0]]) and (32 < last < 128 or (last >= 128 and 0xC3 <= stretch[-2] < 0xE0))


class _Growing:
    """An array that keeps room for more values."""

    def __init__(self, kind: type) -> None:
        self.room, self.size = np.empty(1 << 16, kind), 0

    def extend(self, values: np.ndarray) -> None:
        while self.size + len(values) > len(self.room):
            self.room = np.concatenate([self.room, np.empty_like(self.room)])
        self.room[self.size : self.size + len(values)] = values
        self.size += len(values)


class Ragged:
    """Many short arrays, stored one after another."""

    def __init__(self, kind: type) -> None:
        self.flat, self.starts, self.lengths = _Growing(kind), _Growing(np.int64), _Growing(np.int64)

    def extend(self, lengths: np.ndarray, flat: np.ndarray) -> None:
        self.starts.extend(self.flat.size + np.cumsum(lengths) - lengths)
        self.lengths.extend(lengths)
        self.flat.extend(flat)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of `rows` in a row, and where each starts (with the end of the last)."""
        lengths = self.lengths.room[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts.room[rows] - ends[:-1], lengths)
        at += np.arange(ends[-1])
        return self.flat.room[at], ends


class _HashIndex:
    """Row numbers by 64-bit hash, looked up and added many at a time. At most half of its slots are taken."""

    def __init__(self) -> None:
        self.size = 0
        self._clear(1 << 12)

    def _clear(self, slots: int) -> None:
        self.mask = np.uint64(slots - 1)
        self.keys, self.rows = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of every hash, -1 where there is none."""
        slot = hashes & self.mask
        rows = self.rows[slot]
        open_ = np.flatnonzero((rows >= 0) & (self.keys[slot] != hashes))
        slot = slot[open_]
        while len(open_):
            slot = (slot + np.uint64(1)) & self.mask
            found = self.rows[slot]
            rows[open_] = found
            more = (found >= 0) & (self.keys[slot] != hashes[open_])
            open_, slot = open_[more], slot[more]
        return rows

    def add(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Distinct hashes that are not there yet."""
        self.size += len(hashes)
        if 2 * self.size > len(self.rows):
            taken = self.rows >= 0
            old = self.keys[taken], self.rows[taken]
            self._clear(1 << (2 * self.size - 1).bit_length())
            self._place(*old)
        self._place(hashes, rows)

    def _place(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        slot = hashes & self.mask
        while len(hashes):
            free = self.rows[slot] < 0
            self.rows[slot[free]] = rows[free]
            placed = free & (self.rows[slot] == rows)
            self.keys[slot[placed]] = hashes[placed]
            hashes, rows, slot = hashes[~placed], rows[~placed], (slot[~placed] + np.uint64(1)) & self.mask


class SpanMemory:
    """Remembers what `encode` made of each distinct span of bytes.

    encode: takes spans as bytes and returns (lengths, flat values) for each
        of the `kinds` of arrays that a span turns into.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[tuple[np.ndarray, np.ndarray]]], kinds: tuple[type, ...]) -> None:
        self.encode, self.kinds = encode, kinds
        self._forget(REMEMBERED)

    def _forget(self, room: int) -> None:
        self.index, self.known, self.room = _HashIndex(), 0, room
        self.columns = [Ragged(kind) for kind in self.kinds]

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row in `columns` of every span data[start:end]. A later call may forget earlier rows."""
        hashes = span_hashes(data, starts, ends)
        rows = self.index.find(hashes)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new, where = np.unique(hashes[missing], return_index=True)
            if self.known + len(new) > self.room:
                missing = np.arange(len(hashes))
                new, where = np.unique(hashes, return_index=True)
                self._forget(max(REMEMBERED, len(new)))
            text, where = data.tobytes(), missing[where]
            found = self.encode([text[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)])
            for ragged, (lengths, flat) in zip(self.columns, found, strict=True):
                ragged.extend(lengths, flat)
            self.index.add(new, np.arange(self.known, self.known + len(new), dtype=np.int32))
            self.known += len(new)
            rows[missing] = self.index.find(hashes[missing])
        return rows


class SegmentEncoder(SpanMemory):
    """A memory of the stretches that texts are cut into."""

    def documents(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, row in `columns` of every stretch, first stretch of every document)."""
        for row, data, offsets in text_chunks(column):
            starts = cut_text(data, offsets)
            yield row, self.rows(data, starts, np.append(starts[1:], len(data))[: len(starts)]), np.searchsorted(starts, offsets)
