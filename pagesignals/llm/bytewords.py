"""Words of a UTF-8 text column, found and hashed on the bytes of Arrow batches.

A word character is one byte class: the separators that the callers use are
all ASCII, and every byte of a longer UTF-8 sequence is 0x80 or more, so
working on bytes gives the same words as working on characters. Letters A-Z
count as a-z; other letters keep their case.

Rows are handled in blocks of about ``BLOCK`` bytes of text. A row longer than
that forms a block of its own, so no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Runs of anything but blanks: ``[^\x20\x09-\x0D]+``.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: Letters, digits and all non-ASCII characters: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``
#: after A-Z were lower-cased.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BYTE = 0x9E3779B97F4A7C15  # odd multipliers of the polynomial hashes
_WORD = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of consecutive rows; ``first[r]:first[r + 1]`` are those of row r."""

    data: np.ndarray  # bytes of the rows, A-Z lower-cased
    start: np.ndarray  # of each word in data
    end: np.ndarray
    first: np.ndarray
    rows: np.ndarray  # where each row begins in data, and where the last one ends

    def text(self, k: int) -> bytes:
        return self.data[self.start[k] : self.end[k]].tobytes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(32)
    return h


def blocks(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, their words) for consecutive rows; nulls have no words."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, _words(_LOWER[raw[offsets[row] : offsets[end]]], offsets[row : end + 1] - offsets[row], word_bytes)
        row = end


def _words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False  # a word ends where its row ends
    after[offsets[1:][full] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(data, start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets), offsets)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class ByteHasher:
    """64-bit hashes of byte ranges; equal bytes have equal hashes in every process."""

    def __init__(self) -> None:
        self._grow(BLOCK + 1)

    def _grow(self, n: int) -> None:
        self._up = _powers(n, _BYTE)
        self._down = _powers(n, pow(_BYTE, -1, 1 << 64))

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end], for ranges in ascending order."""
        out = np.empty(len(start), dtype=np.uint64)
        k = 0
        while k < len(start):
            origin = start[k]
            stop = max(k + 1, int(np.searchsorted(end, origin + BLOCK, side="right")))
            a, b = start[k:stop] - origin, end[k:stop] - origin
            n = int(b.max())
            if n >= len(self._up):
                self._grow(n + 1)
            total = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum((data[origin : origin + n].astype(np.uint64) + np.uint64(1)) * self._up[:n], out=total[1:])
            out[k:stop] = mix((total[b] - total[a]) * self._down[a])
            k = stop
        return out


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of ``size`` words that lie within one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    h = hashes[:n].copy()
    for k in range(1, size):
        h *= _WORD
        h += hashes[k : n + k]
    whole = np.ones(n, dtype=bool)
    for k in range(1, size):  # a run that starts fewer than size words before a row's end would cross it
        cut = first[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(whole)
    return at, mix(h[at] + np.uint64(size))
