"""Texts as sequences of distinct chunks, for work that is done once per chunk.

A chunk begins at a space that follows a character other than a blank, and reaches
to the next such space. Neither tokenizer used here joins characters across
that border, so a text's tokens are those of its chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 4 << 20
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True
_ALPHANUMERIC = np.zeros(256, dtype=bool)
_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def blocks(texts: pa.Array, prefix: bytes = b"", size: int = BLOCK, signs: bytes = b"") -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray]]:
    """(first row, end row, distinct chunks, chunk number of each place, first place of each row).

    Blocks hold about ``size`` bytes; a longer text is a block of its own. Nulls
    count as empty. ``prefix`` is put before each text that isn't empty. One of the
    ``signs`` that ends a chunk, after an ASCII letter or digit, is a chunk of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if prefix:
        wide = lambda value: pa.scalar(value, pa.large_binary())
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), wide(b""), pc.binary_join_element_wise(wide(prefix), texts, wide(b"")))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = min(len(texts), max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1))
        data, rows = raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        cut = data == 0x20
        cut[1:] &= ~BLANK[data[:-1]]
        cut[rows[:-1][rows[1:] > rows[:-1]]] = True
        start = np.flatnonzero(cut)
        if signs and len(start):
            last = np.append(start[1:], len(data)) - 1
            last = last[np.isin(data[last], list(signs))]
            cut[last[_ALPHANUMERIC[data[last - 1]]]] = True
            start = np.flatnonzero(cut)
        places = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.append(start, len(data)).astype(np.int64)), pa.py_buffer(data)])
        coded = places.dictionary_encode()
        yield row, end, coded.dictionary, coded.indices.to_numpy(), np.searchsorted(start, rows)
        row = end


def gathered(flat: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """flat[first[k] : first[k] + count[k]] for all k, one after the other."""
    ends = np.cumsum(count)
    small = np.int32 if len(flat) + (ends[-1] if len(ends) else 0) < 1 << 31 else np.int64
    at = np.repeat((first - ends + count).astype(small), count)
    at += np.arange(len(at), dtype=small)
    return flat[at]
