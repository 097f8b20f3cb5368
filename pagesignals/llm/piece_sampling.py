"""Sampled segmentations of texts into SentencePiece pieces.

All ways to cut a chunk of text into pieces form a lattice. Going forward, each
position gets the total weight of the ways to reach it; going backward from the
end, pieces are drawn in proportion to those weights. The draws depend on the
row's key and the chunk's place alone, so a rerun gives the same pieces.

The lattice runs over bytes. A byte that no piece covers has its own fallback
piece, so every text can be encoded, and the pieces' bytes give it back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesignals.llm import bytewords, chunks

#: Pieces are weighted by rank ** -SHARPNESS; a higher value draws fewer, more usual pieces.
SHARPNESS = 1.5
#: Bytes of distinct chunks whose lattice is held at once.
PART = 1 << 17
_FALLBACK = -40.0  # log weight of a fallback byte
_SPACE = "▁".encode()


class Pieces:
    """The vocabulary as hash tables by length, and as bytes by id."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes, by_size = [b""] * read.get_piece_size(), {}
        self.fallback = np.zeros(256, dtype=np.int32)
        for k in range(len(self.bytes)):
            piece = read.id_to_piece(k)
            if read.is_byte(k):
                self.bytes[k] = bytes([int(piece[3:5], 16)])
                self.fallback[int(piece[3:5], 16)] = k
            elif not (read.is_control(k) or read.is_unknown(k) or read.is_unused(k)):
                self.bytes[k] = piece.encode().replace(_SPACE, b" ")
                by_size.setdefault(len(self.bytes[k]), []).append(k)
        self.hasher, self.tables = bytewords.ByteHasher(), {}
        for size, ids in by_size.items():
            data = np.frombuffer(b"".join(self.bytes[k] for k in ids), dtype=np.uint8)
            at = np.arange(len(ids)) * size
            hashes = self.hasher(data, at, at + size)
            order = np.argsort(hashes)
            seen = np.zeros(1 << 20, dtype=bool)
            seen[hashes >> np.uint64(44)] = True
            self.tables[size] = hashes[order], np.array(ids, dtype=np.int32)[order], seen
        self.sizes = np.array([len(b) for b in self.bytes])
        self.flat = np.frombuffer(b"".join(self.bytes), dtype=np.uint8)
        # Pieces are listed from the most to the least usual one.
        self.weights = (-SHARPNESS * np.log(np.arange(len(self.bytes)) + 1.0)).astype(np.float32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return chunks.gathered(self.flat, (np.cumsum(self.sizes) - self.sizes)[ids], self.sizes[ids])

    def lattice(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte and length: the piece that ends there, and the probability of it or a shorter one.

        Lengths reach to that of the longest piece that the data holds.
        """
        held = {}
        room = np.arange(len(data)) - np.repeat(start, end - start) + 1  # bytes of the chunk up to here
        for size, (hashes, names, seen) in self.tables.items():
            last = np.flatnonzero(room >= size)
            found = self.hasher(data, last - size + 1, last + 1)
            likely = np.flatnonzero(seen[found >> np.uint64(44)])
            place = np.minimum(np.searchsorted(hashes, found[likely]), len(hashes) - 1)
            hit = hashes[place] == found[likely]
            if hit.any():
                held[size] = last[likely[hit]], names[place[hit]]
        longest = max(held, default=1)
        ids = np.full((len(data), longest), -1, dtype=np.int32)
        weights = np.full((len(data), longest), -np.inf, dtype=np.float32)
        for size, (last, names) in held.items():
            ids[last, size - 1], weights[last, size - 1] = names, self.weights[names]
        alone = ids[:, 0] < 0
        ids[alone, 0], weights[alone, 0] = self.fallback[data[alone]], _FALLBACK

        longest_first = np.argsort(start - end, kind="stable")
        starts, lengths = start[longest_first], (end - start)[longest_first]
        total = np.zeros(len(data))
        for p in range(int(lengths[0]) if len(lengths) else 0):
            at = starts[: np.searchsorted(-lengths, -p, side="left")] + p
            reach = min(longest, p + 1)
            before = np.stack([total[at - n] if n <= p else np.zeros(len(at)) for n in range(1, reach + 1)], axis=1)
            ways = before + weights[at, :reach]
            top = ways.max(axis=1)
            share = np.cumsum(np.exp(ways - top[:, None]), axis=1)
            total[at] = top + np.log(share[:, -1])
            weights[at, :reach] = share / share[:, -1:]
            weights[at, reach:] = 1
        return ids, weights

    def sample(self, distinct: pa.Array, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all places, one after the other, and their number for each place.

        The lattice takes far more room than the chunks, so it is made for ``PART`` bytes of them at a time.
        """
        end = np.cumsum(pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64))
        data = np.frombuffer(b"".join(distinct.to_pylist()), dtype=np.uint8)
        start = np.concatenate([[0], end])[:-1].astype(np.int64)
        by_chunk, drawn = np.argsort(places, kind="stable"), []
        count = np.zeros(len(places), dtype=np.int64)
        first = 0
        while first < len(end):
            stop = max(first + 1, int(np.searchsorted(end, start[first] + PART, side="right")))
            active = by_chunk[slice(*np.searchsorted(places, [first, stop], sorter=by_chunk))]
            drawn += self._draw(data[start[first] : end[stop - 1]], start[first:stop] - start[first], end[first:stop] - start[first],
                                places - first, active, seeds[active], count)
            first = stop
        out, stop = np.empty(int(count.sum()), dtype=np.int32), np.cumsum(count)
        for step, where, pieces in drawn:
            out[stop[where] - 1 - step] = pieces
        return out, count

    def _draw(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, places: np.ndarray, active: np.ndarray, seeds: np.ndarray,
              count: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(steps from the end, places, their pieces there) for the places ``active``; adds to their ``count``."""
        ids, share = self.lattice(data, start, end)
        at, step = end[places[active]] - 1, 0
        while len(active):
            seeds = bytewords.mix(seeds + np.uint64(1))
            chance = ((seeds >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32((1 - 1e-5) / (1 << 24))
            size = (share[at] < chance[:, None]).sum(axis=1)
            yield step, active, ids[at, size]
            count[active] += 1
            at = at - size - 1
            more = at >= start[places[active]]
            active, at, seeds, step = active[more], at[more], seeds[more], step + 1


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_pieces, pieces and lossless.

    ``lossless`` tells that the pieces were decoded and gave the text back. Null and
    empty texts have no pieces. Rows with the same identifier and text get the same
    pieces; a null identifier counts as 0.
    """
    with open(model_file, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: below 1 MB

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(sent.value)
        for batch in batches:
            keys = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for row, end, distinct, places, first in chunks.blocks(batch.column(1), prefix=b" "):
                owner = np.repeat(np.arange(row, end), np.diff(first))
                within = np.arange(len(places)) - np.repeat(first[:-1], np.diff(first))
                seeds = bytewords.mix(bytewords.mix(keys[owner] + np.uint64(seed)) + within.astype(np.uint64))
                ids, count = pieces.sample(distinct, places, seeds)
                ends = np.concatenate([[0], np.cumsum(count)])[first]
                texts, decoded = batch.column(1).slice(row, end - row), [pieces.decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
                same = [d[1:].tobytes() == (t or "").encode() for d, t in zip(decoded, texts.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids)), pa.array(same)],
                    names=[id_col, "n_pieces", "pieces", "lossless"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(sampled, f"`{id_col}` long, n_pieces long, pieces array<int>, lossless boolean")
