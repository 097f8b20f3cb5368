"""Token ids of a corpus in compact binary files.

Documents lie in ascending order of their identifiers. A file holds the ids of
consecutive documents as patched frame-of-reference blocks: of each ``BLOCK`` ids
the minimum is subtracted, and the rest is packed at the width that
``PERCENTILE`` percent of them fit. Larger ones stand in the block's exception list.

Layout, little-endian: ``MAGIC``; numbers of documents, ids and blocks (int64);
for each document its identifier, a null flag (uint8) and its number of ids; start of each
block from the file's begin, and the end of the last one (int64); the blocks. A
block has its minimum (uint32), width (uint8) and number of exceptions (uint32),
the packed ids, and the exceptions' places and full differences (uint32 each).
"""

from __future__ import annotations

import functools
import itertools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesignals.llm import chunks
from pagesignals.llm.storage import scratch_path

MAGIC, BLOCK, PERCENTILE = b"TOKENID1", 4096, 95
#: Bytes of text whose distinct chunks are encoded together.
TEXT_BLOCK = 2 << 20
#: Words whose ids a worker process keeps for later blocks.
REMEMBERED = 1 << 19
#: Ids after which a task begins another file.
FILE_IDS = 1 << 21
_HEAD = struct.Struct("<IBI")
#: Blanks beyond ASCII, next to which a text isn't cut into chunks.
_OTHER_BLANKS = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def pack(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.percentile(rest, PERCENTILE, method="higher")).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=np.int64)
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return b"".join([_HEAD.pack(low, width, len(over)), np.packbits(bits).tobytes(), over.astype("<u4").tobytes(), rest[over].astype("<u4").tobytes()])


def unpack(data: bytes, n: int) -> np.ndarray:
    low, width, over = _HEAD.unpack_from(data)
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, _HEAD.size), count=n * width).reshape(n, width)
    padded = np.zeros((n, 32), dtype=np.uint8)
    padded[:, :width] = bits
    rest = np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel().copy()
    places, values = np.frombuffer(data, "<u4", 2 * over, _HEAD.size + size).reshape(2, over)
    rest[places] = values
    return rest + np.uint32(low)


def to_bytes(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    packed = [pack(ids[k : k + BLOCK]) for k in range(0, len(ids), BLOCK)]
    names = np.array([x or 0 for x in doc_ids], dtype="<i8").tobytes() + np.array([x is None for x in doc_ids], dtype=np.uint8).tobytes()
    begin = len(MAGIC) + 24 + len(names) + 8 * len(counts) + 8 * (len(packed) + 1)
    starts = begin + np.cumsum([0, *map(len, packed)])
    return b"".join([MAGIC, struct.pack("<3q", len(counts), len(ids), len(packed)), names, counts.astype("<i8").tobytes(), starts.astype("<i8").tobytes(), *packed])


def from_bytes(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Identifiers, numbers of ids, and all ids of a file."""
    docs, total, blocks = struct.unpack_from("<3q", data, len(MAGIC))
    at = len(MAGIC) + 24
    names, null = np.frombuffer(data, "<i8", docs, at), np.frombuffer(data, np.uint8, docs, at + 8 * docs)
    counts = np.frombuffer(data, "<i8", docs, at + 9 * docs)
    starts = np.frombuffer(data, "<i8", blocks + 1, at + 17 * docs)
    parts = [unpack(data[starts[k] : starts[k + 1]], min(BLOCK, total - k * BLOCK)) for k in range(blocks)]
    return [None if n else int(x) for x, n in zip(names, null, strict=True)], counts, np.concatenate([*parts, np.zeros(0, np.uint32)])


@functools.lru_cache(1)
def token_lengths(tokenizer) -> np.ndarray:
    """Bytes of each token: byte-level vocabularies write each byte as one character."""
    out = np.zeros(max(tokenizer.get_vocab().values()) + 1, dtype=np.int64)
    for token, k in tokenizer.get_vocab().items():
        out[k] = len(token)
    return out


class Words:
    """Ids of the words met so far, so that a word that comes back isn't merged again.

    Holds at most ``REMEMBERED`` words beside those of the present block.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.lengths = tokenizer, token_lengths(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids, self.begin, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def encode(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and for each chunk where its own begin and how many there are."""
        if len(self.known) > REMEMBERED:
            self.forget()
        found = pc.index_in(distinct, value_set=self.known)
        unknown = found.is_null()
        words, codes = distinct.filter(unknown), found.fill_null(0).to_numpy().copy()
        codes[unknown.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(words))
        ids, begin, sizes = _encode_words(self.tokenizer, words, self.lengths)
        self.known = pa.concat_arrays([self.known, words])
        self.begin = np.append(self.begin, (begin + len(self.ids)).astype(np.int32))
        self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes.astype(np.int32))
        return self.ids, self.begin[codes], self.sizes[codes]


def _encode_words(tokenizer, words: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :meth:`Words.encode`, for words that are not known yet.

    Words are put together for each call, and told apart by their bytes afterwards.
    Those that don't begin with a space could join their neighbour, so they go alone.
    """
    edges = np.cumsum(np.append(0, pc.binary_length(words).to_numpy()))
    data = np.frombuffer(b"".join(words.to_pylist()), dtype=np.uint8)
    joins = (data[edges[:-1]] == 0x20) & ~chunks.BLANK[data[edges[1:] - 1]]
    together, alone = words.filter(pa.array(joins)), words.filter(pa.array(~joins)).to_pylist()
    texts = [b"".join(together[k : k + 2000].to_pylist()) for k in range(0, len(together), 2000)] + alone
    parts = []
    for at in range(0, len(texts), 32):
        encoded = tokenizer.encode_batch_fast([text.decode() for text in texts[at : at + 32]], add_special_tokens=False)
        parts += [np.array(found.ids, dtype=np.uint32) for found in encoded]
    ids, own = np.concatenate([*parts, np.zeros(0, np.uint32)]), [len(p) for p in parts[len(parts) - len(alone) :]]
    reached = np.cumsum(lengths[ids[: len(ids) - sum(own)]])
    ends = np.searchsorted(reached, np.cumsum(pc.binary_length(together).to_numpy())) + 1
    sizes, begin = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
    sizes[joins], sizes[~joins] = np.diff(ends, prepend=0), own
    order = np.argsort(~joins, kind="stable")  # as in ids
    begin[order] = np.cumsum(sizes[order]) - sizes[order]
    return ids, begin, sizes


@functools.lru_cache(1)
def loaded(definition: str) -> Words:
    """Kept by a worker process for its next tasks."""
    from tokenizers import Tokenizer

    return Words(Tokenizer.from_str(definition))


def encode(words: Words, texts: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, numbers of ids, ids) with ``end_id`` after each text.

    Each distinct word is encoded once, as long as it is remembered. The tokenizer always
    parts a sign from the letter or digit before it, so words are the same with and without one.
    """
    odd = set(np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _OTHER_BLANKS), False).to_numpy(zero_copy_only=False)))
    for row, end, distinct, places, first in chunks.blocks(texts, size=TEXT_BLOCK, signs=b".,;:!?"):
        flat, begin, sizes = words.encode(distinct)
        flat, begin, sizes = np.append(flat, np.uint32(end_id)), np.append(begin, len(flat)), np.append(sizes, 1)
        marked = np.insert(places, first[1:], len(sizes) - 1)
        count = sizes[marked]
        ids, ends = chunks.gathered(flat, begin[marked], count), np.cumsum(count)[first[1:] + np.arange(end - row)]
        counts = np.diff(ends, prepend=0)
        if whole := sorted(k - row for k in odd if row <= k < end):
            parts = np.split(ids, ends[:-1])
            for k in whole:
                parts[k] = np.array([*words.tokenizer.encode(texts[int(row + k)].as_py(), add_special_tokens=False).ids, end_id], dtype=np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        yield row, end, counts, ids


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes all texts' ids into ``folder`` and returns one row per task: name, n_tokens and start.

    ``start`` counts the ids of all tasks before. File names begin with the name of
    their task's attempt, and end with the number of ids that it wrote before. Files of
    lost attempts are not in the result. Null and empty texts have the end id only,
    repeated rows stay, and an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: a few MB

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = loaded(sent.value)
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        attempt, done, waiting = f"{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}", 0, []

        def save() -> int:
            names, counts, ids = zip(*waiting, strict=True)
            with store.open_output_stream(f"{path}/{attempt}.{done}.tokens") as out:
                out.write(to_bytes([x for some in names for x in some], np.concatenate(counts), np.concatenate(ids)))
            waiting.clear()
            return sum(map(len, ids))

        for batch in batches:
            for row, end, counts, ids in encode(words, batch.column(1), end_id):
                waiting.append((batch.column(0).slice(row, end - row).to_pylist(), counts, ids))
                if sum(len(ids) for _, _, ids in waiting) >= FILE_IDS:
                    done += save()
        if waiting:
            done += save()
        if done:
            yield pa.RecordBatch.from_pydict({"name": [attempt], "n_tokens": [done]})

    rows = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    files = sorted(rows.mapInArrow(write, "name string, n_tokens long").collect())  # a row per task
    starts = np.cumsum([0, *(f["n_tokens"] for f in files)]).tolist()
    return docs.sparkSession.createDataFrame(
        [(f["name"], f["n_tokens"], s) for f, s in zip(files, starts, strict=False)], "name string, n_tokens long, start long")


def read_token_files(tasks: DataFrame, folder: str) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                names, counts, ids = from_bytes(content.as_py())
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[e - n : e].astype("<u4").tobytes()) for e, n in zip(ends, counts, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(names, pa.int64()), "start": pa.array(start + ends - counts, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    if tasks.isEmpty():
        return tasks.sparkSession.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    name = F.split(F.element_at(F.split("path", "/"), -1), "[.]")
    contents = tasks.sparkSession.read.format("binaryFile").load(folder).select(name[0].alias("name"), name[1].cast("long").alias("before"), "content")
    return contents.join(F.broadcast(tasks), "name").select(F.col("start") + F.col("before"), "content").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the token files of ``docs`` below the checkpoint folder and reads them back."""
    folder = scratch_path(docs.sparkSession, "tokens")
    folder = folder if ":" in folder else f"file://{os.path.abspath(folder)}"
    return read_token_files(write_token_files(docs, tokenizer_file, folder, end_id), folder)
