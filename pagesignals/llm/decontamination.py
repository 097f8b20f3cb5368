r"""Finds benchmark passages in training texts.

Words are ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` with A-Z lower-cased. A window is
``WINDOW`` consecutive words of a benchmark item; a shorter item is one window.
The windows' hashes are sent to all executors, which scan every document once,
compare the words of each hit in full, and return the spans that windows cover.

A benchmark of any size works: it is sent in blocks of at most ``BLOCK_CHARS``
characters, and documents pass the blocks one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesignals.llm import bytewords

WINDOW = 13
BLOCK_CHARS = 8_000_000
#: A document is contaminated when windows cover at least this share of its words, as 1 in ...
COVERED_ONE_IN = 20

_FOUND = {
    "n_words": "bigint",
    "spans": "array<struct<first:bigint,end:bigint,from_char:bigint,to_char:bigint>>",
    "items": "array<string>",
}
_SPANS = pa.list_(pa.struct([(k, pa.int64()) for k in ("first", "end", "from_char", "to_char")]))


class _Windows:
    """The windows of one size: sorted hashes, their items and their words."""

    def __init__(self, size: int) -> None:
        self.size, self.entries = size, []

    def add(self, hashes: np.ndarray, item: str, words: list[bytes]) -> None:
        self.entries += [(int(h), item, b" ".join(words[k : k + self.size])) for k, h in enumerate(hashes)]

    def seal(self) -> None:
        self.entries.sort()
        self.hashes = np.array([h for h, _, _ in self.entries], dtype=np.uint64)
        self.bits = max(16, int(len(self.hashes) * 16).bit_length())
        self.seen = np.zeros(1 << self.bits, dtype=bool)  # rules out most windows with one look
        self.seen[self._slot(self.hashes)] = True

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.bits)

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(index into hashes, index into entries) of equal hashes."""
        likely = np.flatnonzero(self.seen[self._slot(hashes)])
        low = np.searchsorted(self.hashes, hashes[likely], side="left")
        high = np.searchsorted(self.hashes, hashes[likely], side="right")
        for k in np.flatnonzero(high > low):
            for entry in range(low[k], high[k]):
                yield likely[k], entry


def _index(items: list[tuple[str, str]], hasher: bytewords.ByteHasher) -> list[_Windows]:
    by_size: dict[int, _Windows] = {}
    for row, end, words in bytewords.blocks(pa.array([t for _, t in items], pa.string()), bytewords.ALPHANUMERIC):
        hashes = hasher(words.data, words.start, words.end)
        for k in range(end - row):
            a, b = words.first[k], words.first[k + 1]
            if size := min(WINDOW, int(b - a)):
                found = bytewords.windows(hashes[a:b], np.array([0, b - a]), size)[1]
                by_size.setdefault(size, _Windows(size)).add(found, items[row + k][0], [words.text(x) for x in range(a, b)])
    for windows in by_size.values():
        windows.seal()
    return list(by_size.values())


def _spans(hit: np.ndarray, words: bytewords.Words, row: int) -> list[dict]:
    """Runs of hit words of a row, by word and by character."""
    a, b = words.first[row], words.first[row + 1]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]])))
    origin = words.rows[row]
    chars = lambda at: int(np.count_nonzero((words.data[origin:at] & 0xC0) != 0x80))
    return [
        {"first": int(x), "end": int(y), "from_char": chars(words.start[a + x]), "to_char": chars(words.end[a + y - 1])}
        for x, y in edge.reshape(-1, 2)
    ]


def _scan(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what the block of items ``sent`` finds to the columns of :data:`_FOUND`."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = bytewords.ByteHasher()
        index = _index(sent.value, hasher)
        for batch in batches:
            for row, end, words in bytewords.blocks(batch.column("_text"), bytewords.ALPHANUMERIC):
                part = batch.slice(row, end - row)
                hashes = hasher(words.data, words.start, words.end)
                hit, items = np.zeros(len(hashes), dtype=bool), {}
                for windows in index:
                    at, found = bytewords.windows(hashes, words.first, windows.size)
                    for k, entry in windows.hits(found):
                        first = at[k]
                        _, item, text = windows.entries[entry]
                        if b" ".join(words.text(x) for x in range(first, first + windows.size)) == text:
                            hit[first : first + windows.size] = True
                            items.setdefault(int(np.searchsorted(words.first, first, side="right")) - 1, set()).add(item)
                spans, names = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for k in items:
                    a = words.first[k]
                    for s in spans[k] or ():
                        hit[a + s["first"] : a + s["end"]] = True
                    spans[k] = _spans(hit, words, k)
                    names[k] = sorted({*(names[k] or ()), *items[k]})
                columns = {name: part.column(name) for name in part.schema.names}
                columns |= {
                    "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "spans": pa.array([s or [] for s in spans], _SPANS),
                    "items": pa.array([n or [] for n in names], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return scan


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    block, chars = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((item or "", text))
        chars += len(text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The input rows as column ``row``, with n_words, spans and items.

    ``spans`` are the disjoint runs of words that benchmark windows cover, in
    order, as word and character positions (end exclusive); ``items`` are the
    identifiers of the items with a window in the text. Null texts have no words.
    An empty benchmark, or items without words, match nothing.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[text_col].alias("_text"))
    rows = rows.withColumns({name: F.lit(None).cast(kind) for name, kind in _FOUND.items()})
    schema = rows.schema
    for block in _blocks(benchmark, item_id, item_text):
        rows = rows.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(block)), schema)
    return rows.drop("_text")


def n_hit(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def is_contaminated(spans: Column, n_words: Column) -> Column:
    return (n_hit(spans) > 0) & (COVERED_ONE_IN * n_hit(spans) >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows that are not contaminated, unchanged."""
    found = find_contamination(docs, benchmark, text_col)
    return found.where(~is_contaminated(F.col("spans"), F.col("n_words"))).select("row.*")


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without its covered spans; a null text stays null."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["to_char"]))
    ends = F.concat(F.transform(spans, lambda s: s["from_char"]), F.array(F.length(text).cast("long")))
    gaps = F.zip_with(starts, ends, lambda a, b: text.substr((a + 1).cast("int"), (b - a).cast("int")))
    return F.array_join(gaps, "")
