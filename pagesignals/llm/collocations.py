"""Phrases that occur more often than their parts suggest, mined set by set.

The occurrences of all words that are frequent in their language form the first relation:
for each text the group (language and word) at each position, in order. Joining a
relation with itself at the next position gives the occurrences of phrases one word longer.
They are counted, and only those of frequent phrases are stored as the next relation.

Occurrences never leave their partition. What moves are counts per phrase. Which groups are
frequent reaches the tasks as a bitmap of fixed size; it may let others pass, which
are then counted and found to be rare.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesignals.llm import bytewords
from pagesignals.llm.storage import stored

_ENDS = np.zeros(256, dtype=bool)  # of a piece: [.,;:!?\x0A-\x0D]
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_ENDS
_WORD[[0x20, 0x09]] = False

#: Bits of the bitmap of frequent groups at any input size: 8 MB.
BITS = 1 << 26
_BUCKET = 1 << 15  # bits that Spark's bitmaps hold
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _frequent(spark, groups: DataFrame) -> Broadcast:
    slot = F.pmod("group", F.lit(BITS))
    rows = groups.select((slot / _BUCKET).cast("int").alias("bucket"), (slot % _BUCKET).alias("bit")).groupBy("bucket").agg(
        F.bitmap_construct_agg("bit").alias("bits")).collect()
    bitmap = np.zeros(BITS // 8, dtype=np.uint8)
    for row in rows:
        bitmap[row["bucket"] * _BUCKET // 8 :][: _BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    return spark.sparkContext.broadcast(bitmap)


def _only(groups: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """The groups, with 0 instead of those that the bitmap rules out."""
    slot = groups.view(np.uint64) & np.uint64(BITS - 1)
    return np.where(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1, groups, 0)


def _word_groups(batches: Iterator[pa.RecordBatch]):
    """For consecutive texts: languages, words, the group of each word, and the row it is in."""
    hasher = bytewords.ByteHasher()
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        seeds = np.array([zlib.crc32(name.encode()) << 32 | zlib.adler32(name.encode()) for name in langs.dictionary.to_pylist()], dtype=np.uint64)
        codes = langs.indices.to_numpy()
        for row, end, words in bytewords.blocks(batch.column(1), _WORD):
            rows = np.repeat(np.arange(end - row), np.diff(words.first))
            groups = bytewords.mix(hasher(words.data, words.start, words.end) ^ seeds[codes[row:end]][rows]).view(np.int64)
            yield langs.dictionary, codes[row:end], words, groups, rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names, codes, words, groups, rows in _word_groups(batches):
        distinct, at, n = np.unique(groups, return_index=True, return_counts=True)
        data = words.data.tobytes()
        texts = [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([names.take(pa.array(codes[rows[at]])), pa.array(texts, pa.binary()).cast(pa.string()),
                                          pa.array(distinct), pa.array(n)], names=["lang", "word", "group", "n"])


def _lists(groups: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One row for each text that has a group."""
    some = np.diff(np.concatenate([[0], np.cumsum(groups != 0)])[np.concatenate([[0], ends])]) > 0
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(groups))
    return pa.RecordBatch.from_arrays([lists.filter(pa.array(some))], names=["groups"])


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All groups of the batch, where one is followed by another in its piece, and where texts end."""
    lists = batch.column(0)
    groups, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    joined = np.zeros(len(groups), dtype=bool)
    joined[:-1] = (groups[:-1] != 0) & (groups[1:] != 0)
    joined[ends[ends > 0] - 1] = False
    return groups, np.flatnonzero(joined), ends


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return bytewords.mix(left.view(np.uint64) * _PAIR + right.view(np.uint64)).view(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, at, _ = _pairs(batch)
        _, first, n = np.unique(_joined(groups[at], groups[at + 1]), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(groups[at[first]]), pa.array(groups[at[first] + 1]), pa.array(n)], names=["left", "right", "n"])


def _name_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group = _joined(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group)], names=["left", "right", "n", "group"])


def _word_occurrences(texts: DataFrame, frequent: Broadcast) -> DataFrame:
    """The groups of each text's frequent words by position; 0 for other words and between pieces."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, groups, _ in _word_groups(batches):
            ended = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
            gaps = np.zeros(len(groups) + 1, dtype=np.int64)
            gaps[1:-1] = ended[words.start[1:]] > ended[words.end[:-1]]
            place = np.arange(len(groups) + 1) + np.cumsum(gaps)
            out = np.zeros(place[-1], dtype=np.int64)
            out[place[:-1]] = _only(groups, frequent.value)
            yield _lists(out, place[words.first[1:]])

    return texts.mapInArrow(find, "groups array<long>")


def _longer_occurrences(relation: DataFrame, frequent: Broadcast) -> DataFrame:
    """Joins each occurrence with the one at the next position, and keeps frequent phrases."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, at, ends = _pairs(batch)
            out = np.zeros(len(groups), dtype=np.int64)
            out[at] = _only(_joined(groups[at], groups[at + 1]), frequent.value)
            yield _lists(out, ends)

    return relation.mapInArrow(join, "groups array<long>")


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language, and for each length from 1 the phrases that occur ``least`` times.

    ``texts`` has the columns lang and text. Phrases have their ``words``, number ``a``, and how often
    their first 1, 2, ... words (``firsts``) and last ones (``lasts``) occur.
    """
    spark = texts.sparkSession
    words = stored(texts.mapInArrow(_count_words, "lang string, word string, group long, n long")
                   .groupBy("lang", "word", "group").agg(F.sum("n").alias("a")), "words")
    phrases = [words.where(F.col("a") >= least).select(
        "lang", "group", F.lit(None).cast("long").alias("left"), F.lit(None).cast("long").alias("right"), "a",
        F.array("word").alias("words"), F.array("a").alias("firsts"), F.array("a").alias("lasts"))]
    relation = None
    for k in range(2, longest + 1):
        frequent = _frequent(spark, phrases[-1])
        relation = stored(_word_occurrences(texts, frequent) if k == 2 else _longer_occurrences(relation, frequent), f"phrases-{k - 1}")
        counts = relation.mapInArrow(_count_pairs, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("a"))
        named = counts.where(F.col("a") >= least).mapInArrow(_name_pairs, "left long, right long, a long, group long")
        first = phrases[-1].select(F.col("group").alias("left"), "lang", "words", "firsts")
        last = phrases[-1].select(F.col("group").alias("right"), F.element_at("words", -1).alias("_word"), "lasts")
        found = named.join(first, "left").join(last, "right").select(
            "lang", "group", "left", "right", "a", F.array_append("words", F.col("_word")).alias("words"),
            F.array_append("firsts", F.col("a")).alias("firsts"), F.array_append("lasts", F.col("a")).alias("lasts"))
        phrases.append(stored(found, f"frequent-{k}"))
    return words.groupBy("lang").agg(F.sum("a").alias("n")), phrases


#: Of a phrase's cuts, the lowest score, and the first cut that has it. Products may take 38 digits.
_CUT = """
    array_min(transform(sequence(1, size(words) - 1), k -> struct(
        cast(1000 as decimal(4,0)) * cast(a as decimal(18,0)) * cast(n as decimal(18,0))
            div (cast(firsts[k - 1] as decimal(18,0)) * cast(lasts[size(words) - k - 1] as decimal(18,0))) as score,
        k as cut, firsts[k - 1] as l, lasts[size(words) - k - 1] as r)))
"""


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """For each language, the ``top`` phrases of 2 to ``longest`` words by score.

    A-Z count as a-z. A phrase doesn't cross ``[.,;:!?]`` or a line end; blanks and tabs part its words.
    With ``n`` words in the language, a phrase found ``a`` times whose parts occur ``l`` and ``r``
    times scores ``floor(1000 a n / (l r))`` at its weakest cut. Phrases that only
    occur inside one longer frequent phrase are left out. Equal scores are ordered by number, then phrase.

    All texts count in whole, repeated ones as often as they occur. Null and empty texts have no
    words; those without a language count as ``und``. Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    totals, phrases = frequent_phrases(texts, least, longest)
    parts = [p.select(F.col(side).alias("group"), "a") for p in phrases[2:] for side in ("left", "right")]
    candidates = reduce(DataFrame.union, phrases[1:])
    if parts:
        candidates = candidates.join(reduce(DataFrame.union, parts).distinct(), ["group", "a"], "left_anti")
    scored = candidates.join(totals, "lang").withColumn("best", F.expr(_CUT)).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
