r"""Repeated lines: an exact set-similarity join over the lines of all documents.

A line's set holds its distinct words (``[^\x20\x09-\x0D]+``, lower-cased). Two
lines match when the Jaccard similarity of their sets is at least ``PERCENT``. Of
matching lines the later one goes, by document and line number.

Words are ordered from rare to common. Matching lines then share a word among the
first quarter of each, so only these prefixes are joined. Sizes, positions and a
128-bit parity mask of each set rule out most of the pairs that meet; the words of
the rest are read again from the texts and verified on the whole sets.

Two steps keep large groups from being paired with themselves. Copies of a line form
one class. Then each class is compared with up to four leaders, the first classes with
the same smallest or largest hash in their prefix, by two hash functions. One earlier
match settles a line, so only lines that are still open look among all others.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesignals.llm.bitmap import likely_among
from pagesignals.llm.storage import stored

PERCENT = 75
#: Words are counted in so many slots; a slot's count tells how common its words are.
SLOTS = 1 << 16
_HASH_BITS = 55


_BLANKS = r"[\x20\x09-\x0D]+"
_PLACE = ["doc_id", "line"]


def _words(text: Column) -> Column:
    return F.split(F.lower(text), _BLANKS)


def _slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def _coded_words(docs: DataFrame, text_col: str) -> Callable[[Column], Column]:
    """Turns a line into the sorted codes of its distinct words: how common each is, then its hash."""
    words = docs.select(F.explode(_words(F.col(text_col))).alias("w"))
    levels = [0] * SLOTS
    for slot, n in words.groupBy(_slot(F.xxhash64("w")).alias("slot")).count().collect():  # SLOTS rows at most
        levels[slot] = min(255, int(8 * math.log2(n + 1)))
    common = F.from_json(F.lit(json.dumps(levels)), "array<bigint>")

    def code(hashed: Column) -> Column:
        return F.shiftleft(F.get(common, _slot(hashed)), _HASH_BITS).bitwiseOR(hashed.bitwiseAND(F.lit((1 << _HASH_BITS) - 1)))

    def coded(line: Column) -> Column:
        hashes = F.array_distinct(F.transform(_words(line), lambda w: F.xxhash64(w)))
        return F.sort_array(F.transform(F.array_remove(hashes, F.xxhash64(F.lit(""))), code))

    return coded


def _may_match() -> Column:
    """Whether the sizes and masks of a and b allow a match."""
    # At most the number of words that only one of the lines has.
    apart = F.bit_count(F.col("a.mask").bitwiseXOR(F.col("b.mask"))) + F.bit_count(F.col("a.mask2").bitwiseXOR(F.col("b.mask2")))
    return (((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("a.n") + F.col("b.n")))
            & (100 * F.least("a.n", "b.n") >= PERCENT * F.greatest("a.n", "b.n"))
            & (F.struct("a.doc_id", "a.line") < F.struct("b.doc_id", "b.line")))


def _matched(pairs: DataFrame, lines: DataFrame, coded: Callable[[Column], Column]) -> DataFrame:
    """The places b of those pairs (a, b) whose whole sets reach the threshold."""
    pairs = stored(pairs.select(*(F.struct(f"{s}.doc_id", f"{s}.line").alias(s) for s in "ab")).distinct(), "line-pairs")
    places = pairs.select(F.explode(F.array("a", "b")).alias("place")).distinct().select("place.*")
    words = stored(likely_among(lines, places, _PLACE).select(*_PLACE, coded(F.col("said")).alias("words")).join(places, _PLACE), "line-words")
    sides = [words.select(F.struct(*_PLACE).alias(s), F.col("words").alias(f"words_{s}")) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("common", F.size(F.array_intersect("words_a", "words_b")))
    similar = 100 * F.col("common") >= PERCENT * (F.size("words_a") + F.size("words_b") - F.col("common"))
    return both.where(similar).select("b.*").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line) of every line that matches an earlier one; lines count from 0.

    Lines without words are left alone, and so are rows without an identifier;
    null texts have no lines.
    """
    coded = _coded_words(docs, text_col)
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("line", "said")
    ).where(F.col("said").rlike(r"[^\x20\x09-\x0D]"))

    size = F.size("words")
    prefix = F.slice("words", F.lit(1), size - F.ceil(size * PERCENT / 100).cast("int") + 1)
    # One bit for each word, by its last six bits; the seventh tells whose words are in the first mask.
    whole = F.expr("aggregate(words, 0L, (mask, w) -> mask ^ shiftleft(1L, cast(w & 63 as int)))")
    half = F.expr("aggregate(words, 0L, (mask, w) -> mask ^ shiftleft((w >> 6) & 1L, cast(w & 63 as int)))")
    sets = lines.select(*_PLACE, coded(F.col("said")).alias("words")).select(
        F.xxhash64("words").alias("key"), F.hash("words").alias("key2"),
        F.struct(*_PLACE, size.alias("n"), half.alias("mask"), whole.alias("mask2"), prefix.alias("prefix")).alias("first"))
    classes = stored(sets.groupBy("key", "key2").agg(F.min("first").alias("first")).select("first.*"), "lines").withColumn(
        "mask2", F.col("mask2").bitwiseXOR(F.col("mask")))

    hashes = [F.transform("prefix", lambda w, seed=seed: F.xxhash64(w, F.lit(seed))) for seed in (1, 2)]
    keys = F.array_distinct(F.array(*(end(h) for h in hashes for end in (F.array_min, F.array_max))))
    led = classes.select(F.struct(*_PLACE, "n", "mask", "mask2").alias("b"), F.explode(keys).alias("key"))
    leaders = led.groupBy("key").agg(F.min("b").alias("a"))
    settled = stored(_matched(led.join(leaders, "key").where(_may_match()), lines, coded), "line-matches")

    heads = lambda some: some.select(*_PLACE, "n", "mask", "mask2", F.posexplode("prefix").alias("at", "word"))
    ahead = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))  # common words from here on, at most
    rest = heads(classes).alias("a").join(
        heads(classes.join(settled, _PLACE, "left_anti")).alias("b"), (F.col("a.word") == F.col("b.word")) & _may_match()
        & ((100 + PERCENT) * ahead >= PERCENT * (F.col("a.n") + F.col("b.n"))))
    later = settled.unionAll(_matched(rest, lines, coded))
    return lines.select(*_PLACE).join(classes.select(*_PLACE).join(later, _PLACE, "left_anti"), _PLACE, "left_anti")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, text without repeated lines, n_lines and removed (line numbers).

    Rows that share an identifier lose the same line numbers.
    """
    gone = repeated_lines(docs, id_col, text_col).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("removed"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(gone, "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, k: ~F.array_contains("removed", k))
    return rows.select(
        F.col("doc_id").alias(id_col), F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text_col),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
