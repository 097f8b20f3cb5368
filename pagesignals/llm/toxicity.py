r"""Toxic texts, found with a weighted grammar over clauses.

Words become symbols: known insults, word beginnings learned from labelled texts,
threats, targets, negation and reported speech. Three transducers then read the symbols
of a clause: one marks what is denied, one what is only reported, one what is aimed at
somebody. They are composed into a single one, whose outputs have weights. Their sum
over all clauses gives the score; clauses without an insult or threat weigh nothing.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Insults (I), words that insult people only (W), threats (V), targets (T), negation (N) and reported speech (R).
SYMBOLS = {
    "I": "idiot idiota idiote moron stupid scum pathetic worthless disgusting imbecile vermin retard bastard".split(),
    "W": "loser trash clown filth".split(),
    "V": "kill hurt destroy murder shoot strangle töten umbringen tuer matar".split(),
    "T": "you your you're he she they them him u du ihr sie dich euch tu vous toi tú usted ustedes".split(),
    "N": "not never no isn't aren't don't nicht kein keine nie pas jamais nunca".split(),
    "R": "said says called wrote claimed reported quote sagte dit dijo".split(),
}
#: Learned word beginnings: L marks a text by being there, U only by coming back.
MENTIONS = "IWVLU"
#: Words that a negation or target reaches.
REACH = 3
#: What the composed transducer's outputs weigh. Small letters are denied or reported; Y, Z and K are I, W and V
#: with a target. A single U or W isn't enough against ``BIAS``.
WEIGHTS = {"I": 4.5, "L": 4.5, "U": 2.0, "W": 2.3, "Y": 5.5, "Z": 3.5, "K": 4.5, "i": 1.0, "l": 1.0, "u": 0.5, "w": 0.5}
BIAS = -3.0  # score of a text without matches: 0.05

#: Labelled texts that the lexicon is learned from, at most; their choice is a hash of the identifier.
SAMPLE = 10_000
#: Lengths of word beginnings; most beginnings considered; toxic texts that each must newly explain.
STEMS, CANDIDATES, LEAST_TEXTS = (4, 5, 6, 7), 3000, 3

_CLAUSE = re.compile(r"[^.!?;:\n]+")
_TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?")


#: From a state and a symbol to the next state and an output. States begin at 0 with each clause.
Transducer = Callable[[int, str], tuple[int, str]]


def denied(reach: int, symbol: str) -> tuple[int, str]:
    if symbol == "N":
        return REACH, "x"
    return max(reach - 1, 0), symbol.lower() if reach and symbol in MENTIONS else symbol


def reported(inside: int, symbol: str) -> tuple[int, str]:
    if symbol == "R":
        return 1, "x"
    return inside, symbol.lower() if inside and symbol in MENTIONS else symbol


def aimed(reach: int, symbol: str) -> tuple[int, str]:
    """A target counts before what is aimed at it, and after a threat (negative states)."""
    if symbol == "T":
        return REACH, "K" if reach < 0 else "x"
    if symbol == "V" and reach <= 0:
        return -REACH, "x"
    after = reach - 1 if reach > 0 else min(reach + 1, 0)
    return after, {"I": "Y", "W": "Z", "V": "K"}.get(symbol, symbol) if reach > 0 else symbol


def compose(*machines: Transducer) -> list[dict[str, tuple[int, str]]]:
    """One transducer that does what ``machines`` do one after the other, as a table of its reachable states."""
    states, table = {(0,) * len(machines): 0}, []
    for state in iter(lambda: next(itertools.islice(states, len(table), None), None), None):
        row = {}
        for symbol in (*SYMBOLS, "L", "U", "x"):
            after, out = [], symbol
            for machine, at in zip(machines, state, strict=True):
                at, out = machine(at, out)
                after.append(at)
            row[symbol] = states.setdefault(tuple(after), len(states)), out
        table.append(row)
    return table


class Stem(NamedTuple):
    symbol: str  # L or U
    usual: float  # occurrences per word in texts that aren't toxic


Lexicon = dict[str, Stem]


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Word beginnings that mark toxic texts.

    Takes those that explain most toxic texts first, then those that explain most of
    the rest, so words that one much-copied text happens to hold don't enter. Toxic
    texts with a known insult need no explanation.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_toxic"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)
    texts = docs.select(F.col(id_col).alias("_id"), F.lower(text_col).alias("_text")).where("_text is not null")
    rows = texts.join(chosen, "_id").dropDuplicates(["_text"]).select("_id", "_toxic", F.split("_text", r"[^\p{L}]+").alias("_words"))
    known = F.array(*map(F.lit, SYMBOLS["I"] + SYMBOLS["W"]))
    rows = rows.where((F.col("_toxic") == 0) | ~F.arrays_overlap("_words", known))
    total = rows.where("_toxic = 0").agg(F.sum(F.size("_words"))).first()[0] or 1
    words = rows.select("_id", "_toxic", F.explode("_words").alias("_word"))
    ends = F.filter(F.array(*map(F.lit, STEMS)), lambda n: n <= F.length("_word"))
    stems = words.select("_id", "_toxic", F.explode(F.transform(ends, lambda n: F.col("_word").substr(F.lit(1), n))).alias("stem"))
    stems = stems.groupBy("_id", "_toxic", "stem").agg(F.count(F.lit(1)).alias("n"))
    # A beginning may mark a text by being there, or only by coming back.
    marks = stems.withColumn("times", F.explode(F.sequence(F.lit(1), F.least(F.lit(2), F.col("n")).cast("int"))))
    best = marks.groupBy("stem", "times").agg(
        F.sum("_toxic").alias("toxic"), F.count(F.lit(1)).alias("all"), F.sum(F.when(F.col("_toxic") == 0, F.col("n"))).alias("usual"),
    ).where(F.col("toxic") >= F.greatest(F.lit(LEAST_TEXTS), F.when(F.col("times") == 1, 0.95).otherwise(0.7) * F.col("all")))
    best = best.orderBy(F.desc("toxic"), "stem", "times").limit(CANDIDATES)
    held = marks.where("_toxic = 1").join(F.broadcast(best), ["stem", "times"]).groupBy("stem", "times", "usual").agg(F.collect_set("_id").alias("ids"))
    return _cover({(r["stem"], r["times"]): (set(r["ids"]), (r["usual"] or 0) / total) for r in held.collect()})


def _cover(found: dict[tuple[str, int], tuple[set, float]]) -> Lexicon:
    stems, explained = {}, set()
    while found:
        key = max(found, key=lambda k: (len(found[k][0] - explained), -k[1], len(k[0]), k))
        ids, usual = found.pop(key)
        if len(ids - explained) < LEAST_TEXTS:
            break
        explained |= ids
        stem, times = key
        stems.setdefault(stem, Stem("L" if times == 1 else "U", usual))
    return stems


class _Grammar:
    def __init__(self, lexicon: Lexicon) -> None:
        self.stems = lexicon
        self.symbols = {w: s for s, words in SYMBOLS.items() for w in words}
        self.lengths = sorted({len(s) for s in self.stems}, reverse=True)
        self.word = functools.lru_cache(100_000)(self._word)
        self.moves = compose(denied, reported, aimed)

    def _word(self, word: str) -> tuple[str, str]:
        """Symbol, and the word beginning that gave it."""
        symbol = self.symbols.get(word) or self.symbols.get(word.removesuffix("s"))
        if symbol:
            return symbol, ""
        found = [word[:n] for n in self.lengths if word[:n] in self.stems]
        best = min(found, key=lambda s: self.stems[s].symbol, default="")
        return (self.stems[best].symbol, best) if best else ("x", "")

    def outputs(self, read: list[tuple[str, str]]) -> Iterator[str]:
        """What the grammar finds in a clause."""
        state = 0
        for symbol, _ in read:
            state, out = self.moves[state][symbol]
            if out in WEIGHTS:
                yield out

    def score(self, text: str) -> float:
        clauses = [[self.word(w) for w in _TOKEN.findall(c)] for c in _CLAUSE.findall(text.lower())]
        total = sum(WEIGHTS[out] for c in clauses if any(s in MENTIONS for s, _ in c) for out in self.outputs(c))
        # A long text holds some of the beginnings by chance.
        n_words, stems = sum(map(len, clauses)), {s for c in clauses for _, s in c if s}
        total -= n_words * sum(WEIGHTS[self.stems[s].symbol] * self.stems[s].usual for s in stems)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, BIAS + total))))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The input rows as column ``row``, with a score from 0 to 1.

    All texts are read in whole; null and empty ones get the score of a text without matches.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)  # CANDIDATES entries at most

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _Grammar(sent.value)
        for batch in batches:
            scores = [grammar.score(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[text_col].alias("_text"))
    return rows.mapInArrow(scored, T.StructType().add("row", docs.schema).add("score", "double"))


def held_out(id_col: str = "doc_id"):
    """Rows that no lexicon is learned from: a fifth, by the CRC-32 of the identifier."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The input rows that score below 0.5, unchanged."""
    lexicon = learn(docs.where(~held_out()), labels)
    return score_toxicity(docs, lexicon).where("score < 0.5").select("row.*")
