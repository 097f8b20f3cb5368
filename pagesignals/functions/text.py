"""Text measures of a page as native Column expressions.

Words are runs of ASCII letters and apostrophes bounded by Unicode word
boundaries, so ``café`` and ``abc1`` give no word while ``'hi'`` gives ``hi``.
Sentences are the non-blank pieces between runs of ``.``, ``!`` and ``?``.
All regexes carry ``(?U)`` so that Java's ``\\b``, ``\\s`` and ``\\w`` follow
Unicode classes rather than ASCII.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"(?U)\b[a-zA-Z']+\b"
SENTENCE_SPLIT = r"[.!?]+"

# Separators that start a trailing site-name segment of a title:
# em dash, en dash, vertical bar, middle dot, colon, hyphen.
TITLE_SEPARATORS = "—–|·:\\-"
_TITLE_TAIL = r"(?U)\s*[" + TITLE_SEPARATORS + r"]\s*[^" + TITLE_SEPARATORS + r"]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null or for strings without a non-white-space character."""
    x = _col(c)
    return x.isNull() | ~x.rlike(r"(?U)\S")


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WORD_PATTERN), 0)


def sentences(text: Column | str) -> Column:
    pieces = F.split(F.coalesce(_col(text), F.lit("")), SENTENCE_SPLIT)
    return F.filter(pieces, lambda s: s.rlike(r"(?U)\S"))


def query_terms(query: Column | str) -> Column:
    """Distinct lower-cased words of two or more characters."""
    return F.array_distinct(F.filter(words(F.lower(_col(query))), lambda w: F.length(w) >= 2))


#: A word without vowel groups, or a vowel group, once the e's that end the word are gone.
_SYLLABLE = r"(?<![^ ])[^aeiouy ]*+e*+(?![^ ])|(?!e+(?![^ ]))[aeiouy]++"


def syllables(word_array: Column) -> Column:
    """Total of one or more words' vowel-group counts after dropping all trailing 'e's, each at least 1.

    Counted in one pass over the joined words.
    """
    return F.regexp_count(F.lower(F.array_join(word_array, " ")), F.lit(_SYLLABLE))


def flesch_reading_ease(word_array: Column, sentence_count: Column) -> Column:
    """206.835 - 1.015 words/sentences - 84.6 syllables/words, 0 without words or sentences."""

    def score(w: Column, n: Column) -> Column:
        found = (
            F.lit(206.835)
            - F.lit(1.015) * (F.size(w) / n)
            - F.lit(84.6) * (syllables(w).cast("long") / F.size(w))
        )
        return F.when((F.size(w) == 0) | (n == 0), F.lit(0.0)).otherwise(found)

    return _once(word_array, lambda w: _once(sentence_count, lambda n: score(w, n)))


def keyword_density(text: Column | str, query: Column | str) -> Column:
    """Share of the text's lower-cased words that are terms of the query."""

    def share(w: Column, terms: Column) -> Column:
        hits = F.size(F.filter(w, lambda x: F.array_contains(terms, x)))
        return F.when((F.size(w) == 0) | (F.size(terms) == 0), F.lit(0.0)).otherwise(hits / F.size(w))

    return _once(words(F.lower(_col(text))), lambda w: _once(query_terms(query), lambda terms: share(w, terms)))


def measures(text: Column | str, query: Column | str) -> Column:
    """Struct of a text's ``word_count``, ``sentence_count``, ``flesch_reading_ease`` and ``keyword_density``.

    The words are found once for all of them.
    """
    t = F.coalesce(_col(text), F.lit(""))
    # Only these letters may become ASCII in lower case, which changes where words are.
    changes = t.contains("\u212a") | t.contains("\u0130")

    def density(w: Column, terms: Column) -> Column:
        hits = F.size(F.filter(w, lambda x: F.array_contains(terms, F.lower(x))))
        return F.when((F.size(w) == 0) | (F.size(terms) == 0), F.lit(0.0)).otherwise(hits / F.size(w))

    def found(w: Column, n: Column) -> Column:
        share = _once(query_terms(query), lambda terms: density(w, terms))
        return F.struct(
            F.size(w).cast("double").alias("word_count"), n.alias("sentence_count"),
            flesch_reading_ease(w, n).cast("double").alias("flesch_reading_ease"),
            F.when(changes, keyword_density(t, query)).otherwise(share).cast("double").alias("keyword_density"),
        )

    return _once(words(t), lambda w: _once(F.size(sentences(t)).cast("double"), lambda n: found(w, n)))


def shares_term(a: Column | str, b: Column | str) -> Column:
    """1.0 when the two strings share a lower-cased word of two or more characters."""
    ta, tb = query_terms(a), query_terms(b)
    return F.when((F.size(ta) > 0) & F.arrays_overlap(ta, tb), F.lit(1.0)).otherwise(F.lit(0.0))


def topic_query(title: Column | str) -> Column:
    """Title with up to two trailing separator segments removed.

    Each step removes the last separator and the non-empty separator-free text
    after it, then strips; a step that would give an empty or unchanged string
    stops the process. A null title gives ''.
    """
    t0 = strip(F.coalesce(_col(title), F.lit("")))

    def step(t: Column) -> Column:
        new = strip(F.regexp_replace(t, _TITLE_TAIL, ""))
        return F.when((new != "") & (new != t), new).otherwise(t)

    t1 = step(t0)
    # The second step only runs when the first one changed something.
    return F.when(t1 == t0, t0).otherwise(step(t1))
