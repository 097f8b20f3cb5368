"""Corpus vocabulary and TF-IDF weights as DataFrame aggregates.

Tokens are lower-cased runs of two or more Unicode letters, digits or
underscores. Stop words are removed before bigrams are formed from adjacent
survivors. The vocabulary keeps terms whose document frequency lies in
``[min_df, max_df * n]`` and takes the ``max_features`` with the largest
total count (ties by term); ``idf = ln((1 + n) / (1 + df)) + 1``. Weights are
raw counts times IDF, L2-normalised per document over the kept terms.

The fitted vocabulary is a small table (at most ``max_features`` rows), so it
is broadcast when weighting documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def document_terms(docs: DataFrame, key: str, text_col: str, stop_words: list[str]) -> DataFrame:
    """``(key, term, tf)``: unigram and bigram counts per document."""
    stops = sorted(set(stop_words))
    toks = F.filter(
        F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(TOKEN_PATTERN), 0),
        lambda t: ~t.isin(stops),
    )
    t = docs.select(key, toks.alias("t"))
    n = F.size("t")
    bigrams = F.when(
        n >= 2,
        F.zip_with(F.slice("t", 1, n - 1), F.slice("t", 2, n - 1), lambda a, b: F.concat_ws(" ", a, b)),
    ).otherwise(F.array().cast("array<string>"))
    terms = t.select(key, F.explode(F.concat("t", bigrams)).alias("term"))
    return terms.groupBy(key, "term").agg(F.count("*").alias("tf"))


def fit_vocabulary(terms: DataFrame, n_docs: int, max_features: int = 50, min_df: int = 2,
                   max_df: float = 0.95) -> DataFrame:
    stats = terms.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("total"))
    kept = stats.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = kept.orderBy(F.desc("total"), "term").limit(max_features)
    from pyspark.sql import Window

    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("idx"),
        F.col("df").cast("long").alias("df"),
        (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"),
    )


def transform(terms: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """``(key, term, weight)`` for vocabulary terms present in each document."""
    raw = terms.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(
        key, "term", (F.col("tf") * F.col("idf")).alias("raw")
    )
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, key).select(key, "term", (F.col("raw") / F.col("norm")).alias("weight")).filter(
        F.col("weight") != 0
    )


def wide_weights(rows: DataFrame, weights: DataFrame, vocabulary_terms: list[str], key: str) -> DataFrame:
    """``rows`` plus one ``tfidf_<term>`` column per vocabulary term, 0 where absent."""
    if not vocabulary_terms:
        return rows
    names = [f"tfidf_{t}" for t in vocabulary_terms]
    # Renamed before the join: a term may be called like a column of the rows.
    wide = weights.withColumnRenamed(key, "_key").groupBy("_key").pivot("term", vocabulary_terms).agg(F.first("weight"))
    out = rows.join(wide.toDF("_key", *names), F.col(key) == F.col("_key"), "left")
    return out.select(*rows.columns, *[F.coalesce(F.col(f"`{n}`"), F.lit(0.0)).alias(n) for n in names])
