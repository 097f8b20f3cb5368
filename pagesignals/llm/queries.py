"""The operators applied to the tables of a data folder, each table in full."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesignals.llm import (collocations, decontamination, exact_dedup, licenses, line_dedup, near_dedup, piece_sampling,
                             token_counts, token_files, toxicity, url_filter, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.copy_groups(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest identifier that near-duplicate links lead to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words benchmark passages cover, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words",
        decontamination.n_hit(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("spans"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


#: Base rules of the page filter: host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, whether its URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "row.page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the licence phrases and notices in its text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.phrase_report(licenses.scan_licenses(docs)).select(
        "row.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "kept")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how toxic its text is; a fifth is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn(docs.where(~toxicity.held_out()), _table(spark, data_dir, "labels"))
    # Texts are scored next to their identifier only, which is no input of the score.
    return toxicity.score_toxicity(docs, lexicon).select(
        "row.doc_id", toxicity.held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, where its token ids lie in the binary files, and their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.token_index(_table(spark, data_dir, "documents"), tokenizer, end_id=2)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, one sampled segmentation into pieces."""
    return piece_sampling.sample_pieces(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its text without lines that an earlier line resembles."""
    return line_dedup.without_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its size and number of tokens, and whether it is longer than a context of 512."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer).select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every usable embedding, its 32 strongest components, uncorrelated and of variance 1."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    return found.select("row.vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("k")].alias("explained"), "identity_error")


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every language, the 2000 phrases whose words attract each other most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
