"""Turns raw documents into training data: clean, without copies, encoded.

Each stage works on all documents that the one before kept. All but the last
return documents with their columns unchanged.
"""

import os

from pagesignals.llm import decontamination, exact_dedup, near_dedup, piece_sampling, toxicity
from pagesignals.llm.storage import stored


def without_toxic(spark, docs, sf_dir):
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark, docs, sf_dir):
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark, docs, sf_dir):
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark(spark, docs, sf_dir):
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark, docs, sf_dir):
    return piece_sampling.sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("piece encoding", encoded),
]


def run(spark, sf_dir):
    """Applies all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
