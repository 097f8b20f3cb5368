"""TF-IDF on a tiny corpus and leaf-wise attributions against brute-force Shapley values."""

import itertools
import math
import tracemalloc

import numpy as np
import pytest
from pagesignals.operators import tfidf as tf


def test_single_term_vocabulary(spark):
    docs = spark.createDataFrame(
        [(1, "asyncio event loop tasks"), (2, "asyncio queue stream futures"),
         (3, "python web server basics"), (4, "rust memory safety rules")],
        "fetch_id long, text string",
    )
    terms = tf.document_terms(docs, "fetch_id", "text", [])
    vocab = tf.fit_vocabulary(terms, 4, max_features=5).collect()
    assert [(r.term, r.df) for r in vocab] == [("asyncio", 2)]
    assert vocab[0].idf == pytest.approx(math.log(5 / 3) + 1)
    w = tf.transform(terms, spark.createDataFrame(vocab), "fetch_id").collect()
    assert sorted(r.fetch_id for r in w) == [1, 2] and all(r.weight == pytest.approx(1.0) for r in w)


def _known(model, at, x, known):
    """Value below a node when only some features are known, averaged by cover otherwise."""
    if model.left[at] == at:
        return model.value[at]
    left, right = model.left[at], model.right[at]
    if model.feature[at] in known:
        return _known(model, left if x[model.feature[at]] <= model.threshold[at] else right, x, known)
    return (model.cover[left] * _known(model, left, x, known) + model.cover[right] * _known(model, right, x, known)) / model.cover[at]
