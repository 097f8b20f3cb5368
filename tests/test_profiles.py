"""Correlations, histogram edges and the wide weight table on small hand-made rows."""

import numpy as np
import pytest

from pagesignals.operators import profile as pf
from pagesignals.operators import tfidf
from pagesignals.operators.ranking import exact_percentiles


def test_correlation_matrix_constant_and_tiny_columns(spark):
    x = np.arange(20.0)
    y = (x % 3) * 1e-8  # variance far below 1e-12
    rows = [(float(a), float(b), 7.0) for a, b in zip(x, y)]
    got = {(r.a, r.b): r.r for r in pf.correlation_matrix(spark.createDataFrame(rows, "x double, y double, same double"), ["x", "y", "same"]).collect()}
    assert got["x", "x"] == got["y", "y"] == 1.0
    assert got["x", "y"] == pytest.approx(np.corrcoef(x, y)[0, 1]) == got["y", "x"]
    assert [got[p] for p in [("same", "same"), ("x", "same"), ("same", "y")]] == [None] * 3


def test_histogram_counts_agree_with_reported_edges(spark):
    values = [float(v) for v in range(47)]
    got = pf.feature_histogram(spark.createDataFrame([(v, 0) for v in values], "x double, y int"), ["x"], "y", 30).where("y = 0").collect()
    assert sum(r["count"] for r in got) == len(values)
    for r in got:
        inside = [v for v in values if r.lower <= v and (v < r.upper or r.bin == 30)]
        assert r["count"] == len(inside), r


def test_wide_weights_with_terms_named_like_columns(spark):
    rows = spark.createDataFrame([(1, "u1"), (2, "u2")], "fetch_id long, url string")
    weights = spark.createDataFrame([(1, "url", 0.6), (1, "fetch_id", 0.8)], "fetch_id long, term string, weight double")
    got = tfidf.wide_weights(rows, weights, ["fetch_id", "url", "other"], "fetch_id").orderBy("fetch_id")
    assert got.columns == ["fetch_id", "url", "tfidf_fetch_id", "tfidf_url", "tfidf_other"]
    assert [tuple(r) for r in got.collect()] == [(1, "u1", 0.8, 0.6, 0.0), (2, "u2", 0.0, 0.0, 0.0)]


def test_percentiles_where_most_values_are_equal(spark):
    values = [0.0] * 1900 + [float(v) for v in range(100)]
    got = exact_percentiles(spark.createDataFrame([(v,) for v in values], "v double"), [], "v", {"a": 0.5, "b": 0.951, "c": 0.99}).first()
    assert list(got) == pytest.approx(list(np.percentile(values, [50, 95.1, 99])))
