"""Classifiers learn labels that depend on their features, and searches prefer what fits."""

import threading
import tracemalloc

import numpy as np
import pytest
from pagesignals.operators import tuning as tn
from pagesignals.plans import training


def _rows(spark, n=300):
    x = np.random.default_rng(2).normal(size=(n, 3))
    rows = [(i, *map(float, v), float(v[0] - v[1] > 0.3), i % 5) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, label double, fold int")


def test_search_prefers_the_candidate_that_fits(spark):
    rows = tn.sample(_rows(spark), "id", ["a", "b", "c"])
    base = {"penalty": "l1", "weights": "plain"}
    scores = tn.search(spark, rows, tn.logistic, [base | {"c": 1e-4}, base | {"c": 10.0}])
    assert scores[1] > 0.9 > scores[0]


def test_search_starts_with_the_candidates_that_take_longest():
    deep, shallow = ({"trees": 300, "depth": depth, "columns": "half"} for depth in (None, 4))
    assert tn.effort(deep) > tn.effort(shallow) > tn.effort(shallow | {"columns": "sqrt"})


def test_missing_models_are_fitted_side_by_side(monkeypatch):
    together, fitted = threading.Barrier(len(training.MODELS), timeout=20), []
    monkeypatch.setattr(training, "prepared", lambda *_: None)
    monkeypatch.setattr(training, "_ensure", lambda _, __, name: (together.wait(), fitted.append(name)))
    training._ensure_all(None, "", training.MODELS)
    assert sorted(fitted) == sorted(training.MODELS)
