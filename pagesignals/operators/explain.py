"""Shapley values of tree ensembles, for a whole batch of pages at once.

An ensemble's output is a sum over leaves, each with one condition per feature on its
path: an interval and the share of the training weight that goes the leaf's way where the
feature is unknown. With ``o`` telling whether a page meets a condition and ``z`` for that share,
feature i gets from a leaf of value v

    v (o_i - z_i) * integral over t from 0 to 1 of prod over j != i of ((1 - t) z_j + t o_j)

since the integral weighs the sets of known features as Shapley values do. The product is a
polynomial, which Gauss-Legendre points integrate exactly. The attributions of a page add up to the
model's output minus its expected value: a probability for forests, log-odds for boosted trees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesignals.operators.trees import Trees

#: Trees whose leaves are laid out together, and entries per step (pages x leaves x features of a path), few enough for the processor's cache.
TREES, STEP = 32, 1 << 14


class Leaves(NamedTuple):
    """Conditions ``low < x <= high`` and shares for each leaf and feature, and the leaves' values."""

    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def leaves(model: Trees, roots: np.ndarray, n_features: int) -> Leaves:
    at, found = roots, []
    low, high = np.full((len(at), n_features), -np.inf), np.full((len(at), n_features), np.inf)
    share = np.ones((len(at), n_features))
    while len(at):
        end = model.left[at] == at
        found.append(Leaves(low[end], high[end], share[end], model.value[at[end]]))
        at, low, high, share = at[~end], low[~end], high[~end], share[~end]
        row, feature, threshold, children = np.arange(len(at)), model.feature[at], model.threshold[at], []
        for side in (model.left, model.right):
            child = [side[at], low.copy(), high.copy(), share.copy()]
            child[3][row, feature] *= model.cover[side[at]] / model.cover[at]
            if side is model.left:
                child[2][row, feature] = np.minimum(high[row, feature], threshold)
            else:
                child[1][row, feature] = np.maximum(low[row, feature], threshold)
            children.append(child)
        at, low, high, share = (np.concatenate(c) for c in zip(*children, strict=True))
    return Leaves(*(np.concatenate(c) for c in zip(*found, strict=True)))


def shapley(model: Trees, x: np.ndarray) -> tuple[np.ndarray, float]:
    """(attributions of each row and feature, expected value) on the scale of ``model.output``."""
    phi, expected = np.zeros(x.shape), 0.0
    for k in range(0, len(model.root), TREES):
        paths = leaves(model, model.root[k : k + TREES], x.shape[1])
        expected += (paths.value * paths.share.prod(axis=1)).sum()
        # Only the features on a leaf's path matter; shorter paths are filled up with features without a condition.
        known = np.isfinite(paths.low) | np.isfinite(paths.high)
        used = max(1, int(known.sum(axis=1).max()))
        feature = np.argsort(~known, axis=1, kind="stable")[:, :used]
        low, high, share = (np.take_along_axis(v, feature, axis=1) for v in (paths.low, paths.high, paths.share))
        points, weights = np.polynomial.legendre.leggauss((used + 1) // 2)
        size = max(1, STEP // low.size)
        for row in range(0, len(x), size):
            some = x[row : row + size][:, feature]
            away = ((some > low) & (some <= high)) - share
            given = np.zeros(some.shape)
            for t, weight in zip((points + 1) / 2, weights / 2, strict=True):
                factor = share + t * away
                given += (factor.prod(axis=2) * (weight * paths.value))[:, :, None] / factor
            to = np.arange(len(some))[:, None] * x.shape[1] + feature.ravel()
            phi[row : row + size] += np.bincount(to.ravel(), (given * away).ravel(), len(some) * x.shape[1]).reshape(-1, x.shape[1])
    scale = 1 if model.boosted else len(model.root)
    return phi / scale, expected / scale


def attributions(rows: DataFrame, key: str, features: list[str], model: Trees) -> DataFrame:
    """Long ``(key, feature, phi)`` attributions for every row; gaps in features count as 0."""
    sent = rows.sparkSession.sparkContext.broadcast(tuple(model))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Trees(*sent.value)
        for batch in batches:
            phi, _ = shapley(model, batch[features].fillna(0.0).to_numpy(float))
            yield pd.DataFrame({key: np.repeat(batch[key].to_numpy(), len(features)), "feature": features * len(batch), "phi": phi.ravel()})

    source = rows.select(key, *[F.col(f).cast("double").alias(f) for f in features])
    return source.mapInPandas(explain, f"{key} {dict(rows.dtypes)[key]}, feature string, phi double")


def top_attributions(phi: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` largest attributions of each row by magnitude, sign kept (ties by feature)."""
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.abs("phi").desc(), "feature")
    return phi.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def attribution_summary(phi: DataFrame, top: int = 20) -> DataFrame:
    """Features by mean absolute attribution, largest first."""
    return (
        phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
        .orderBy(F.desc("mean_abs_phi"), "feature").limit(top)
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
