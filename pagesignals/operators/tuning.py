"""Random search over classifier parameters, and the tree models it leads to.

Every candidate is one task that fits it on all folds at once. The search, and the
trees themselves, use a seeded sample of at most ``SAMPLE_ROWS`` labelled rows, so the data sent
to each task and the size of a model are bounded whatever the input. Up to that size
all training rows take part.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesignals.operators import sampling
from pagesignals.operators import trees as tr
from pagesignals.sources import storage

SAMPLE_ROWS = 20_000
#: Tasks that share the trees of one forest.
FOREST_PARTS = 8
NODE_COLUMNS = ["feature", "threshold", "left", "right", "value", "cover"]


class Sample(NamedTuple):
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray


def sample(train: DataFrame, key: str, features: list[str], seed: int = 42) -> Sample:
    """Labelled rows with their fold; gaps in features count as 0."""
    rows = sampling.sample_rows(train, key, SAMPLE_ROWS, seed).select("label", "fold", *[F.col(f).cast("double").alias(f) for f in features]).toPandas()
    return Sample(rows[features].fillna(0.0).to_numpy(float), rows["label"].to_numpy(float), rows["fold"].to_numpy())


def class_weights(y: np.ndarray, kind: str) -> np.ndarray:
    """Weights per row: ``plain``, ``balanced`` between classes, or ``positive`` (negatives per positive, on positives)."""
    positive, n = y.sum(), len(y)
    if kind == "plain" or positive in (0, n):
        return np.ones(n)
    if kind == "positive":
        return np.where(y == 1, (n - positive) / positive, 1.0)
    return np.where(y == 1, n / (2 * positive), n / (2 * (n - positive)))


def _log_uniform(rng, low: float, high: float) -> float:
    return float(math.exp(rng.uniform(math.log(low), math.log(high))))


def logistic_candidates(n: int, seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    return [{"c": _log_uniform(rng, 1e-3, 1e2), "penalty": str(rng.choice(["l1", "l2"])), "weights": str(rng.choice(["plain", "balanced"]))}
            for _ in range(n)]


def forest_candidates(n: int, seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    depths = [None, 4, 8, 16, tr.DEEPEST]
    return [{"trees": int(rng.integers(100, 600)), "depth": depths[rng.integers(5)], "leaf": int(rng.integers(1, 8)),
             "columns": str(rng.choice(["sqrt", "log2", "half"])), "weights": str(rng.choice(["plain", "balanced"]))} for _ in range(n)]


def boosting_candidates(n: int, seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    return [{"rounds": int(rng.integers(100, 600)), "depth": int(rng.integers(3, 12)), "rows": float(rng.uniform(0.6, 1)),
             "columns": float(rng.uniform(0.6, 1)), "rate": _log_uniform(rng, 1e-3, 0.3), "weights": "positive"} for _ in range(n)]


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, sets: np.ndarray, params: dict, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions on each training set, by accelerated proximal gradient steps.

    Features are standardised. Returns the probability of every row under each, and the coefficients.
    """
    deviation = x.std(axis=0)
    z = np.column_stack([(x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1.0), np.ones(len(x))])
    share = weight * sets / sets.sum(axis=1, keepdims=True)
    shrink = (1 / (params["c"] * sets.sum(axis=1)))[:, None] * np.append(np.ones(x.shape[1]), 0.0)
    step = 1 / (max(np.linalg.eigvalsh((z * s[:, None]).T @ z)[-1] for s in share) / 4 + shrink.max())
    b = ahead = np.zeros((len(sets), z.shape[1]))
    pace = 1.0
    for _ in range(5000):
        gradient = (share * (tr.sigmoid(ahead @ z.T) - y)) @ z
        if params["penalty"] == "l2":
            new = ahead - step * (gradient + shrink * ahead)
        else:
            new = ahead - step * gradient
            new = np.sign(new) * np.maximum(np.abs(new) - step * shrink, 0.0)
        change = new - b
        if np.abs(change).max() < 1e-7:
            break
        pace, last = (1 + math.sqrt(1 + 4 * pace * pace)) / 2, pace
        if ((ahead - new) * change).sum() > 0:  # overshot: begin anew
            pace, last = 1.0, 1.0
        ahead, b = new + (last - 1) / pace * change, new
    return tr.sigmoid(b @ z.T), b


def positive_f1(y: np.ndarray, p: np.ndarray) -> float:
    """F1 of the positive class at 0.5; 0 when nothing is positive."""
    hit, both = ((p >= 0.5) & (y == 1)).sum(), (p >= 0.5).sum() + (y == 1).sum()
    return float(2 * hit / both) if both else 0.0


def effort(params: dict) -> float:
    """How long a candidate takes to fit, about, relative to others of its kind."""
    depth, columns = min(params.get("depth") or 16, 16), params.get("columns", 1.0)
    share = columns if isinstance(columns, float) else 0.5 if columns == "half" else 0.2
    return params.get("trees", params.get("rounds", 1)) * depth * share


def search(spark: SparkSession, rows: Sample, fit: Callable, candidates: list[dict], seed: int = 42) -> list[float]:
    """Mean F1 of each candidate over the folds, each predicted by a model fitted on the others.

    The candidates that take longest start first, so that none is left running alone at the end.
    """
    sent = spark.sparkContext.broadcast((tuple(rows), candidates))
    order = sorted(range(len(candidates)), key=lambda k: -effort(candidates[k]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, candidates = sent.value
        rows = Sample(*values)
        sets = np.stack([rows.fold != k for k in np.unique(rows.fold)]).astype(float)
        for batch in batches:
            for k in (order[turn] for turn in batch["turn"]):
                params = candidates[k]
                p, _ = fit(rows.x, rows.y, class_weights(rows.y, params["weights"]), sets, params, seed)
                f1 = np.mean([positive_f1(rows.y[s == 0], q[s == 0]) for s, q in zip(sets, p, strict=True)])
                yield pd.DataFrame({"candidate": [k], "f1": [f1]})

    grid = spark.range(0, len(candidates), 1, len(candidates)).withColumnRenamed("id", "turn")
    found = grid.mapInPandas(score, "candidate long, f1 double").collect()
    return [r["f1"] for r in sorted(found)]


def save_trees(spark: SparkSession, rows: Sample, fit: Callable, params: dict, features: list[str], path: str, seed: int = 42) -> None:
    """Fits trees on all sample rows and stores them with the order of their features."""
    boosted = fit is tr.boosting
    parts = 1 if boosted else min(FOREST_PARTS, params["trees"])
    sent = spark.sparkContext.broadcast(tuple(rows))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = Sample(*sent.value)
        for batch in batches:
            for k in batch["part"]:
                mine = params if boosted else params | {"trees": params["trees"] // parts + (k < params["trees"] % parts)}
                _, t = fit(rows.x, rows.y, class_weights(rows.y, params["weights"]), np.ones((1, len(rows.y))), mine, seed + int(k))
                at = np.arange(len(t.left))
                yield pd.DataFrame({"part": k, "node": at, "is_root": np.isin(at, t.root), **{c: getattr(t, c) for c in NODE_COLUMNS}})

    schema = "part long, node long, is_root boolean, feature long, threshold double, left long, right long, value double, cover double"
    spark.range(0, parts, 1, parts).withColumnRenamed("id", "part").mapInPandas(grow, schema).write.mode("overwrite").parquet(f"{path}/nodes")
    storage.write_text_file(spark, f"{path}/model.json", json.dumps({"features": features, "boosted": boosted, "params": params}))


def load_trees(spark: SparkSession, path: str) -> tuple[tr.Trees, list[str]]:
    """The stored trees and their features in order."""
    about = json.loads(storage.read_text_file(spark, f"{path}/model.json"))
    nodes = spark.read.parquet(f"{path}/nodes").toPandas().sort_values(["part", "node"])
    groups = [tr.Trees(np.flatnonzero(g["is_root"]), *(g[c].to_numpy() for c in NODE_COLUMNS), about["boosted"]) for _, g in nodes.groupby("part")]
    return tr.merged(groups), about["features"]


def tree_probability(model: tr.Trees, features: list[str], rows: DataFrame, key: str) -> DataFrame:
    """``(key, label, score)`` with the model's probability of the positive class."""
    sent = rows.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = tr.Trees(*sent.value)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "label": batch["label"], "score": model.probability(batch[features].fillna(0.0).to_numpy(float))})

    inputs = rows.select(key, F.col("label").cast("int").alias("label"), *[F.col(f).cast("double").alias(f) for f in features])
    return inputs.mapInPandas(score, f"{key} {dict(rows.dtypes)[key]}, label int, score double")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
