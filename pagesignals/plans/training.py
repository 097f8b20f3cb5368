"""Model training, explanation and persistence jobs, each ``(spark, data_dir) -> DataFrame``.

Four models are tuned on the training rows and judged on the hold-out rows. The ``train_``
jobs fit anew; the others use the model stored for the present input and fit it
when there is none. Every draw is seeded, so both ways lead to the same model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesignals.operators import evaluation as ev
from pagesignals.operators import explain as ex
from pagesignals.operators import models as md
from pagesignals.operators import pages as pg
from pagesignals.operators import queries as qu
from pagesignals.operators import recommend as rc
from pagesignals.operators import sampling as sm
from pagesignals.operators import trees as tr
from pagesignals.operators import tuning as tn
from pagesignals.plans.advice import featurized_requests
from pagesignals.plans.corpus import corpus
from pagesignals.plans.features import labelled
from pagesignals.session import dataset_output
from pagesignals.sources import storage

LABEL = pg.LABEL
FEATURES = pg.NUMERIC_FEATURES

MODELS = ["logreg", "random_forest", "boosted_trees", "mlp"]
METRIC_COLUMNS = ["model", "precision", "recall", "f1", "roc_auc", "pr_auc", "n_test", "n_pos_test"]
#: For each tuned model its candidates and the function that fits one on several folds.
SEARCHES = {
    "logreg": (tn.logistic_candidates(30, 42), tn.logistic),
    "random_forest": (tn.forest_candidates(30, 42), tr.forest),
    "boosted_trees": (tn.boosting_candidates(40, 42), tr.boosting),
}


def prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training rows with their ``fold``, test rows), label as ``label``."""
    rows = corpus(spark, data_dir).model_rows
    return rows.filter(~F.col("is_test")), rows.filter("is_test").drop("fold")


def _version_file(spark: SparkSession, data_dir: str, name: str) -> str:
    return dataset_output(spark, data_dir, f"model_versions/{name}.txt")


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return dataset_output(spark, data_dir, f"models/{name}")


def _tune(spark: SparkSession, data_dir: str, name: str) -> tuple[tn.Sample, list[dict], list[float]]:
    rows = tn.sample(prepared(spark, data_dir)[0], "fetch_id", FEATURES)
    candidates, fit = SEARCHES[name]
    return rows, candidates, tn.search(spark, rows, fit, candidates)


def _fit(spark: SparkSession, data_dir: str, name: str) -> None:
    """Tune, fit and store a model, and after it the version of the input that it was fitted on."""
    mark, path = _version_file(spark, data_dir, name), _model_path(spark, data_dir, name)
    storage.write_text_file(spark, mark, "")
    if name == "mlp":
        train, _ = prepared(spark, data_dir)
        val = sm.stratified_split(train.drop("fold", "is_test"), "fetch_id", LABEL, 0.15, 7).withColumnRenamed("is_test", "is_val")
        over = sm.random_oversample(val.filter(~F.col("is_val")), "fetch_id", LABEL, 42).drop("draw")
        md.train_mlp(over.unionByName(val.filter("is_val")), FEATURES)[0].write().overwrite().save(path)
    else:
        rows, candidates, scores = _tune(spark, data_dir, name)
        best = candidates[int(np.argmax(scores))]
        if name == "logreg":
            md.train_logreg(prepared(spark, data_dir)[0], FEATURES, **best).write().overwrite().save(path)
        else:
            tn.save_trees(spark, rows, SEARCHES[name][1], best, FEATURES, path)
    storage.write_text_file(spark, mark, corpus(spark, data_dir).version)


def _ensure(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of the model stored for the present input, fitted first when there is none."""
    if storage.read_text_file(spark, _version_file(spark, data_dir, name)) != corpus(spark, data_dir).version:
        _fit(spark, data_dir, name)
    return _model_path(spark, data_dir, name)


def _ensure_all(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """:func:`_ensure` for several models side by side.

    The end of a search and the last fits keep few cores busy, which the other models use meanwhile.
    """
    prepared(spark, data_dir)  # shared by all
    with ThreadPoolExecutor(len(names)) as pool:
        list(pool.map(lambda name: _ensure(spark, data_dir, name), names))


def _test_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``(fetch_id, label, score, model)`` of the hold-out rows under the stored model."""
    path, (_, test) = _ensure(spark, data_dir, name), prepared(spark, data_dir)
    if name in ("logreg", "mlp"):
        found = md.positive_probability(PipelineModel.load(path), test, "fetch_id")
    else:
        found = tn.tree_probability(*tn.load_trees(spark, path), test, "fetch_id")
    return found.withColumn("model", F.lit(name))


def _train(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _fit(spark, data_dir, name)
    metrics = ev.evaluate(_test_scores(spark, data_dir, name))
    storage.save_metrics(spark, metrics, dataset_output(spark, data_dir, "model_metrics"))
    return metrics.select(*METRIC_COLUMNS)


def train_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of a logistic regression, the best of 30 candidates over five folds."""
    return _train(spark, data_dir, "logreg")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of a random forest, the best of 30 candidates over five folds."""
    return _train(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of boosted trees, the best of 40 candidates over five folds."""
    return _train(spark, data_dir, "boosted_trees")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of a neural classifier fitted on oversampled rows; a validation split chooses the epoch."""
    return _train(spark, data_dir, "mlp")


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of the linear-model search with its mean positive-class F1."""
    _, candidates, scores = _tune(spark, data_dir, "logreg")
    best = int(np.argmax(scores))
    rows = [(i, c["c"], c["penalty"], c["weights"], s, i == best) for i, (c, s) in enumerate(zip(candidates, scores, strict=True))]
    return spark.createDataFrame(rows, "candidate int, C double, penalty string, weights string, mean_f1 double, is_best boolean")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every hold-out page under each of the four trained models."""
    return _all_scores(spark, data_dir).select("fetch_id", "model", F.col("score").alias("probability"))


def _all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _ensure_all(spark, data_dir, MODELS)
    return reduce(DataFrame.unionByName, [_test_scores(spark, data_dir, name) for name in MODELS])


def fitted_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points of the trained models on the hold-out pages."""
    return ev.both_curves(_all_scores(spark, data_dir))


def metrics_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each trained model predicts the results of each search engine on the hold-out pages."""
    stages = corpus(spark, data_dir)
    labels = qu.engine_labels(stages.labelled, stages.usable_responses)
    scores = _all_scores(spark, data_dir).drop("label").join(labels, "fetch_id")
    return ev.evaluate_by(scores, "provider").select("model", "provider", *METRIC_COLUMNS[1:])


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """The ``top`` features of the fitted forest (by importance) and linear model (by size of the signed coefficient)."""
    _ensure_all(spark, data_dir, ["random_forest", "logreg"])
    forest, names = tn.load_trees(spark, _ensure(spark, data_dir, "random_forest"))
    linear = md.coefficients(PipelineModel.load(_ensure(spark, data_dir, "logreg")))
    found = {"random_forest": dict(zip(names, forest.importance(len(names)).tolist(), strict=True)), "logreg": linear}
    rows = [(model, rank, f, v) for model, values in found.items()
            for rank, (f, v) in enumerate(sorted(values.items(), key=lambda i: (-abs(i[1]), i[0]))[:top], 1)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature order of every model stored for the present input, read back; a forest is fitted and saved if need be."""
    _ensure(spark, data_dir, "random_forest")
    rows = []
    for name in MODELS:
        if storage.read_text_file(spark, _version_file(spark, data_dir, name)) == corpus(spark, data_dir).version:
            path = _model_path(spark, data_dir, name)
            order = md.feature_order(PipelineModel.load(path)) if name in ("logreg", "mlp") else tn.load_trees(spark, path)[1]
            rows += [(name, i, f) for i, f in enumerate(order)]
    return spark.createDataFrame(rows, "model string, position int, feature string")


def _explained(spark: SparkSession, data_dir: str, rows: DataFrame, key: str = "fetch_id") -> DataFrame:
    model, features = tn.load_trees(spark, _ensure(spark, data_dir, "boosted_trees"))
    return ex.attributions(rows, key, features, model)


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed Shapley value of every feature for every labelled page under the boosted trees."""
    return _explained(spark, data_dir, labelled(spark, data_dir))


def top_attributions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return ex.top_attributions(tree_attributions(spark, data_dir), "fetch_id", k).select("fetch_id", "rank", "feature", "phi")


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 features by mean absolute attribution over 200 seeded sample rows."""
    return ex.attribution_summary(_explained(spark, data_dir, sm.sample_rows(labelled(spark, data_dir), "fetch_id", 200, 42)), 20)


def model_ranked_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for every audit request, first those whose feature moves the boosted trees' prediction most; written out."""
    rows = featurized_requests(spark, data_dir)
    found = rc.ranked_recommendations(rows, "request_id", attributions=_explained(spark, data_dir, rows, "request_id"))
    out = dataset_output(spark, data_dir, "model_ranked_suggestions")
    found.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("request_id", "position", "target_feature", "current_value", "impact")
