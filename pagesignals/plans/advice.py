"""Evaluation, scoring and advice jobs, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesignals.operators import evaluation as ev
from pagesignals.operators import recommend as rc
from pagesignals.operators import scoring as sc
from pagesignals.plans.corpus import corpus
from pagesignals.plans.features import labelled
from pagesignals.session import dataset_output
from pagesignals.sources import storage


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.stand_in_scores(labelled(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(_stand_in(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(_stand_in(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(_stand_in(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ranking_metrics(_stand_in(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_leaderboard(ev.evaluate(_stand_in(spark, data_dir)))


def metrics_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON metrics document per model and read the folder back."""
    folder = dataset_output(spark, data_dir, "metrics")
    storage.save_metrics(spark, ev.evaluate(_stand_in(spark, data_dir)), folder)
    return storage.load_metrics(spark, folder)


def score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.score_pages(labelled(spark, data_dir), "fetch_id")


def graph_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    req = c.read("audit_requests").select("request_id", "url")
    return sc.graph_median_fill(req, "url", c.graph_scores, c.graph_medians).drop("url")


def featurized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).featurized_requests


def featurize_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    return featurized_requests(spark, data_dir).select(
        "request_id", "in_crawl", "query", "word_count", "keyword_density", "keyword_in_title",
        "title_length", "pagerank",
    )


def reference_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return sc.reference_scores(labelled(spark, data_dir), c.graph_scores, medians=c.graph_medians)


def _reference_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return c._keep(reference_scores(spark, data_dir))


def percentile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = sc.model_probabilities(featurized_requests(spark, data_dir), "request_id", sc.REFERENCE_MODELS)
    return sc.percentile_score(cands, "request_id", _reference_kept(spark, data_dir))


def counterfactual_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return sc.counterfactual_scores(labelled(spark, data_dir), "fetch_id", c.read("scenarios")).select(
        "scenario", "fetch_id", "model", "base", "new", "delta", "direction"
    )


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.rule_suggestions(labelled(spark, data_dir), "fetch_id")


def ranked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked suggestions per labelled page, written out as the suggestion table."""
    out = dataset_output(spark, data_dir, "suggestions")
    rc.ranked_recommendations(labelled(spark, data_dir), "fetch_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("fetch_id", "position", "target_feature", "current_value", "impact")


def audit_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit requests to a score, a band and ranked suggestions; both tables are written."""
    rows = featurized_requests(spark, data_dir)
    scores = sc.score_pages(rows, "request_id")
    sugg = rc.ranked_recommendations(rows, "request_id")
    score_out = dataset_output(spark, data_dir, "audit_scores")
    sugg_out = dataset_output(spark, data_dir, "audit_suggestions")
    scores.write.mode("overwrite").parquet(score_out)
    sugg.write.mode("overwrite").parquet(sugg_out)
    s = spark.read.parquet(sugg_out)
    b = spark.read.parquet(score_out).filter(F.col("model") == "max").select("request_id", "probability", "band")
    return s.join(b, "request_id").select(
        "request_id", "position", "probability", "band", "target_feature", "current_value"
    )


QUERY_SCHEMA = T.StructType(
    [
        T.StructField("source_url", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("query_id", T.StringType()),
    ]
)


def csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the query table as headered CSV, overwriting, and read it back with its schema."""
    path = dataset_output(spark, data_dir, "queries_csv")
    storage.write_csv(corpus(spark, data_dir).queries.select(*QUERY_SCHEMA.fieldNames()), path)
    return storage.read_csv(spark, path, QUERY_SCHEMA)
