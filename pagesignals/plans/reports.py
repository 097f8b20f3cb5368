"""Report jobs, each ``(spark, data_dir) -> DataFrame``; they write their table and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesignals.operators import pages as pg
from pagesignals.operators import reports as rp
from pagesignals.operators import scoring as sc
from pagesignals.plans import advice, crawl, features
from pagesignals.plans.corpus import corpus
from pagesignals.session import dataset_output
from pagesignals.sources import storage


def _written(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    out = dataset_output(spark, data_dir, name)
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def site_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sites have failed pages, broken links, orphan pages or pages that compete for a topic."""
    c = corpus(spark, data_dir)
    return _written(spark, data_dir, "site_health", rp.site_health(c.fetches, c.records))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How page features move from week to week, to decide when models need new training."""
    names = pg.CONTENT_FEATURES + pg.METADATA_FEATURES + pg.STRUCTURE_FEATURES
    return _written(spark, data_dir, "feature_drift", rp.feature_drift(corpus(spark, data_dir).content, names))


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How pages moved in each topic's results between the first and the last stored response."""
    return _written(spark, data_dir, "ranking_changes", rp.ranking_changes(corpus(spark, data_dir).responses))


def link_graph_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link graph seen from each site."""
    c = corpus(spark, data_dir)
    return rp.domain_graph(c.vertices, c.edges, c.graph_scores)


def audit_percentiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """How audited pages of each probability band compare with pages that rank."""
    bands = sc.score_pages(advice.featurized_requests(spark, data_dir), "request_id").where("model = 'max'").select("request_id", "band")
    return rp.band_distribution(bands, advice.percentile_score(spark, data_dir).select("request_id", "score", "strength"), "request_id")


def _exported(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    path = dataset_output(spark, data_dir, name)
    storage.write_csv(rows, path)
    return storage.read_csv(spark, path, rows.schema)


def results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search results table as CSV, read back."""
    return _exported(spark, data_dir, "results_csv", crawl.serp_results_ingest(spark, data_dir))


def features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table as CSV for training elsewhere, read back."""
    return _exported(spark, data_dir, "features_csv", features.labelled_feature_table(spark, data_dir))
