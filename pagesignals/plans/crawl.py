"""Jobs over the crawl log and the search responses, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that store a
table write it under the session's output folder (see
:func:`pagesignals.session.dataset_output`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesignals.functions import urls
from pagesignals.operators import crawl as cr
from pagesignals.operators import pages as pg
from pagesignals.operators import queries as qu
from pagesignals.plans.corpus import corpus
from pagesignals.session import dataset_output
from pagesignals.sources import fetches as fe
from pagesignals.sources import serp as se


def ingest_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the crawl log and write the page store by domain, rejects to quarantine."""
    c = corpus(spark, data_dir)
    return fe.ingest_page_fetches(
        spark, c.fetches,
        dataset_output(spark, data_dir, "page_store"),
        dataset_output(spark, data_dir, "page_quarantine"),
    )


def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.response_filter(corpus(spark, data_dir).fetches)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).records


def html_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed fields of every accepted page, flattened."""
    p = corpus(spark, data_dir).parsed
    return p.select(
        "fetch_id", "url",
        F.col("page.title").alias("title"), F.col("page.description").alias("description"),
        F.col("page.text").alias("text"), F.col("page.h1").alias("h1"), F.col("page.h2").alias("h2"),
        F.col("page.h3").alias("h3"), F.col("page.images").alias("images"),
        F.col("page.images_with_alt").alias("images_with_alt"),
        F.transform("page.anchors", lambda a: a["href"]).alias("hrefs"),
    )


def outbound_links(spark: SparkSession, data_dir: str) -> DataFrame:
    r = corpus(spark, data_dir).records
    return r.select("fetch_id", F.posexplode("outbound_links").alias("p", "link")).select(
        "fetch_id", (F.col("p") + 1).cast("int").alias("position"), "link"
    )


def normalize_url(spark: SparkSession, data_dir: str) -> DataFrame:
    f = corpus(spark, data_dir).fetches
    return f.select("url").distinct().select("url", urls.normalize_url("url").alias("normalized"))


def url_key(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    all_urls = (
        c.fetches.select("url")
        .unionByName(c.responses.select(F.col("source_url").alias("url")))
        .unionByName(c.read("audit_requests").select("url"))
        .filter(F.col("url").isNotNull())
        .distinct()
    )
    return all_urls.select("url", urls.url_key("url").alias("key"))


def stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    pages = c.fetches.select("url").distinct().select(
        F.lit("page").alias("kind"), F.col("url").alias("value"), urls.stable_id("url").alias("id")
    )
    qs = c.responses.select("query").distinct().select(
        F.lit("query").alias("kind"), F.col("query").alias("value"), urls.query_id("query").alias("id")
    )
    return pages.unionByName(qs)


def topic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return qu.topic_queries(corpus(spark, data_dir).records)


def build_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query table, written as Parquet and returned."""
    out = dataset_output(spark, data_dir, "queries")
    corpus(spark, data_dir).queries.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("source_url", "query", "query_id")


def page_query_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).page_query


def unique_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest accepted fetch per exact URL (ties by smaller fetch id)."""
    a = corpus(spark, data_dir).accepted
    first = a.groupBy("url").agg(F.min(F.struct("fetched_at", "fetch_id", "domain")).alias("f"))
    return first.select(
        "url", F.col("f.fetch_id").alias("fetch_id"), F.col("f.domain").alias("domain"),
        F.col("f.fetched_at").alias("fetched_at"),
    )


def url_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.url_scope_filter(corpus(spark, data_dir).records)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return cr.crawl_frontier(c.records, c.fetches)


def robots_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return cr.robots_filter(c.fetches, c.read("robots_rules"))


def crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return cr.crawl_reach(c.crawled_links, c.read("crawl_budgets"))


def serp_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.serp_flatten(corpus(spark, data_dir).responses)


def serp_results_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return se.serp_results_ingest(
        spark, c.responses,
        dataset_output(spark, data_dir, "serp_results"),
        dataset_output(spark, data_dir, "serp_quarantine"),
    )


def pending_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return qu.pending_queries(c.queries, c.usable_responses)


def top10_label(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return qu.label_top_k(c.queries, "source_url", c.results, 10).select(
        "source_url", "query_id", "is_top_10"
    )


def _page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    base = c.page_query.join(c.parsed.select("fetch_id", "page"), "fetch_id")
    return pg.page_features(base)


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_features(spark, data_dir).select("fetch_id", *pg.CONTENT_FEATURES)


def flesch_reading_ease(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_features(spark, data_dir).select("fetch_id", "flesch_reading_ease")


def keyword_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_features(spark, data_dir).select("fetch_id", "keyword_density")


def metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_features(spark, data_dir).select("fetch_id", *pg.METADATA_FEATURES)


def _structure(spark: SparkSession, data_dir: str) -> DataFrame:
    p = corpus(spark, data_dir).parsed
    feats = pg.structure_features(F.col("page"), F.col("url"))
    return p.select("fetch_id", *[c.alias(n) for n, c in feats.items()])


def heading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _structure(spark, data_dir).select("fetch_id", "h1_count", "h2_count", "h3_count")


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _structure(spark, data_dir).select("fetch_id", "internal_link_count", "external_link_count")


def image_alt_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _structure(spark, data_dir).select("fetch_id", "image_count", "alt_text_coverage")
