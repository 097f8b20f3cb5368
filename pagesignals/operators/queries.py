"""Topic queries and labels: which query a page is judged on, and whether it ranks.

The query table holds one topic query per crawled URL. Its order is the
crawl order ``(domain, fetch_id)``: the *first* surviving row per exact URL
forms the table, and when several rows share a URL key the *last* one
decides a page's query. Both choices are written as ``min``/``max`` of a
struct so that Spark aggregates them partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesignals.functions import text as tx
from pagesignals.functions import urls

MIN_QUERY_LEN = 3
MAX_QUERY_LEN = 80


def topic_queries(records: DataFrame) -> DataFrame:
    """Per accepted fetch: its stored title and the derived topic query."""
    return records.select("fetch_id", "title", tx.topic_query("title").alias("query"))


def build_queries_ordered(
    records: DataFrame, min_len: int = MIN_QUERY_LEN, max_len: int = MAX_QUERY_LEN
) -> DataFrame:
    """The query table plus the ``(domain, fetch_id)`` of the row each entry came from."""
    q = records.select(
        "url", "domain", "fetch_id", tx.topic_query("title").alias("query")
    ).filter(F.length("query").between(min_len, max_len))
    first = q.groupBy("url").agg(F.min(F.struct("domain", "fetch_id", "query")).alias("f"))
    return first.select(
        F.col("url").alias("source_url"),
        F.col("f.query").alias("query"),
        urls.query_id(F.col("f.query")).alias("query_id"),
        F.col("f.domain").alias("order_domain"),
        F.col("f.fetch_id").alias("order_fetch_id"),
    )


def build_queries(records: DataFrame, min_len: int = MIN_QUERY_LEN, max_len: int = MAX_QUERY_LEN):
    return build_queries_ordered(records, min_len, max_len).select("source_url", "query", "query_id")


def query_per_key(queries_ordered: DataFrame) -> DataFrame:
    """The last query row per URL key in crawl order."""
    return (
        queries_ordered.withColumn("key", urls.url_key("source_url"))
        .groupBy("key")
        .agg(F.max(F.struct("order_domain", "order_fetch_id", "query_id", "query")).alias("l"))
        .select("key", F.col("l.query_id").alias("query_id"), F.col("l.query").alias("query"))
    )


def page_query_join(records: DataFrame, queries_ordered: DataFrame) -> DataFrame:
    """Accepted pages with the topic query of their URL key; pages without one drop out."""
    keyed = records.withColumn("key", urls.url_key("url"))
    return keyed.join(query_per_key(queries_ordered), "key", "inner")


def top_result_keys(results: DataFrame, k: int = 10) -> DataFrame:
    """Distinct ``(query_id, key)`` of stored results ranked within the top ``k``."""
    return (
        results.filter(F.col("rank") <= k)
        .select("query_id", urls.url_key("url").alias("result_key"))
        .distinct()
    )


def label_top_k(rows: DataFrame, url_col: str, results: DataFrame, k: int = 10) -> DataFrame:
    """Adds ``is_top_10``: 1 when the row's URL key is among its query's top-k result keys."""
    hits = top_result_keys(results, k).withColumn("_hit", F.lit(1))
    keyed = rows.withColumn("_key", urls.url_key(url_col))
    joined = keyed.join(
        hits,
        (keyed["query_id"] == hits["query_id"]) & (keyed["_key"] == hits["result_key"]),
        "left",
    ).drop(hits["query_id"]).drop("result_key")
    return joined.withColumn(
        "is_top_10", F.coalesce(F.col("_hit"), F.lit(0)).cast("int")
    ).drop("_hit", "_key")


def engine_labels(rows: DataFrame, usable_responses: DataFrame) -> DataFrame:
    """``(fetch_id, provider, label)``: whether each search engine's answer to a page's query lists the page.

    An engine's answer is its earliest usable response to the query, then the one with
    the smallest id. Pages whose query an engine never answered have no row for it.
    """
    answers = usable_responses.groupBy("query_id", "provider").agg(
        F.min_by(F.transform("items", lambda item: urls.url_key(item["url"])), F.struct("received_at", "response_id")).alias("listed"))
    pages = rows.select("fetch_id", "query_id", urls.url_key("url").alias("_key"))
    listed = F.coalesce(F.array_contains("listed", F.col("_key")), F.lit(False))
    return pages.join(answers, "query_id").select("fetch_id", "provider", listed.cast("int").alias("label"))


def pending_queries(queries: DataFrame, usable_responses: DataFrame) -> DataFrame:
    """Query rows whose query id has no usable stored response."""
    answered = usable_responses.select("query_id").distinct()
    return queries.join(answered, "query_id", "left_anti").select("source_url", "query", "query_id")
