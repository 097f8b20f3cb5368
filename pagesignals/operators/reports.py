"""Reports over a crawl's sites, its features through time and its search results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesignals.functions import text as tx
from pagesignals.functions import urls
from pagesignals.operators.ranking import exact_percentiles
from pagesignals.sources import fetches as fe
from pagesignals.sources import serp as se


def utc_day(time: Column, days: int = 1) -> Column:
    """First date of the period of ``days`` that holds a time, in UTC; periods of 7 begin on Mondays."""
    first = 4 if days == 7 else 0  # the first Monday after 1970-01-01
    period = F.floor((F.unix_seconds(time) / 86400 - first) / days) * days + first
    return F.date_add(F.lit("1970-01-01").cast("date"), period.cast("int"))


def site_health(fetches: DataFrame, records: DataFrame) -> DataFrame:
    """Per domain: working and failed pages, broken links, pages without links to them, pages that share a topic.

    A page is a URL key and stands as its latest fetch left it. ``records`` hold the title and links
    of accepted fetches.
    """
    state = fetches.select(
        urls.url_key("url").alias("page"), "fetched_at", "fetch_id", "domain",
        fe.is_usable(F.col("status"), F.col("content_type"), F.col("html")).alias("works"))
    pages = state.groupBy("page").agg(F.max(F.struct("fetched_at", "fetch_id", "domain", "works")).alias("l")).select("page", "l.*")
    working = pages.where("works").join(records.select("fetch_id", "title", "outbound_links"), "fetch_id")
    links = working.select("domain", "page", F.explode("outbound_links").alias("link")).select(
        "domain", F.col("page").alias("source"), urls.url_key("link").alias("page")).where("source != page").distinct()
    broken = links.join(pages.where("not works").select("page"), "page").groupBy("domain").agg(F.count("*").alias("broken_links"))
    orphans = working.join(links.select("page"), "page", "left_anti").groupBy("domain").agg(F.count("*").alias("orphan_pages"))
    topics = working.select("domain", F.lower(tx.topic_query(F.col("title"))).alias("topic")).where("topic != ''")
    shared = topics.groupBy("domain", "topic").agg(F.count("*").alias("n")).where("n > 1").groupBy("domain").agg(F.sum("n").alias("shared_topic_pages"))
    counts = pages.groupBy("domain").agg(F.count_if("works").alias("pages"), F.count_if(~F.col("works")).alias("failed_pages"))
    return reduce(lambda a, b: a.join(b, "domain", "left"), [counts, broken, orphans, shared]).fillna(0)


def feature_drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per week and feature, the mean and its move since the last week with pages, in that week's deviations."""
    long = rows.select(utc_day(F.col("fetched_at"), 7).alias("week"), *features).unpivot(["week"], features, "feature", "value")
    weeks = long.groupBy("week", "feature").agg(
        F.count("*").alias("pages"), F.avg("value").alias("mean"),
        F.when(F.min("value") < F.max("value"), F.stddev_samp("value")).alias("deviation"))
    before = Window.partitionBy("feature").orderBy("week")  # a row per week
    shift = (F.col("mean") - F.lag("mean").over(before)) / F.lag("deviation").over(before)
    return weeks.withColumn("shift", shift).select(
        "week", "feature", "pages", "mean", F.when(F.abs("shift") < 1e-9, 0.0).otherwise(F.col("shift")).alias("shift"))


def ranking_changes(responses: DataFrame, count: int = 10) -> DataFrame:
    """Per topic and engine, each page's best rank in the earliest and the latest response, and its rise."""
    usable, _ = se.split_usable(responses, count)
    found = usable.select("query_id", "provider", "response_id", "received_at", F.col("items.url").alias("links"))
    time = F.struct("received_at", "response_id")
    ends = found.groupBy("query_id", "provider").agg(F.min(time)["response_id"].alias("first"), F.max(time)["response_id"].alias("last")).where("first != last")
    listed = found.join(ends, ["query_id", "provider"]).where("response_id in (first, last)").select(
        "query_id", "provider", (F.col("response_id") == F.col("last")).alias("is_last"), F.posexplode("links").alias("pos", "link"))
    ranks = listed.where(F.col("link").contains("://")).groupBy("query_id", "provider", urls.url_key("link").alias("page")).agg(
        F.min(F.when(~F.col("is_last"), F.col("pos") + 1)).alias("first_rank"), F.min(F.when(F.col("is_last"), F.col("pos") + 1)).alias("last_rank"))
    return ranks.withColumn("change", F.col("first_rank") - F.col("last_rank"))


def domain_graph(vertices: DataFrame, edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Per domain: its nodes, the links from them, the share that stays in the domain, and the mean PageRank."""
    domains = vertices.select("node", "domain")
    ends = edges.join(domains.withColumnsRenamed({"node": "src"}), "src").join(domains.withColumnsRenamed({"node": "dst", "domain": "target"}), "dst")
    links = ends.groupBy("domain").agg(F.count("*").alias("edges"), F.avg((F.col("domain") == F.col("target")).cast("double")).alias("internal_link_share"))
    nodes = domains.join(scores.select("node", "pagerank"), "node").groupBy("domain").agg(F.count("*").alias("nodes"), F.avg("pagerank").alias("mean_pagerank"))
    return nodes.join(links, "domain", "left").select("domain", "nodes", F.coalesce("edges", F.lit(0)).alias("edges"), "internal_link_share", "mean_pagerank")


BANDS = ["likely", "borderline", "below"]


def band_distribution(bands: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """Per probability band: its requests, how many have each strength, and how their scores are spread."""
    rows = bands.join(scores, key, "left")
    counts = rows.groupBy("band").agg(
        F.count("*").alias("requests"), *[F.count_if(F.col("strength") == s).alias(s) for s in ("strong", "moderate", "weak")],
        F.min("score").alias("score_min"), F.max("score").alias("score_max"), F.avg("score").alias("score_mean"))
    middle = exact_percentiles(rows.where("score is not null"), ["band"], "score", {"score_p25": 0.25, "score_median": 0.5, "score_p75": 0.75})
    all_bands = bands.sparkSession.createDataFrame([(b,) for b in BANDS], "band string")
    return all_bands.join(counts, "band", "left").join(middle, "band", "left").fillna(0, ["requests", "strong", "moderate", "weak"]).select(
        "band", "requests", "strong", "moderate", "weak", "score_min", "score_p25", "score_median", "score_p75", "score_max", "score_mean")
