"""Crawl planning over stored pages: scope, frontier, robots rules and reach.

The live crawler is replaced by table jobs over the crawl log: which
discovered links a domain's crawl may follow, which are still unfetched,
whether robots rules allow a URL, and which pages a breadth-first crawl from
each domain's seed reaches within its page budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesignals.functions import urls
from pagesignals.session import materialize

DEFAULT_PAGE_LIMIT = 300
DEFAULT_AGENT = "SiteLens"
RULES_BROADCAST_LIMIT = 1_000_000


def discovered_links(records: DataFrame) -> DataFrame:
    """Distinct ``(domain, link)`` over the outbound links of accepted fetches."""
    return records.select("domain", F.explode("outbound_links").alias("link")).distinct()


def url_scope_filter(records: DataFrame) -> DataFrame:
    return discovered_links(records).withColumn("in_scope", urls.in_crawl_scope("link", "domain"))


def crawl_frontier(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """In-scope discovered links whose fetch identity matches no fetched URL (any status)."""
    seen = fetches.select(urls.normalize_url("url").alias("link")).distinct()
    scoped = discovered_links(records).filter(urls.in_crawl_scope("link", "domain"))
    return scoped.join(seen, "link", "left_anti").select("domain", "link")


def robots_target(url: str) -> F.Column:
    path = urls.url_path(url)
    query = F.regexp_extract(F.col(url), r"^[^#]*?\?([^#]*)", 1)
    base = F.when(path == "", F.lit("/")).otherwise(path)
    return F.when(query != "", F.concat(base, F.lit("?"), query)).otherwise(base)


def robots_filter(fetches: DataFrame, rules: DataFrame, agent: str = DEFAULT_AGENT) -> DataFrame:
    """Whether each distinct ``(domain, url)`` may be fetched under its domain's rules.

    The group is the rules of the named agent (any case), else those of
    ``*``; the first rule by line whose prefix starts the target decides;
    an empty prefix matches everything and allows. No group or no match allows.
    """
    r = rules.select("domain", F.lower("agent").alias("agent"), "line_no", "allow", "prefix")
    has_own = r.groupBy("domain").agg(F.max(F.col("agent") == agent.lower()).alias("own"))
    group = r.join(has_own, "domain").filter(
        F.when(F.col("own"), F.col("agent") == agent.lower()).otherwise(F.col("agent") == "*")
    ).select("domain", "line_no", (F.col("allow") | (F.col("prefix") == "")).alias("allow"), "prefix")
    side = F.broadcast(group) if rules.count() <= RULES_BROADCAST_LIMIT else group
    targets = fetches.select("domain", "url").distinct().withColumn("target", robots_target("url"))
    hits = targets.join(side, "domain").filter(F.col("target").startswith(F.col("prefix")))
    first = hits.groupBy("domain", "url").agg(F.min_by("allow", "line_no").alias("decided"))
    return targets.join(first, ["domain", "url"], "left").select(
        "domain", "url", F.coalesce("decided", F.lit(True)).alias("allowed")
    )


def crawl_reach(records: DataFrame, budgets: DataFrame) -> DataFrame:
    """Pages reached breadth-first from each domain's seed, first ``page_limit`` by ``(depth, url)``.

    All domains advance together, one level per round: the frontier joins
    the link table on the fetch identity, keeps in-scope links and drops
    visited ones. A domain stops expanding once it has ``page_limit`` pages,
    since deeper pages could no longer enter its first ``page_limit``.
    """
    links = materialize(
        records.select(urls.normalize_url("url").alias("url"), F.explode("outbound_links").alias("link"))
        .distinct()
    )
    seeds = budgets.select(
        "domain",
        urls.normalize_url(F.concat(F.lit("https://"), F.col("domain"), F.col("seed_path"))).alias("url"),
        F.coalesce(F.col("page_limit"), F.lit(DEFAULT_PAGE_LIMIT)).alias("limit"),
    )
    limits = materialize(seeds.select("domain", "limit"))
    visited = materialize(seeds.select("domain", "url", F.lit(0).alias("depth")))
    frontier = visited
    depth = 0
    while True:
        counts = visited.groupBy("domain").agg(F.count("*").alias("n")).join(limits, "domain")
        open_domains = counts.filter(F.col("n") < F.col("limit")).select("domain")
        step = (
            frontier.join(open_domains, "domain", "left_semi")
            .join(links, "url")
            .select("domain", F.col("link").alias("url"))
            .filter(urls.in_crawl_scope("url", "domain"))
            .distinct()
            .join(visited.select("domain", "url"), ["domain", "url"], "left_anti")
            .withColumn("depth", F.lit(depth + 1))
        )
        step = materialize(step)
        if step.limit(1).count() == 0:
            break
        visited = materialize(visited.unionByName(step))
        frontier = step
        depth += 1
    ranked = visited.join(limits, "domain").withColumn(
        "r", F.row_number().over(Window.partitionBy("domain").orderBy("depth", "url"))
    )
    return ranked.filter(F.col("r") <= F.col("limit")).select("domain", "url", F.col("depth").cast("int"))
