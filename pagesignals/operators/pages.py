"""Per-page records and the content, metadata and structure features.

Every function here takes the *parsed* table: accepted fetches with a
``page`` struct column produced by :func:`pagesignals.operators.html.parse_page`.
All measures are native expressions over that struct, so a page is parsed
once however many features are read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesignals.functions import text as tx
from pagesignals.functions import urls
from pagesignals.operators.html import parse_page

CONTENT_FEATURES = [
    "text_length", "word_count", "sentence_count", "flesch_reading_ease", "keyword_density",
]
METADATA_FEATURES = [
    "title_length", "has_meta_description", "meta_description_length", "keyword_in_title",
]
STRUCTURE_FEATURES = [
    "h1_count", "h2_count", "h3_count", "internal_link_count", "external_link_count",
    "image_count", "alt_text_coverage",
]
GRAPH_FEATURES = ["pagerank", "hits_hub", "hits_authority", "in_degree", "out_degree", "clustering"]
NUMERIC_FEATURES = CONTENT_FEATURES + METADATA_FEATURES + STRUCTURE_FEATURES + GRAPH_FEATURES
IDENTIFIERS = ["url", "domain", "query_id", "query"]
LABEL = "is_top_10"

TITLE_LIMIT = 300


def parse_pages(accepted: DataFrame) -> DataFrame:
    """Accepted fetches with the parsed ``page`` struct; the raw body is dropped."""
    return accepted.withColumn("page", parse_page("url", "html")).drop("html")


def stored_title(page: Column) -> Column:
    """Title as stored with a page record: stripped and cut to 300 code points."""
    return F.substring(tx.strip(F.coalesce(page["title"], F.lit(""))), 1, TITLE_LIMIT)


def full_title(page: Column) -> Column:
    """Stripped, uncut title used by the metadata features."""
    return tx.strip(F.coalesce(page["title"], F.lit("")))


def outbound_links(page: Column) -> Column:
    """Resolved http(s) links in document order, with the fetch identity applied."""
    kept = F.filter(
        page["anchors"],
        lambda a: a["resolved"].startswith("http://") | a["resolved"].startswith("https://"),
    )
    return F.transform(kept, lambda a: urls.normalize_url(a["resolved"]))


def page_records(parsed: DataFrame) -> DataFrame:
    """Stored page record per accepted fetch."""
    return parsed.select(
        "fetch_id", "url", "domain", "status", "fetched_at", "content_length",
        stored_title(F.col("page")).alias("title"),
        outbound_links(F.col("page")).alias("outbound_links"),
    )


def with_text_stats(rows: DataFrame) -> DataFrame:
    """Adds the five content features; expects ``page`` and ``query``."""
    text, measured = F.coalesce(F.col("page.text"), F.lit("")), CONTENT_FEATURES[1:]
    found = rows.withColumn("_measures", tx.measures(text, F.coalesce(F.col("query"), F.lit(""))))
    return found.select("*", F.length(text).cast("double").alias("text_length"), *[F.col(f"_measures.{n}") for n in measured]).drop("_measures")


def metadata_features(page: Column, query: Column) -> dict[str, Column]:
    title = full_title(page)
    desc = tx.strip(F.coalesce(page["description"], F.lit("")))
    return {
        "title_length": F.length(title).cast("double"),
        "has_meta_description": F.when(desc != "", 1.0).otherwise(0.0),
        "meta_description_length": F.length(desc).cast("double"),
        "keyword_in_title": tx.shares_term(query, title),
    }


_SKIPPED_HREF = r"^(#|javascript:|mailto:|tel:)"


def _link_kind_counts(page: Column, page_url: Column) -> tuple[Column, Column]:
    page_host = urls.url_authority(page_url)

    def counted(a: Column) -> Column:
        h = tx.strip(a["href"])
        return (h != "") & ~h.rlike(_SKIPPED_HREF)

    def host(a: Column) -> Column:
        return F.coalesce(urls.url_authority(a["resolved_stripped"]), F.lit(""))

    def internal(a: Column) -> Column:
        lh = host(a)
        return (
            (lh == page_host)
            | lh.endswith(F.concat(F.lit("."), page_host))
            | page_host.endswith(F.concat(F.lit("."), lh))
        )

    kept = F.filter(page["anchors"], counted)
    n_int = F.size(F.filter(kept, internal))
    n_ext = F.size(F.filter(kept, lambda a: ~internal(a) & (host(a) != "")))
    return n_int.cast("double"), n_ext.cast("double")


def structure_features(page: Column, page_url: Column) -> dict[str, Column]:
    n_int, n_ext = _link_kind_counts(page, page_url)
    images = page["images"].cast("double")
    return {
        "h1_count": page["h1"].cast("double"),
        "h2_count": page["h2"].cast("double"),
        "h3_count": page["h3"].cast("double"),
        "internal_link_count": n_int,
        "external_link_count": n_ext,
        "image_count": images,
        "alt_text_coverage": F.when(images > 0, page["images_with_alt"] / images).otherwise(0.0),
    }


def page_features(parsed_with_query: DataFrame) -> DataFrame:
    """Adds the 16 content, metadata and structure features; expects ``page``, ``url``, ``query``."""
    page, q, u = F.col("page"), F.coalesce(F.col("query"), F.lit("")), F.col("url")
    feats = {**metadata_features(page, q), **structure_features(page, u)}
    return with_text_stats(parsed_with_query).select("*", *[c.alias(n) for n, c in feats.items()])
