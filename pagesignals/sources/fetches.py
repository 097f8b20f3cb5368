"""The crawl log: reading, validating and storing fetched pages.

A fetch is *usable* when its status is 200, its content type mentions
``html`` in any case, and its body holds a non-white-space character.
Deliveries of one ``fetch_id`` are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesignals.functions.text import is_blank

PAGE_FETCHES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("html", T.StringType()),
    ]
)

STORE_COLUMNS = ["fetch_id", "url", "domain", "fetched_at", "content_length", "html"]


def read_page_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Read the crawl log with its explicit schema."""
    return spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(path)


def rejection_reason(status: Column, content_type: Column, html: Column) -> Column:
    """First failing check among 'status', 'content_type' and 'empty_body', null when usable."""
    return (
        F.when(status.isNull() | (status != 200), F.lit("status"))
        .when(
            content_type.isNull() | ~F.lower(content_type).contains("html"), F.lit("content_type")
        )
        .when(is_blank(html), F.lit("empty_body"))
    )


def is_usable(status: Column, content_type: Column, html: Column) -> Column:
    return rejection_reason(status, content_type, html).isNull()


def response_filter(fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch_id with whether the record is a usable HTML page."""
    judged = fetches.select("fetch_id", is_usable(F.col("status"), F.col("content_type"), F.col("html")).alias("usable"))
    return judged.dropDuplicates(["fetch_id"])


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Distinct deliveries with a ``reason`` column (null for accepted rows)."""
    return fetches.dropDuplicates(["fetch_id"]).withColumn(
        "reason", rejection_reason(F.col("status"), F.col("content_type"), F.col("html"))
    )


def accepted_fetches(fetches: DataFrame) -> DataFrame:
    """Usable distinct fetches; ``content_length`` recomputed as code points of the body.

    Keeps ``status`` alongside the store columns for page records.
    """
    usable = fetches.filter(is_usable(F.col("status"), F.col("content_type"), F.col("html")))
    return usable.dropDuplicates(["fetch_id"]).select(
        "fetch_id",
        "url",
        "domain",
        "status",
        "fetched_at",
        F.length("html").cast("long").alias("content_length"),
        "html",
    )


def ingest_page_fetches(
    spark: SparkSession, fetches: DataFrame, store_path: str, quarantine_path: str,
    salt_buckets: int = 16,
) -> DataFrame:
    """Validate the crawl log and write the page store by domain, rejects to quarantine.

    Both outputs are overwritten, so a rerun gives the same store. The store
    is spread over ``salt_buckets`` hash buckets of ``fetch_id`` within each
    domain so that the largest domain is written by several tasks.
    """
    classified = classify_fetches(fetches)
    accepted = classified.filter(F.col("reason").isNull()).select(
        "fetch_id", "url", "domain", "fetched_at",
        F.length("html").cast("long").alias("content_length"), "html",
    )
    (
        accepted.repartition("domain", F.pmod(F.xxhash64("fetch_id"), F.lit(salt_buckets)))
        .write.mode("overwrite")
        .partitionBy("domain")
        .parquet(store_path)
    )
    (
        classified.filter(F.col("reason").isNotNull())
        .select("fetch_id", "url", "domain", "status", "content_type", "fetched_at", "reason")
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    return read_page_store(spark, store_path)


def read_page_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(store_path).select(*STORE_COLUMNS)
