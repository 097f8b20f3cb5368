"""Stored search-engine responses: decoding both body shapes into ranked results.

``web_api`` bodies hold ``web.results[]`` with ``url``, ``title`` and
``description``; ``organic_api`` bodies hold ``organic_results[]`` with
``link``, ``title`` and ``snippet``. Both are mapped to one result schema,
ranked from 1 by list position (a ``position`` field is ignored).
A response is *usable* when it yields at least one result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERP_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

_ITEM_WEB = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
_ITEM_ORGANIC = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("snippet", T.StringType()),
    ]
)
BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "web", T.StructType([T.StructField("results", T.ArrayType(_ITEM_WEB))])
        ),
        T.StructField("organic_results", T.ArrayType(_ITEM_ORGANIC)),
    ]
)

RESULT_COLUMNS = [
    "query_id", "rank", "response_id", "query", "source_url", "url", "title", "snippet",
]


def read_serp_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SERP_RESPONSES_SCHEMA).parquet(path)


def _items(body_col: str, provider_col: str, count: int):
    parsed = F.from_json(F.col(body_col), BODY_SCHEMA, {"mode": "PERMISSIVE"})
    web = F.transform(
        parsed["web"]["results"],
        lambda x: F.struct(
            F.coalesce(x["url"], F.lit("")).alias("url"),
            F.coalesce(x["title"], F.lit("")).alias("title"),
            F.coalesce(x["description"], F.lit("")).alias("snippet"),
        ),
    )
    organic = F.transform(
        parsed["organic_results"],
        lambda x: F.struct(
            F.coalesce(x["link"], F.lit("")).alias("url"),
            F.coalesce(x["title"], F.lit("")).alias("title"),
            F.coalesce(x["snippet"], F.lit("")).alias("snippet"),
        ),
    )
    items = (
        F.when(F.col(provider_col) == "web_api", web)
        .when(F.col(provider_col) == "organic_api", organic)
    )
    return F.slice(items, 1, count)


def with_items(responses: DataFrame, count: int = 10) -> DataFrame:
    """Distinct responses with an ``items`` array of their first ``count`` results."""
    return responses.dropDuplicates(["response_id"]).withColumn(
        "items", _items("body", "provider", count)
    )


def serp_flatten(responses: DataFrame, count: int = 10) -> DataFrame:
    """One row per result among the first ``count`` of each distinct response."""
    return with_items(responses, count).select(
        "response_id", "query_id", "query", "source_url", "provider",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "response_id", "query_id", "query", "source_url", "provider",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.url").alias("url"),
        F.col("item.title").alias("title"),
        F.col("item.snippet").alias("snippet"),
    )


def split_usable(responses: DataFrame, count: int = 10) -> tuple[DataFrame, DataFrame]:
    """(usable responses with items, quarantine rows of unusable ones with a reason)."""
    itemised = with_items(responses, count)
    n = F.coalesce(F.size("items"), F.lit(-1))
    usable = itemised.filter(n > 0)
    quarantine = itemised.filter(n <= 0).select(
        "response_id", "query_id", "provider", "received_at",
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("items").isNull(), F.lit("no_result_list"))
        .otherwise(F.lit("empty_result_list"))
        .alias("reason"),
    )
    return usable, quarantine


def first_usable_results(usable: DataFrame) -> DataFrame:
    """Results of each query's winning response: earliest ``received_at``, then smallest id."""
    winners = usable.groupBy("query_id").agg(
        F.min(F.struct("received_at", "response_id"))["response_id"].alias("response_id")
    )
    chosen = usable.join(winners, ["query_id", "response_id"], "left_semi")
    return chosen.select(
        "query_id", "response_id", "query", "source_url",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "query_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "response_id", "query", "source_url",
        F.col("item.url").alias("url"),
        F.col("item.title").alias("title"),
        F.col("item.snippet").alias("snippet"),
    )


def serp_results_ingest(
    spark: SparkSession, responses: DataFrame, results_path: str, quarantine_path: str,
    count: int = 10,
) -> DataFrame:
    """Write the search results table (one row per query and rank) and the quarantine."""
    usable, quarantine = split_usable(responses, count)
    first_usable_results(usable).write.mode("overwrite").parquet(results_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(results_path).select(*RESULT_COLUMNS)
