"""Streaming ingest of arriving search responses into the results table.

Responses are read as a file stream with an explicit schema. A stateful
aggregation keeps, per ``query_id``, the usable response with the earliest
``received_at`` (ties: smallest ``response_id``); ``min`` is idempotent, so
redelivered records and replayed batches change nothing, and a late
response with an earlier time replaces the stored one.

Each micro-batch emits only the queries whose winner changed (update mode).
``foreachBatch`` writes their result rows to ``<results>/batch_id=<id>``,
overwriting that folder, so a replayed batch writes the same files. The
current table is, per query, the rows of the latest batch that touched it
(:func:`read_results`). Progress and aggregation state live in the
checkpoint folder, so a stopped job resumes where it stopped. Unusable
responses go to a quarantine through Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagesignals.sources import serp as se
from pagesignals.sources import storage


def _itemised(stream: DataFrame, count: int) -> DataFrame:
    return stream.withColumn("items", se._items("body", "provider", count))


def start(
    spark: SparkSession,
    source: str,
    results_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    count: int = 10,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_pattern: str | None = None,
) -> list[StreamingQuery]:
    """Start the results and quarantine streams over the response files in ``source``.

    ``source`` is a folder, or a pattern of files and folders. ``file_pattern`` limits the stream to file names matching a glob.
    """
    reader = spark.readStream.schema(se.SERP_RESPONSES_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    items = _itemised(reader.parquet(source), count)
    n = F.coalesce(F.size("items"), F.lit(-1))

    winners = items.filter(n > 0).groupBy("query_id").agg(
        F.min(F.struct("received_at", "response_id", "query", "source_url", "items")).alias("w")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "query_id", F.col("w.response_id").alias("response_id"), F.col("w.query").alias("query"),
            F.col("w.source_url").alias("source_url"), F.posexplode("w.items").alias("pos", "item"),
        ).select(
            "query_id", (F.col("pos") + 1).cast("int").alias("rank"), "response_id", "query", "source_url",
            F.col("item.url").alias("url"), F.col("item.title").alias("title"),
            F.col("item.snippet").alias("snippet"),
        )
        rows.write.mode("overwrite").parquet(f"{results_path.rstrip('/')}/batch_id={batch_id}")

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    q1 = trig(
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/results")
        .foreachBatch(write_batch)
    ).start()
    quarantine = items.filter(n <= 0).select(
        "response_id", "query_id", "provider", "received_at",
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("items").isNull(), F.lit("no_result_list"))
        .otherwise(F.lit("empty_result_list")).alias("reason"),
    )
    q2 = trig(
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/quarantine")
        .option("path", quarantine_path)
    ).start()
    return [q1, q2]


def run_available(spark: SparkSession, source: str, results_path: str, quarantine_path: str,
                  checkpoint_path: str, count: int = 10, max_files_per_trigger: int | None = None,
                  file_pattern: str | None = None) -> None:
    """Process every response file present now, then stop."""
    for q in start(spark, source, results_path, quarantine_path, checkpoint_path, count,
                   max_files_per_trigger, available_now=True, file_pattern=file_pattern):
        q.awaitTermination()


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    """The current results table: per query, the rows written by its latest batch."""
    if not storage.path_exists(spark, results_path):
        return spark.createDataFrame([], "query_id string, rank int, response_id bigint, query string, "
                                         "source_url string, url string, title string, snippet string")
    all_rows = spark.read.parquet(results_path)
    latest = all_rows.groupBy("query_id").agg(F.max("batch_id").alias("batch_id"))
    return all_rows.join(latest, ["query_id", "batch_id"], "left_semi").select(*se.RESULT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).dropDuplicates(["response_id"])
