"""Running daily counts of fetches while the crawl log arrives.

The stream keeps the identifier of every fetch it has counted, so copies count once however far
apart they arrive, and late fetches still count on their day. Each batch writes the new totals of the
days it changed into a folder of its own, which a replayed batch overwrites. Progress and state are in
the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesignals.operators.reports import utc_day
from pagesignals.sources import fetches as fe

COUNTS = {"accepted": None, "bad_status": "status", "bad_type": "content_type", "empty_body": "empty_body"}


def run_available(spark: SparkSession, source: str, totals_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Counts every fetch in the files that are there now, then stops."""
    reader = spark.readStream.schema(fe.PAGE_FETCHES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).select(
        "fetch_id", "domain", utc_day(F.col("fetched_at")).alias("day"),
        fe.rejection_reason(F.col("status"), F.col("content_type"), F.col("html")).alias("reason"))
    totals = rows.dropDuplicates(["fetch_id"]).groupBy("domain", "day").agg(
        F.count("*").alias("fetches"), *[F.count_if(F.col("reason").eqNullSafe(reason)).alias(name) for name, reason in COUNTS.items()])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{totals_path}/batch_id={batch_id}")

    totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write_batch).trigger(
        availableNow=True).start().awaitTermination()


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The latest totals of each domain and day."""
    names = ["fetches", *COUNTS]
    rows = spark.read.parquet(totals_path).groupBy("domain", "day").agg(F.max(F.struct("batch_id", *names)).alias("l"))
    return rows.select("domain", "day", *[f"l.{name}" for name in names])
