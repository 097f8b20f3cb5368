"""Streaming jobs, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesignals.plans.corpus import table_path
from pagesignals.session import dataset_output
from pagesignals.sources import storage
from pagesignals.streaming import crawl_monitor as monitor
from pagesignals.streaming import serp_ingest


def _ingest_folder(spark: SparkSession, root: str, source: str) -> str:
    """The folder below ``root`` with the stream's progress over the files of ``source``.

    A file stream reads each path once. Where a file that it knows was rewritten
    or removed, the stream starts again in a new folder. The file list is
    written before the stream runs, so an interrupted run is held against it too.
    """
    runs = [p.rpartition("=")[2] for p in storage.list_dir(spark, root)] if storage.path_exists(spark, root) else []
    last = max((int(r) for r in runs if r.isdigit()), default=0)
    files = storage.source_files(spark, source)
    known = f"{root}/run={last}/files"
    if storage.path_exists(spark, f"{known}/_SUCCESS"):
        gone = spark.read.parquet(known).join(files, ["path", "length", "modificationTime"], "left_anti")
        last += not gone.isEmpty()
    files.write.mode("overwrite").parquet(f"{root}/run={last}/files")
    return f"{root}/run={last}"


def serp_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored responses as a stream and return the results table.

    The stream's checkpoint lives beside its output, so running the job again
    picks up only responses that arrived since, and adds nothing twice. The
    table itself holds the current rows of each query alone.
    """
    source = table_path(data_dir, "serp_responses")
    root = dataset_output(spark, data_dir, "serp_stream")
    folder = _ingest_folder(spark, root, source)
    # As a pattern, since a stream takes a plain path for a folder.
    serp_ingest.run_available(
        spark, f"{source[:-1]}[{source[-1]}]", f"{folder}/results", f"{folder}/quarantine", f"{folder}/_checkpoint",
    )
    table = dataset_output(spark, data_dir, "serp_stream_results")
    serp_ingest.read_results(spark, f"{folder}/results").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def crawl_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches per domain and day, counted as the crawl log arrives; a further run only reads new files."""
    source = table_path(data_dir, "page_fetches")
    folder = _ingest_folder(spark, dataset_output(spark, data_dir, "crawl_monitor"), source)
    monitor.run_available(spark, f"{source[:-1]}[{source[-1]}]", f"{folder}/totals", f"{folder}/_checkpoint")
    return monitor.read_totals(spark, f"{folder}/totals")
