"""Jobs follow inputs that were added to or rewritten in place."""

import json
import os
import tempfile
from datetime import datetime

from pagesignals.plans.streams import serp_incremental_ingest
from pagesignals.sources import serp, storage


def _responses(spark, path, ids, host):
    # Made-up search responses for the test.
    body = json.dumps({"web": {"results": [{"url": f"https://{host}.example/", "title": "t"}]}})
    rows = [(i, f"q{i}", f"query {i}", "https://src.example/", "web_api", body, datetime(2026, 3, 1)) for i in ids]
    spark.createDataFrame(rows, serp.SERP_RESPONSES_SCHEMA).toPandas().to_parquet(path, index=False, coerce_timestamps="us")


def _hosts(spark, folder):
    return {r.query_id: r.url.split("/")[2].split(".")[0] for r in serp_incremental_ingest(spark, folder).collect()}


def test_ingest_of_a_folder_that_grows_and_changes(spark):
    folder = tempfile.mkdtemp(prefix="reruns-")
    table = os.path.join(folder, "serp_responses.parquet")
    os.makedirs(table)
    _responses(spark, f"{table}/a.parquet", [1, 2], "old")
    assert _hosts(spark, folder) == {"q1": "old", "q2": "old"}
    _responses(spark, f"{table}/b.parquet", [3], "added")
    assert _hosts(spark, folder) == {"q1": "old", "q2": "old", "q3": "added"}
    _responses(spark, f"{table}/a.parquet", [1, 2, 4], "rewritten")
    assert _hosts(spark, folder) == {"q1": "rewritten", "q2": "rewritten", "q3": "added", "q4": "rewritten"}


def test_ingest_of_a_single_file(spark):
    folder = tempfile.mkdtemp(prefix="reruns-")
    _responses(spark, f"{folder}/serp_responses.parquet", [1], "old")
    assert _hosts(spark, folder) == _hosts(spark, folder) == {"q1": "old"}


def test_stored_graph_is_rebuilt_for_another_version(spark):
    folder = tempfile.mkdtemp(prefix="reruns-") + "/graph"

    def stored(version, target):
        nodes = spark.createDataFrame([("a",), (target,)], "node string")
        edges = spark.createDataFrame([("a", target)], "src string, dst string")
        return storage.load_or_build_graph(spark, folder, version, lambda: (nodes, edges))[1].first().dst

    assert [stored("1", "b"), stored("1", "c"), stored("2", "d")] == ["b", "b", "d"]


def test_tables_version_changes_with_the_files(spark):
    path = tempfile.mkdtemp(prefix="reruns-") + "/t.parquet"
    before = storage.tables_version(spark, [path])
    _responses(spark, path, [1], "x")
    first = storage.tables_version(spark, [path])
    assert before != first == storage.tables_version(spark, [path])
    _responses(spark, path, [1, 2], "x")
    assert storage.tables_version(spark, [path]) != first
