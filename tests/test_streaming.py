"""Streaming ingest over several arrival files, with a stop and a restart, equals the batch job."""

import json
import os
import tempfile
from datetime import datetime, timedelta

from pagesignals.sources import serp as se
from pagesignals.streaming import serp_ingest


def _body(provider, urls):
    # Made-up search responses for the test, in the two stored shapes.
    if provider == "web_api":
        return json.dumps({"query": {"original": "q"}, "web": {"results": [{"url": u, "title": "t"} for u in urls]}})
    return json.dumps({"search_parameters": {"q": "q"}, "organic_results": [
        {"position": i + 1, "link": u, "title": "t", "snippet": "s"} for i, u in enumerate(urls)]})


def _rows():
    t0 = datetime(2026, 3, 1)
    rows = []
    for i in range(12):
        provider = "web_api" if i % 2 else "organic_api"
        body = _body(provider, [f"https://r{i}.example/{k}" for k in range(3 + i % 9)])
        if i == 4:
            body = body[:40]
        if i == 5:
            body = None
        rows.append((i, f"q{i % 5}", f"query {i % 5}", f"https://src.example/{i}", provider, body,
                     t0 + timedelta(hours=i)))
    rows.append((99, "q1", "query 1", "https://src.example/late", "web_api",
                 _body("web_api", ["https://late.example/a"]), t0 - timedelta(days=3)))
    rows.append(rows[0])
    return rows


def test_stream_restart_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    arrivals = os.path.join(root, "arrivals")
    rows = _rows()
    df_all = spark.createDataFrame(rows, se.SERP_RESPONSES_SCHEMA)
    chunks = [rows[:5], rows[5:10], rows[10:]]
    results, quarantine, ckpt = (os.path.join(root, n) for n in ("results", "quarantine", "ckpt"))
    os.makedirs(arrivals)
    for n, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, se.SERP_RESPONSES_SCHEMA).toPandas().to_parquet(
            os.path.join(arrivals, f"part{n}.parquet"), index=False, coerce_timestamps="us")
        serp_ingest.run_available(spark, arrivals, results, quarantine, ckpt, file_pattern="*.parquet")
    serp_ingest.run_available(spark, arrivals, results, quarantine, ckpt, file_pattern="*.parquet")
    got = sorted(serp_ingest.read_results(spark, results).collect())
    usable, _ = se.split_usable(df_all)
    want = sorted(se.first_usable_results(usable).select(*se.RESULT_COLUMNS).collect())
    assert got == want
    assert {r.response_id for r in got if r.query_id == "q1"} == {99}
    assert {r.response_id for r in serp_ingest.read_quarantine(spark, quarantine).collect()} == {4, 5}
