"""Reports on small crawls made up for the test, with expected values worked out by hand."""

import json
from datetime import datetime, timedelta

import pytest

from pagesignals.operators import pages as pg
from pagesignals.operators import reports as rp
from pagesignals.sources import fetches as fe
from pagesignals.sources import serp as se
from pagesignals.sources import storage
from pagesignals.streaming import crawl_monitor as monitor

MONDAY = datetime(2026, 3, 2)


def page(*links, title="T"):
    return f"<html><title>{title}</title><body>text {' '.join(f'<a href={link}>x</a>' for link in links)}</body></html>"


def fetches(spark, rows):
    full = [(i, url, domain, status, kind, MONDAY + timedelta(hours=hours), None, html) for i, url, domain, status, kind, hours, html in rows]
    return spark.createDataFrame(full, fe.PAGE_FETCHES_SCHEMA)


CRAWL = [
    (1, "https://a.example/", "a", 200, "text/html", 0, page("/x", "/gone", "/never", "/#top", title="Shared topic")),
    (2, "https://a.example/x", "a", 200, "text/html", 1, page("https://b.example/", title="shared TOPIC")),
    (3, "https://a.example/gone", "a", 200, "text/html", 1, page("/x")),
    (4, "https://a.example/gone/", "a", 404, "text/html", 2, None),
    (5, "https://b.example/", "b", 200, "TEXT/HTML", 0, page("https://a.example/gone", "https://a.example/gone/")),
    (6, "https://c.example/", "c", 200, "application/pdf", -24 * 40, "%PDF"),
    (7, "https://b.example/blank", "b", 200, "text/html", 30, " \n"),
    (2, "https://a.example/x", "a", 200, "text/html", 1, page("https://b.example/", title="shared TOPIC")),
]


def test_site_health(spark):
    rows = fetches(spark, CRAWL)
    records = pg.page_records(pg.parse_pages(fe.accepted_fetches(rows)))
    found = {r.domain: tuple(r)[1:] for r in rp.site_health(rows, records).collect()}
    # pages, failed, broken links, orphans, pages that share a topic
    assert found == {"a": (2, 1, 1, 1, 2), "b": (1, 1, 1, 0, 0), "c": (0, 1, 0, 0, 0)}


def test_crawl_monitor_counts_once_after_a_restart(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "totals", "checkpoint"))
    first, second = CRAWL[:4], [*CRAWL[4:], CRAWL[0]]
    fetches(spark, first).coalesce(1).write.parquet(f"{source}/part=1")
    monitor.run_available(spark, f"{source}/*", out, checkpoint, 1)
    fetches(spark, second).repartition(3).write.parquet(f"{source}/part=2")
    monitor.run_available(spark, f"{source}/*", out, checkpoint, 1)
    monitor.run_available(spark, f"{source}/*", out, checkpoint, 1)
    found = {(r.domain, str(r.day)): tuple(r)[2:] for r in monitor.read_totals(spark, out).collect()}
    assert found == {("a", "2026-03-02"): (4, 3, 1, 0, 0), ("b", "2026-03-02"): (1, 1, 0, 0, 0),
                     ("b", "2026-03-03"): (1, 0, 0, 0, 1), ("c", "2026-01-21"): (1, 0, 0, 1, 0)}


def test_feature_drift_skips_weeks_without_pages(spark):
    weeks = {0: [1.0, 3.0], 21: [4.0], 28: [5.0, 5.0], 35: [7.0], -1: [2.0, 2.0]}  # day from a Monday: values
    rows = [(MONDAY + timedelta(days=d), v, 1.0) for d, values in weeks.items() for v in values]
    found = rp.feature_drift(spark.createDataFrame(rows, "fetched_at timestamp, a double, b double"), ["a", "b"])
    assert [(str(r.week), r.pages, r["mean"], r["shift"]) for r in found.where("feature = 'a'").orderBy("week").collect()] == [
        ("2026-02-23", 2, 2.0, None), ("2026-03-02", 2, 2.0, None), ("2026-03-23", 1, 4.0, pytest.approx(2 / 2**0.5)),
        ("2026-03-30", 2, 5.0, None), ("2026-04-06", 1, 7.0, None)]
    assert found.where("feature = 'b' and shift is not null").isEmpty()


def test_ranking_changes(spark):
    def response(i, query, hours, urls):
        body = json.dumps({"web": {"results": [{"url": u} for u in urls]}}) if urls is not None else "{"
        return i, query, query, "https://s.example/", "web_api", body, MONDAY + timedelta(hours=hours)

    a, b, c = "https://a.example/P", "http://A.example/p/?q=1", "https://c.example/"
    rows = [response(1, "q", 0, [c, a, "no scheme", None]), response(2, "q", 5, ["x://between/"]), response(3, "q", 9, [b, "https://d.example", a]),
            response(4, "q", 20, None), response(5, "once", 0, [a]), response(5, "once", 0, [a]), response(7, "tie", 0, [a]), response(6, "tie", 0, [c, a])]
    found = rp.ranking_changes(spark.createDataFrame(rows, se.SERP_RESPONSES_SCHEMA))
    assert {(r.query_id, r.page): (r.first_rank, r.last_rank, r.change) for r in found.collect()} == {
        ("q", "a.example/p"): (2, 1, 1), ("q", "c.example"): (1, None, None), ("q", "d.example"): (None, 2, None),
        ("tie", "a.example/p"): (2, 1, 1), ("tie", "c.example"): (1, None, None)}


def test_domain_graph(spark):
    vertices = spark.createDataFrame([("a1", "a"), ("a2", "a"), ("b1", "b")], "node string, domain string")
    edges = spark.createDataFrame([("a1", "a2"), ("a1", "b1"), ("a2", "a1")], "src string, dst string")
    scores = spark.createDataFrame([("a1", 0.5), ("a2", 0.3), ("b1", 0.2)], "node string, pagerank double")
    found = {r.domain: tuple(r)[1:] for r in rp.domain_graph(vertices, edges, scores).collect()}
    assert found == {"a": (2, 3, pytest.approx(2 / 3), pytest.approx(0.4)), "b": (1, 0, None, pytest.approx(0.2))}


def test_band_distribution(spark):
    bands = spark.createDataFrame([(1, "likely"), (2, "likely"), (3, "likely"), (4, "below")], "id long, band string")
    scores = spark.createDataFrame([(1, 10.0, "weak"), (2, 20.0, "weak"), (3, 80.0, "strong")], "id long, score double, strength string")
    found = {r.band: tuple(r)[1:] for r in rp.band_distribution(bands, scores, "id").collect()}
    assert found["likely"] == (3, 1, 0, 2, 10.0, 15.0, 20.0, 50.0, 80.0, pytest.approx(110 / 3))
    assert found["below"] == (1, 0, 0, 0, *[None] * 6) and found["borderline"] == (0, 0, 0, 0, *[None] * 6)


def test_csv_keeps_awkward_text_and_small_numbers(spark, tmp_path):
    # Deliberately awkward text made up for the test.
    texts = ["", " padded ", 'quo"te', "back\\slash", "a,b", "two\nlines", "car\rriage", "both\r\nends", "\\\"", "é漢\u2028", "\t", '""', "null", "\\N", None]
    rows = spark.createDataFrame([(k, t, 10.0**-k / 3, k) for k, t in enumerate(texts)], "id long, text string, x double, n int")
    path = str(tmp_path / "table")
    storage.write_csv(rows, path)
    again = storage.read_csv(spark, path, rows.schema)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.collect()))
