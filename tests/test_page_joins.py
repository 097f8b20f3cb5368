"""Joins of pages with queries, results, links and scores, on rows made up for the test."""

import math

import numpy as np
import pytest

from pagesignals.operators import crawl, graph, queries, scoring


def test_last_query_of_a_key_wins(spark):
    pages = spark.createDataFrame([(1, "https://a.example/p/"), (2, "http://A.example/p?x=1"), (3, "https://a.example/other")], "fetch_id long, url string")
    asked = spark.createDataFrame([("https://a.example/p", "b", 1, "q1", "first"), ("https://a.example/p/", "c", 9, "q3", "last"), ("http://a.example/P", "c", 7, "q2", "middle")],
                                  "source_url string, order_domain string, order_fetch_id long, query_id string, query string")
    assert sorted((r.fetch_id, r.query_id, r["query"]) for r in queries.page_query_join(pages, asked).collect()) == [(1, "q3", "last"), (2, "q3", "last")]


def test_top_label_needs_the_own_query_and_a_high_rank(spark):
    pages = spark.createDataFrame([(1, "https://a.example/p/", "q"), (2, "https://a.example/p", "other"), (3, "https://b.example", "q"), (4, "https://c.example", None)],
                                  "id long, url string, query_id string")
    results = spark.createDataFrame([("q", 3, "HTTP://a.example/p?utm=1"), ("q", 4, "https://a.example/p"), ("q", 11, "https://b.example/"), ("z", 1, "https://a.example/p")],
                                    "query_id string, rank int, url string")
    assert {r.id: r.is_top_10 for r in queries.label_top_k(pages, "url", results, 10).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    assert {r.id: r.is_top_10 for r in queries.label_top_k(pages, "url", results, 11).collect()} == {1: 1, 2: 0, 3: 1, 4: 0}


def test_pending_queries(spark):
    asked = spark.createDataFrame([("u1", "x", "q1"), ("u2", "y", "q2"), ("u3", "x", "q1")], "source_url string, query string, query_id string")
    usable = spark.createDataFrame([("q1",), ("q1",), ("q9",)], "query_id string")
    assert [tuple(r) for r in queries.pending_queries(asked, usable).collect()] == [("u2", "y", "q2")]


def test_frontier_holds_links_in_scope_that_were_never_fetched(spark):
    records = spark.createDataFrame([("a.example", ["https://a.example/new", "https://a.example/seen", "https://sub.a.example/x", "https://nota.example/", "https://a.example/f.PDF"]),
                                     ("a.example", ["https://a.example/new"]), ("b.example", None)], "domain string, outbound_links array<string>")
    fetched = spark.createDataFrame([("HTTPS://A.example/seen#top",)], "url string")
    assert sorted(r.link for r in crawl.crawl_frontier(records, fetched).collect()) == ["https://a.example/new", "https://sub.a.example/x"]
    scope = {r.link: r.in_scope for r in crawl.url_scope_filter(records).collect()}
    assert scope["https://nota.example/"] is False and scope["https://a.example/f.PDF"] is False and len(scope) == 5


def test_first_matching_robots_rule_decides(spark):
    rules = spark.createDataFrame([("a", "*", 1, False, "/"), ("a", "BOT", 2, True, "/open"), ("a", "bot", 3, False, "/o"), ("a", "bot", 4, False, "/?q"),
                                   ("b", "*", 1, False, ""), ("b", "*", 2, False, "/x"), ("c", "else", 1, False, "/")], "domain string, agent string, line_no int, allow boolean, prefix string")
    paths = {("a", "https://a/open/1"): True, ("a", "https://a/other"): False, ("a", "https://a/free"): True, ("a", "https://a?q=1"): False,
             ("b", "https://b/x"): True, ("c", "https://c/"): True, ("d", "https://d/"): True}
    found = crawl.robots_filter(spark.createDataFrame(list(paths), "domain string, url string"), rules, "Bot")
    assert {(r.domain, r.url): r.allowed for r in found.collect()} == paths


def test_reach_equals_breadth_first_search(spark):
    rng = np.random.default_rng(4)
    pages = [f"https://{d}.example/{k}" for d in "ab" for k in range(25)]
    links = {p: sorted({pages[i] for i in rng.integers(0, 50, 2)}) for p in pages}
    links["https://a.example/"], links["https://b.example/"] = [pages[0], pages[3]], [pages[30]]
    budgets = [("a.example", "/", 12), ("b.example", "/", None), ("c.example", "/start", 5)]
    expected = set()
    for domain, seed, limit in budgets:
        depth = {f"https://{domain}{seed}": 0}
        ahead = list(depth)
        while ahead:
            url = ahead.pop(0)
            for link in links.get(url, []):
                if link not in depth and link.startswith(f"https://{domain}/"):
                    depth[link] = depth[url] + 1
                    ahead.append(link)
        expected |= {(domain, url, d) for d, url in sorted((d, u) for u, d in depth.items())[:limit]}
    found = crawl.crawl_reach(spark.createDataFrame(list(links.items()), "url string, outbound_links array<string>"),
                              spark.createDataFrame(budgets, "domain string, seed_path string, page_limit int"))
    assert {tuple(r) for r in found.collect()} == expected


def scores(spark):
    rows = [("a.example/p", 0.5, 0.1, 0.2, 3.0, 1.0, 0.0), ("b.example", 0.3, 0.0, 0.4, 1.0, 2.0, 1.0), ("c.example", 0.2, 0.9, 0.4, 0.0, 1.0, 0.5), ("d.example", 0.0, 0.0, 0.0, 0.0, 9.0, 0.5)]
    return spark.createDataFrame(rows, "node string, " + ", ".join(f"{c} double" for c in graph.GRAPH_FEATURES))


def test_graph_features_of_known_and_unknown_pages(spark):
    pages = spark.createDataFrame([(1, "https://A.example/p/?q"), (2, "https://unknown.example/")], "id long, url string")
    merged = {r.id: r for r in graph.merge_graph_features(pages, scores(spark)).collect()}
    assert merged[1].pagerank == 0.5 and merged[1].out_degree == 1.0 and all(merged[2][c] == 0 for c in graph.GRAPH_FEATURES)
    filled = {r.id: r for r in scoring.graph_median_fill(pages, "url", scores(spark)).collect()}
    assert (filled[1].in_graph, filled[1].hits_authority) == (True, 0.2)
    assert not filled[2].in_graph and [filled[2][c] for c in graph.GRAPH_FEATURES] == pytest.approx([0.25, 0.05, 0.3, 0.5, 1.5, 0.5])


def test_scores_bands_and_percentiles(spark):
    rows = spark.createDataFrame([(1, 0.05, 1.0, 100.0, 1.0), (2, 0.0, 0.0, 0.0, 0.0), (3, None, 0.0, 20.0, 1.0)],
                                 "id long, keyword_density double, keyword_in_title double, internal_link_count double, has_meta_description double")
    found = {(r.id, r.model): r for r in scoring.score_pages(rows, "id").collect()}
    logistic = lambda z: 1 / (1 + math.exp(-z))
    assert found[1, "lin_a"].probability == pytest.approx(logistic(1.0)) and found[1, "max"].band == "likely"
    assert found[2, "max"].probability == pytest.approx(logistic(-1.5)) and found[2, "max"].band == "below"
    assert found[3, "lin_b"].probability == pytest.approx(logistic(-0.8)) and found[3, "max"].band == "borderline"

    reference = spark.createDataFrame([("m", p / 10) for p in range(1, 11)] + [("n", 0.5), ("n", 0.5)], "model string, probability double")
    asked = spark.createDataFrame([(1, "m", 0.7), (1, "n", 0.5), (2, "m", 0.05), (2, "n", 0.4), (3, "m", 0.75), (3, "n", 0.49)], "id long, model string, probability double")
    got = {r.id: (r.score, r.strength, r.agreement) for r in scoring.percentile_score(asked, "id", reference).collect()}
    assert got == {1: (85.0, "strong", "mixed"), 2: (0.0, "weak", "high"), 3: (35.0, "weak", "low")}
