"""Graph scores on a toy graph against values worked out by linear algebra."""

import numpy as np
import pytest

from pagesignals.operators import graph as g
from pagesignals.operators import link_rounds

EDGES = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "a")]


def _graph(spark, edges, nodes=None):
    nodes = nodes or sorted({n for e in edges for n in e})
    v = spark.createDataFrame([(n, n, "toy") for n in nodes], "node string, url string, domain string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return v, e


def _numpy_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    a = np.zeros((n, n))
    for s, t in edges:
        a[idx[s], idx[t]] = 1
    out = a.sum(1)
    p = np.where(out[:, None] > 0, a / np.maximum(out[:, None], 1), 1.0 / n)
    m = d * p.T + (1 - d) / n
    w, v = np.linalg.eig(m)
    r = np.real(v[:, np.argmax(np.real(w))])
    return r / r.sum()


def test_toy_graph_scores(spark):
    v, e = _graph(spark, EDGES)
    s = {r.node: r for r in g.graph_scores(v, e).collect()}
    assert len(s) == 4
    want = dict(zip("abcd", _numpy_pagerank(list("abcd"), EDGES)))
    for n in "abcd":
        assert s[n].pagerank == pytest.approx(want[n], rel=1e-4)
    assert sum(r.pagerank for r in s.values()) == pytest.approx(1.0, abs=1e-9)
    assert s["a"].pagerank == pytest.approx(0.276659, abs=1e-4)
    assert (s["a"].in_degree, s["a"].out_degree, s["c"].in_degree, s["c"].out_degree) == (1, 2, 2, 1)
    assert s["a"].hits_hub == pytest.approx(0.618034, abs=1e-4)
    assert s["b"].hits_hub == pytest.approx(0.381966, abs=1e-4)
    assert s["c"].hits_authority == pytest.approx(0.618034, abs=1e-4)
    assert s["d"].hits_hub == pytest.approx(0.0, abs=1e-9)
    assert s["a"].clustering == pytest.approx(2 / 3) and s["b"].clustering == pytest.approx(1.0)
    assert s["d"].clustering == pytest.approx(1.0)


def test_isolated_nodes_and_empty_graph(spark):
    v, e = _graph(spark, [("a", "b"), ("b", "a")], ["a", "b", "z"])
    s = {r.node: r for r in g.graph_scores(v, e).collect()}
    assert s["z"].in_degree == 0 and s["z"].clustering == 0.0 and s["z"].hits_hub == 0.0
    assert sum(r.pagerank for r in s.values()) == pytest.approx(1.0)
    ev, ee = _graph(spark, [], ["x"])
    empty = g.graph_scores(ev.limit(0), ee)
    assert empty.count() == 0 and len(empty.columns) == 7


def test_scores_of_a_random_graph_equal_linear_algebra(spark):
    rng = np.random.default_rng(11)
    nodes = [f"n{i:02}" for i in range(60)]
    edges = sorted({(nodes[a], nodes[b]) for a, b in rng.integers(0, 50, size=(150, 2)) if a != b})
    v, e = _graph(spark, edges, nodes)
    found = {r.node: r for r in g.graph_scores(v, e, concurrent=False).collect()}
    a = np.zeros((60, 60))
    for s, t in edges:
        a[nodes.index(s), nodes.index(t)] = 1
    hub = np.ones(60)
    for _ in range(3000):
        hub = a @ (a.T @ hub)
        hub /= hub.sum()
    authority = a.T @ hub / (a.T @ hub).sum()
    both = ((a + a.T) > 0).astype(int)
    degree, triangles = both.sum(axis=1), np.diag(both @ both @ both) / 2
    want = _numpy_pagerank(nodes, edges)
    for i, n in enumerate(nodes):
        assert found[n].pagerank == pytest.approx(want[i], rel=1e-4)
        assert found[n].hits_hub == pytest.approx(hub[i], rel=1e-4, abs=1e-9)
        assert found[n].hits_authority == pytest.approx(authority[i], rel=1e-4, abs=1e-9)
        assert found[n].clustering == pytest.approx(2 * triangles[i] / (degree[i] * (degree[i] - 1)) if degree[i] > 1 else 0.0)


def test_equal_leading_values_keep_the_start(spark):
    v, e = _graph(spark, [("a", "b"), ("c", "d"), ("e", "d"), ("f", "g"), ("h", "g")])  # two equal stars and a smaller one
    found = {r.node: r for r in g.hits(v, e).collect()}
    assert [found[n].hits_authority for n in "bdg"] == pytest.approx([0.0, 0.5, 0.5], abs=1e-9)
    assert [found[n].hits_hub for n in "acefh"] == pytest.approx([0.0, 0.25, 0.25, 0.25, 0.25], abs=1e-9)


def test_scores_do_not_depend_on_the_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    edges = sorted({(f"n{a:02}", f"n{b:02}") for a, b in rng.integers(0, 40, size=(120, 2)) if a != b})
    v, e = _graph(spark, edges, [f"n{i:02}" for i in range(45)])
    whole = {r.node: r for r in g.graph_scores(v, e).collect()}
    monkeypatch.setattr(link_rounds, "BLOCK", 40)  # five blocks instead of one
    dealt = {r.node: r for r in g.graph_scores(v, e).collect()}
    assert len(dealt) == 45
    for node, row in whole.items():
        assert dealt[node][1:] == pytest.approx(row[1:], rel=1e-6, abs=1e-12)
