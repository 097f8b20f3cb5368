"""The link graph of crawled pages and its node scores.

Nodes are URL keys of accepted pages; edges are distinct ``(src, dst)`` key
pairs of outbound links between crawled pages, without self-loops. Scores are
computed on node numbers instead of keys.

PageRank and HITS repeat rounds over the links, see :mod:`pagesignals.operators.link_rounds`;
a few sums of products are all that reaches the driver.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesignals.functions import urls
from pagesignals.operators.link_rounds import LinkRounds, numbered
from pagesignals.session import materialize

GRAPH_FEATURES = ["pagerank", "hits_hub", "hits_authority", "in_degree", "out_degree", "clustering"]


# --------------------------------------------------------------------------- structure


def graph_vertices(records: DataFrame) -> DataFrame:
    """One node per URL key with the URL and domain of its last fetch in ``(domain, fetch_id)`` order."""
    return (
        records.select(urls.url_key("url").alias("node"), "domain", "fetch_id", "url")
        .groupBy("node")
        .agg(F.max(F.struct("domain", "fetch_id", "url")).alias("l"))
        .select("node", F.col("l.url").alias("url"), F.col("l.domain").alias("domain"))
    )


def graph_edges(records: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct key pairs of links between nodes, self-loops dropped."""
    pairs = (
        records.select(
            urls.url_key("url").alias("src"), F.explode("outbound_links").alias("link")
        )
        .select("src", urls.url_key("link").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    nodes = vertices.select(F.col("node").alias("dst"))
    return pairs.join(nodes, "dst", "left_semi").select("src", "dst")


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In- and out-degree of every node; 0 for isolated nodes."""
    ins = edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_degree"))
    outs = edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("out_degree"))
    return (
        vertices.select("node")
        .join(ins, "node", "left")
        .join(outs, "node", "left")
        .select(
            "node",
            F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        )
    )


def graph_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Node count, edge count and directed density ``m / (n (n - 1))``, 0 below two nodes."""
    n = vertices.agg(F.count("*").alias("nodes"))
    m = edges.agg(F.count("*").alias("edges"))
    return n.crossJoin(m).select(
        "nodes",
        "edges",
        F.when(
            F.col("nodes") >= 2,
            F.col("edges") / (F.col("nodes").cast("double") * (F.col("nodes") - 1)),
        ).otherwise(F.lit(0.0)).alias("density"),
    )


# --------------------------------------------------------------------------- PageRank

#: Largest relative change in one more round at which PageRank is taken as settled.
SETTLED = 1e-6
#: Rounds of PageRank in one job, and of HITS between checkpoints.
ROUNDS = 10


def _pagerank(graph: LinkRounds, damping: float) -> DataFrame:
    x = graph.equal(1.0 / (1.0 - damping))
    while True:
        for _ in range(ROUNDS):
            old, x = x, graph.along(x, shared=True).mapValues(lambda flow: damping * flow + 1.0)
        x = x.persist(StorageLevel.MEMORY_AND_DISK)
        x.checkpoint()
        changes = graph.joined(x, old, lambda _, new, old: [(new.sum(), np.max(np.abs(new - old[0]) / new, initial=0.0))])
        total, change = changes.fold((0.0, 0.0), lambda a, b: (a[0] + b[0], max(a[1], b[1])))
        if change < SETTLED:
            return graph.frame(x.mapValues(lambda v: v[None] / total), ["pagerank"])


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    With ``P`` the row-stochastic link matrix (dangling rows zero) the scores
    solve ``r = d (P^T r + D(r)/N) + (1 - d)/N``. Because ``r`` sums to 1, it is
    proportional to the solution of ``x = d P^T x + 1``, which needs no term for the
    dangling mass.
    """
    ids, links = numbered(vertices, edges)
    return ids.join(_pagerank(LinkRounds(ids, links), damping), "id").drop("id")


# --------------------------------------------------------------------------- HITS

#: Remainder of the eigenvalue equation, relative to the eigenvalue, at which HITS ends.
REMAINDER = 1e-13
#: Rounds without a smaller remainder after which only rounding errors are left.
PATIENCE = 30


def _best_mix(products: np.ndarray) -> tuple[float, np.ndarray]:
    """The largest eigenvalue among all mixes of three vectors, and that mix with length 1.

    ``products``: of the vectors and then their images, each with each.
    """
    scale = np.sqrt(np.diag(products)[:3])
    scale = np.where(scale > 0, 1 / np.where(scale > 0, scale, 1.0), 0.0)
    lengths, axes = np.linalg.eigh(products[:3, :3] * np.outer(scale, scale))
    axes = axes[:, lengths > 1e-12] / np.sqrt(lengths[lengths > 1e-12])
    images = products[:3, 3:] * np.outer(scale, scale)
    values, vectors = np.linalg.eigh(axes.T @ (images + images.T) @ axes / 2)
    mix = scale * (axes @ vectors[:, -1])
    return values[-1], mix if mix[0] >= 0 else -mix


def _hits(graph: LinkRounds) -> DataFrame:
    def products(state: RDD) -> np.ndarray:
        return state.values().map(lambda s: s @ s.T).fold(np.zeros((6, 6)), np.add)

    names = ["hits_hub", "hits_authority"]
    # Authorities, remainder and last step, then the images of the three.
    start = graph.along(graph.equal(1.0))
    state = graph.joined(start, graph.both_ways(start), lambda b, x, image: [(b, np.stack([x, 0 * x, 0 * x, image[0], 0 * x, 0 * x]))])
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    found = products(state)
    if found[0, 0] == 0:
        return graph.frame(graph.equal(0.0).mapValues(lambda v: np.stack([v, v])), names)
    least, since, done = np.inf, 0, 0
    while since < PATIENCE:
        value, mix = _best_mix(found)

        def moved(s: np.ndarray, value: float = value, mix: np.ndarray = mix) -> np.ndarray:
            step, image = mix[1:] @ s[1:3], mix[1:] @ s[4:]
            x, image_of_x = mix[0] * s[0] + step, mix[0] * s[3] + image
            return np.stack([x, image_of_x - value * x, step, image_of_x, image])

        before, done = state, done + 1
        parts = before.mapValues(moved)
        images = graph.both_ways(parts.mapValues(lambda s: s[1]))
        state = graph.joined(parts, images, lambda b, s, image: [(b, np.insert(s, 4, image[0], axis=0))])
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        if done % ROUNDS == 0:
            state.checkpoint()
        found = products(state)
        before.unpersist()
        remainder = np.sqrt(found[1, 1]) / value
        least, since = (remainder, 0) if remainder < least else (least, since + 1)
        if remainder < REMAINDER:
            break
    authority = state.mapValues(lambda s: np.maximum(s[0], 0.0))
    for _ in range(4):  # plain rounds settle the smallest scores
        authority = graph.both_ways(authority).mapValues(lambda x, value=value: x / value)
    scores = graph.joined(graph.against(authority), authority, lambda b, hub, a: [(b, np.stack([hub, a[0]]))]).persist(StorageLevel.MEMORY_AND_DISK)
    total = scores.values().map(lambda s: s.sum(axis=1)).fold(np.zeros(2), np.add)[:, None]
    least_score = min(1e-9, 1e-6 / graph.nodes) / 1000
    return graph.frame(scores.mapValues(lambda s: np.where(s / total > least_score, s / total, 0.0)), names)


def hits(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Hub and authority scores: the limit of power iteration from equal hubs, each summing to 1.

    A round is ``h = A a`` then ``a = A^T h``; its limit is the leading eigenvector of ``A^T A`` that the
    start leads to. Each round takes the best mix of the present scores, their remainder and the last
    step (the locally optimal conjugate gradient method), which needs far fewer rounds than repeating them.
    Scores below a thousandth of 1e-9 or of a millionth of the mean are 0. Without edges every score is 0.
    """
    ids, links = numbered(vertices, edges)
    return ids.join(_hits(LinkRounds(ids, links)), "id").drop("id")


# --------------------------------------------------------------------------- clustering


def clustering_coefficient(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Local clustering on the undirected simple graph, ``2T / (d (d - 1))``, 0 when d < 2.

    Triangles are counted by the forward algorithm: each undirected edge is
    oriented from the endpoint of lower ``(degree, node)`` rank to the higher
    one, so every node keeps at most ``sqrt(2m)`` forward neighbours. For an
    oriented edge ``u -> v`` the common forward neighbours of ``u`` and ``v``
    close exactly the triangles whose lowest-ranked node is ``u``; each
    triangle is found once and credited to its three nodes. No pairs of
    neighbours are ever enumerated.
    """
    und = (
        edges.select(
            F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
        ).distinct()
    )
    und = materialize(und)
    deg = (
        und.select(F.col("u").alias("node"))
        .unionByName(und.select(F.col("v").alias("node")))
        .groupBy("node")
        .agg(F.count("*").alias("d"))
    )
    du = deg.select(F.col("node").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("node").alias("v"), F.col("d").alias("dv"))
    ranked = und.join(du, "u").join(dv, "v")
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = materialize(
        ranked.select(
            F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
            F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"),
        )
    )
    fwd = oriented.groupBy("a").agg(F.array_sort(F.collect_list("b")).alias("nb"))
    fa = fwd.select(F.col("a"), F.col("nb").alias("na"))
    fb = fwd.select(F.col("a").alias("b"), F.col("nb").alias("nbb"))
    closing = (
        oriented.join(fa, "a")
        .join(fb, "b")
        .select("a", "b", F.explode(F.array_intersect("na", "nbb")).alias("c"))
    )
    tri = (
        closing.select(F.explode(F.array("a", "b", "c")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("t"))
    )
    return (
        vertices.select("node")
        .join(deg, "node", "left")
        .join(tri, "node", "left")
        .select(
            "node",
            F.when(
                F.coalesce("d", F.lit(0)) >= 2,
                2.0 * F.coalesce("t", F.lit(0)) / (F.col("d") * (F.col("d") - 1)),
            ).otherwise(F.lit(0.0)).alias("clustering"),
        )
    )


def graph_scores(vertices: DataFrame, edges: DataFrame, concurrent: bool = True) -> DataFrame:
    """The six graph features per node, as doubles.

    PageRank, HITS and the clustering coefficient are independent loops of
    small stages; with ``concurrent`` they are submitted from three driver
    threads so their stages share the cluster instead of running one after
    another.
    """
    ids, links = numbered(vertices, edges)
    nodes = ids.select(F.col("id").alias("node"))
    graph = LinkRounds(ids, links)
    tasks = {
        "pr": lambda: _pagerank(graph, 0.85),
        "hits": lambda: _hits(graph),
        "cc": lambda: materialize(clustering_coefficient(nodes, links)),
    }
    if concurrent:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            futures = {k: pool.submit(f) for k, f in tasks.items()}
            done = {k: f.result() for k, f in futures.items()}
    else:
        done = {k: f() for k, f in tasks.items()}
    graph.release()
    scored = ids
    for found in [done["pr"], done["hits"], *(t.withColumnRenamed("node", "id") for t in (degrees(nodes, links), done["cc"]))]:
        scored = scored.join(found, "id", "left")
    return (
        scored.select(
            "node",
            *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in GRAPH_FEATURES],
        )
    )


# --------------------------------------------------------------------------- reports


def url_hierarchy(scores: DataFrame, max_pages: int | None = 80) -> DataFrame:
    """Host and path-prefix edges above the top pages by PageRank (ties by node).

    ``max_pages`` is the size of the report (a top-k), ``None`` for all nodes.
    """
    ranked = scores.select("node", "pagerank").orderBy(F.desc("pagerank"), "node")
    top = ranked.limit(max_pages) if max_pages is not None else ranked
    segs = top.select("node", "pagerank", F.split("node", "/").alias("s"))
    steps = segs.select(
        "node", "pagerank", "s", F.explode(F.sequence(F.lit(2), F.greatest(F.size("s"), F.lit(2)))).alias("i")
    ).filter(F.size("s") >= 2)
    pairs = steps.select(
        F.array_join(F.slice("s", 1, F.col("i") - 1), "/").alias("parent"),
        F.array_join(F.slice("s", 1, F.col("i")), "/").alias("child"),
    ).distinct()
    pages = top.select(F.col("node").alias("child"), F.col("pagerank").alias("pr"))
    return pairs.join(pages, "child", "left").select(
        "parent", "child",
        F.col("pr").isNotNull().alias("is_page"),
        F.coalesce("pr", F.lit(0.0)).alias("pagerank"),
    )


def merge_graph_features(rows: DataFrame, scores: DataFrame, url_col: str = "url") -> DataFrame:
    """Attach the six graph features by URL key, 0 when the key is not a node.

    Existing graph columns are replaced, so merging twice changes nothing.
    """
    base = rows.drop(*[c for c in GRAPH_FEATURES if c in rows.columns])
    keyed = base.withColumn("_node", urls.url_key(url_col))
    joined = keyed.join(scores.withColumnRenamed("node", "_node"), "_node", "left").drop("_node")
    return joined.select(
        *[c for c in joined.columns if c not in GRAPH_FEATURES],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in GRAPH_FEATURES],
    )
