"""The shared stages of the pipeline over one input folder.

A :class:`Corpus` builds, on first use, each stage that several jobs read:
accepted fetches, the parsed pages (parsed once and persisted), page
records, the query table, the search results, the link graph with its
scores, and the labelled feature table. Jobs in one application that read
the same unchanged folder share these stages instead of recomputing them;
a change to any input file's size or modification time starts afresh.

Persisted stages keep their lineage, so a lost executor's blocks are
recomputed; the iterative graph stages are checkpointed to the shared folder.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesignals.operators import graph as g
from pagesignals.operators import pages as pg
from pagesignals.operators import queries as qu
from pagesignals.session import materialize, qualified
from pagesignals.sources import fetches as fe
from pagesignals.sources import serp as se
from pagesignals.sources import storage

TABLES = ["page_fetches", "index_fetches", "serp_responses", "audit_requests", "crawl_budgets",
          "robots_rules", "scenarios"]

_LOCK = threading.Lock()
_CACHE: dict[tuple, "Corpus"] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def corpus(spark: SparkSession, data_dir: str) -> "Corpus":
    """The shared stages for the present content of ``data_dir`` in this application.

    Stages of earlier content are released first: Spark would otherwise answer
    the new plans, which read the same paths, from their cached rows.
    """
    version = storage.tables_version(spark, [table_path(data_dir, n) for n in TABLES])
    key = (spark.sparkContext.applicationId, qualified(spark, data_dir))
    with _LOCK:
        c = _CACHE.get(key)
        if c is None or c.version != version:
            if c is not None:
                c.release()
            c = _CACHE[key] = Corpus(spark, data_dir, version)
        return c


def forget(spark: SparkSession | None = None) -> None:
    """Drop every shared stage (of ``spark``'s application, or all) and unpersist it."""
    with _LOCK:
        for key in list(_CACHE):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                _CACHE.pop(key).release()


class Corpus:
    def __init__(self, spark: SparkSession, data_dir: str, version: str):
        self.spark = spark
        self.data_dir = data_dir
        self.version = version
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def read(self, name: str) -> DataFrame:
        path = table_path(self.data_dir, name)
        if name in ("page_fetches", "index_fetches"):
            return fe.read_page_fetches(self.spark, path)
        if name == "serp_responses":
            return se.read_serp_responses(self.spark, path)
        return self.spark.read.parquet(path)

    # ---------------------------------------------------------------- crawl log

    @cached_property
    def fetches(self) -> DataFrame:
        return self.read("page_fetches")

    @cached_property
    def accepted(self) -> DataFrame:
        """Usable distinct fetches with the recomputed length and the raw body."""
        return fe.accepted_fetches(self.fetches)

    @cached_property
    def parsed(self) -> DataFrame:
        """Accepted fetches with the parsed page struct; the only HTML parse."""
        return self._keep(pg.parse_pages(self.accepted))

    @cached_property
    def records(self) -> DataFrame:
        return self._keep(pg.page_records(self.parsed))

    @cached_property
    def crawled_links(self) -> DataFrame:
        """URL and outbound links of every accepted fetch, index pages included."""
        index = pg.page_records(pg.parse_pages(fe.accepted_fetches(self.read("index_fetches"))))
        return self.records.select("url", "outbound_links").union(index.select("url", "outbound_links"))

    @cached_property
    def queries_ordered(self) -> DataFrame:
        return self._keep(qu.build_queries_ordered(self.records))

    @cached_property
    def queries(self) -> DataFrame:
        return self.queries_ordered.select("source_url", "query", "query_id")

    @cached_property
    def page_query(self) -> DataFrame:
        """Accepted pages joined to their key's topic query."""
        return qu.page_query_join(self.records, self.queries_ordered).select(
            "fetch_id", "url", "domain", "query_id", "query"
        )

    # ---------------------------------------------------------------- search results

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("serp_responses")

    @cached_property
    def usable_responses(self) -> DataFrame:
        return se.split_usable(self.responses)[0]

    @cached_property
    def results(self) -> DataFrame:
        return self._keep(se.first_usable_results(self.usable_responses))

    # ---------------------------------------------------------------- link graph

    @cached_property
    def vertices(self) -> DataFrame:
        return self._keep(g.graph_vertices(self.records))

    @cached_property
    def edges(self) -> DataFrame:
        return self._keep(g.graph_edges(self.records, self.vertices))

    @cached_property
    def graph_scores(self) -> DataFrame:
        return self._keep(materialize(g.graph_scores(self.vertices, self.edges)))

    @cached_property
    def graph_medians(self) -> DataFrame:
        from pagesignals.operators.scoring import graph_medians

        return self._keep(graph_medians(self.graph_scores))

    @cached_property
    def featurized_requests(self) -> DataFrame:
        """Feature rows of the audit requests (see :func:`pagesignals.operators.scoring.featurize_unseen`)."""
        from pagesignals.operators.scoring import featurize_unseen

        return self._keep(
            featurize_unseen(self.read("audit_requests"), self.parsed, self.graph_scores, self.graph_medians)
        )

    # ---------------------------------------------------------------- feature table

    @cached_property
    def content(self) -> DataFrame:
        """Pages of the page-query join with their fetch time and their features other than the graph's."""
        base = self.page_query.join(self.parsed.select("fetch_id", "fetched_at", "page"), "fetch_id")
        return self._keep(pg.page_features(base).drop("page"))

    @cached_property
    def labelled(self) -> DataFrame:
        """One labelled row per page of the page-query join with its 22 features."""
        merged = g.merge_graph_features(self.content, self.graph_scores)
        labelled = qu.label_top_k(merged, "url", self.results, 10)
        cols = ["fetch_id"] + pg.IDENTIFIERS + pg.NUMERIC_FEATURES + [pg.LABEL]
        return self._keep(labelled.select(*cols))

    @cached_property
    def model_rows(self) -> DataFrame:
        """Labelled rows for models: ``label``, ``is_test`` and, for training rows, one of five folds."""
        from pagesignals.operators import sampling as sm

        rows = self.labelled.withColumn("label", F.col(pg.LABEL).cast("double"))
        split = sm.stratified_split(rows, "fetch_id", pg.LABEL, 0.2, 42)
        folds = sm.stratified_folds(split.filter(~F.col("is_test")), "fetch_id", pg.LABEL, 5, 42)
        return self._keep(materialize(folds.unionByName(split.filter("is_test"), allowMissingColumns=True)))

    # ---------------------------------------------------------------- text model

    @cached_property
    def documents(self) -> DataFrame:
        """Visible text of every page of the page-query join."""
        return self.page_query.select("fetch_id").join(
            self.parsed.select("fetch_id", F.col("page.text").alias("text")), "fetch_id"
        )

    @cached_property
    def tfidf_terms(self) -> DataFrame:
        from pagesignals.operators import tfidf

        return self._keep(tfidf.document_terms(self.documents, "fetch_id", "text", tfidf.default_stop_words()))

    @cached_property
    def vocabulary(self) -> DataFrame:
        from pagesignals.operators import tfidf

        return self._keep(tfidf.fit_vocabulary(self.tfidf_terms, self.documents.count()))

    @cached_property
    def tfidf_weights(self) -> DataFrame:
        from pagesignals.operators import tfidf

        return self._keep(tfidf.transform(self.tfidf_terms, self.vocabulary, "fetch_id"))
