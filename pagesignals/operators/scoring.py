"""Scoring pages with fixed formulas or fitted models, and what-if rescoring.

The *stand-in models* are fixed logistic formulas over a few features. They
give scoring, banding, percentiles and counterfactuals exact expected values
without a training run, and they share one interface with fitted models:
a long ``(id, model, probability)`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesignals.functions import text as tx
from pagesignals.functions import urls
from pagesignals.operators import pages as pg
from pagesignals.operators.graph import GRAPH_FEATURES
from pagesignals.operators.ranking import exact_percentiles, value_running_sum
from pagesignals.session import materialize, written

LIKELY = 0.5
BORDERLINE = 0.3


def _sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _f(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


# Fixed formulas: name -> logit over the feature columns of a row.
STAND_IN_MODELS = {
    "lin_a": lambda: F.lit(-2.0) + 40.0 * _f("keyword_density") + 1.0 * _f("keyword_in_title"),
    "lin_b": lambda: F.lit(-1.0) + 0.01 * _f("internal_link_count")
    - 0.5 * (F.lit(1.0) - _f("has_meta_description")),
}
REFERENCE_MODELS = {
    **STAND_IN_MODELS,
    "graph_c": lambda: F.lit(-1.0) + 200.0 * _f("pagerank"),
}


def band(probability: Column) -> Column:
    return (
        F.when(probability >= LIKELY, F.lit("likely"))
        .when(probability >= BORDERLINE, F.lit("borderline"))
        .otherwise(F.lit("below"))
    )


def model_probabilities(rows: DataFrame, key: str, models: dict | None = None) -> DataFrame:
    """Long ``(key, model, probability)`` rows, one per row and model."""
    models = models or STAND_IN_MODELS
    items = F.array(
        *[F.struct(F.lit(n).alias("model"), _sigmoid(f()).alias("probability")) for n, f in models.items()]
    )
    return rows.select(key, F.explode(items).alias("m")).select(key, "m.model", "m.probability")


def score_pages(rows: DataFrame, key: str, models: dict | None = None) -> DataFrame:
    """Probability per row and model, plus a ``max`` row; a band on every row."""
    models = models or STAND_IN_MODELS
    probs = {n: _sigmoid(f()) for n, f in models.items()}
    items = [F.struct(F.lit(n).alias("model"), p.alias("probability")) for n, p in probs.items()]
    items.append(F.struct(F.lit("max").alias("model"), F.greatest(*probs.values()).alias("probability")))
    return (
        rows.select(key, F.explode(F.array(*items)).alias("m"))
        .select(key, "m.model", "m.probability")
        .withColumn("band", band(F.col("probability")))
    )


def graph_medians(scores: DataFrame) -> DataFrame:
    """One row: the exact median over all nodes of each graph feature."""
    long = scores.select("node", *GRAPH_FEATURES).unpivot(["node"], GRAPH_FEATURES, "feature", "value")
    med = exact_percentiles(long, ["feature"], "value", {"median": 0.5})
    return med.groupBy().pivot("feature", GRAPH_FEATURES).agg(F.first("median"))


def graph_median_fill(rows: DataFrame, url_col: str, scores: DataFrame,
                      medians: DataFrame | None = None) -> DataFrame:
    """Graph features of a row's URL key, or the corpus medians when the key is not a node."""
    keyed = rows.withColumn("_node", urls.url_key(url_col))
    own = scores.withColumnRenamed("node", "_node").withColumn("_hit", F.lit(True))
    med = (medians if medians is not None else graph_medians(scores)).select(*[F.col(c).alias(f"_m_{c}") for c in GRAPH_FEATURES])
    j = keyed.drop(*[c for c in GRAPH_FEATURES if c in keyed.columns]).join(own, "_node", "left")
    j = j.crossJoin(F.broadcast(med))
    return j.select(
        *[c for c in keyed.columns if c not in GRAPH_FEATURES and c != "_node"],
        F.coalesce("_hit", F.lit(False)).alias("in_graph"),
        *[
            F.when(F.col("_hit"), F.col(c)).otherwise(F.col(f"_m_{c}")).cast("double").alias(c)
            for c in GRAPH_FEATURES
        ],
    )


def latest_page_per_key(parsed: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each URL key ``_key`` in ``wanted``, the parsed page of its latest fetch (largest ``fetched_at``, then id)."""
    latest = parsed.select(
        urls.url_key("url").alias("_key"), "fetched_at", "fetch_id", "url"
    ).join(wanted, "_key", "left_semi").groupBy("_key").agg(F.max(F.struct("fetched_at", "fetch_id", "url")).alias("l"))
    chosen = latest.select("_key", F.col("l.fetch_id").alias("fetch_id"), F.col("l.url").alias("page_url"))
    return chosen.join(parsed.select("fetch_id", "page"), "fetch_id")


NO_TITLE = "(no title)"


def featurize_unseen(requests: DataFrame, parsed: DataFrame, scores: DataFrame,
                     medians: DataFrame | None = None) -> DataFrame:
    """Feature rows for pages to audit, in the training feature order.

    The page is the latest accepted fetch with the request URL's key; the
    query is the stripped override when non-blank, else the topic query of
    the page title, else ``(no title)``. Pages never crawled get 0 for every
    content, metadata and structure feature; graph features come from
    :func:`graph_median_fill`.
    """
    keyed = requests.withColumn("_key", urls.url_key("url"))
    req = keyed.join(latest_page_per_key(parsed, keyed.select("_key")), "_key", "left")
    # In steps, since each expression here names the one before several times.
    req = req.withColumn("_title", pg.stored_title(F.col("page"))).withColumn("_derived", tx.topic_query(F.col("_title")))
    query = (
        F.when(~tx.is_blank(F.col("query_override")), tx.strip(F.col("query_override")))
        .when(F.col("page").isNotNull() & (F.col("_derived") != ""), F.col("_derived"))
        .otherwise(F.lit(NO_TITLE))
    )
    # Written, so that the query is worked out once and not again within each feature.
    req = written(req.select("request_id", "url", query.alias("query"), F.col("page").isNotNull().alias("in_crawl"), "page", "page_url"))
    req = pg.with_text_stats(req)
    feats = {
        **{n: F.col(n) for n in pg.CONTENT_FEATURES},
        **pg.metadata_features(F.col("page"), F.col("query")),
        **pg.structure_features(F.col("page"), F.col("page_url")),
    }
    cols = [
        F.when(F.col("in_crawl"), c).otherwise(F.lit(0.0)).cast("double").alias(n)
        for n, c in feats.items()
    ]
    base = req.select("request_id", "url", "in_crawl", "query", *cols)
    filled = graph_median_fill(base, "url", scores, medians).drop("in_graph")
    return filled.select(
        "request_id", "url", "in_crawl", "query", *pg.NUMERIC_FEATURES
    )


def reference_scores(labelled: DataFrame, scores: DataFrame, label: str = "is_top_10",
                     medians: DataFrame | None = None) -> DataFrame:
    """Scores of the known positives with their graph features replaced by corpus medians."""
    med = medians if medians is not None else graph_medians(scores)
    pos = labelled.filter(F.col(label) == 1).drop(*GRAPH_FEATURES).crossJoin(F.broadcast(med))
    return model_probabilities(pos, "fetch_id", REFERENCE_MODELS)


STRONG, MODERATE = 70.0, 40.0
HIGH_AGREEMENT, MIXED_AGREEMENT = 15.0, 30.0


def percentile_score(candidates: DataFrame, key: str, reference: DataFrame) -> DataFrame:
    """Mean over models of each candidate's percentile among the reference scores.

    ``pct = 100 * (reference scores <= p) / reference count``, computed with a
    running count over distinct scores rather than by pairing candidates
    with reference rows. Both inputs are read several times, so they are
    checkpointed once first instead of recomputing their plans.
    """
    candidates = materialize(candidates.select(key, "model", "probability"))
    reference = materialize(reference.select("model", "probability"))
    ref = reference.groupBy("model", F.col("probability").alias("s")).agg(F.count("*").alias("refs"))
    cand = candidates.select("model", F.col("probability").alias("s")).distinct().withColumn(
        "refs", F.lit(0).cast("long")
    )
    merged = ref.unionByName(cand).groupBy("model", "s").agg(F.sum("refs").alias("refs"))
    run = value_running_sum(merged, ["model"], "s", ["refs"], descending=False)
    n = reference.groupBy("model").agg(F.count("*").alias("n"))
    at = run.join(F.broadcast(n), "model").select(
        "model", "s", (100.0 * F.col("cum_refs") / F.col("n")).alias("pct")
    )
    pct = candidates.join(at, (candidates["model"] == at["model"]) & (candidates["probability"] == at["s"])).select(
        candidates[key], candidates["model"], "pct"
    )
    agg = pct.groupBy(key).agg(
        F.avg("pct").alias("score"), (F.max("pct") - F.min("pct")).alias("spread")
    )
    return agg.select(
        key, "score",
        F.when(F.col("score") >= STRONG, "strong").when(F.col("score") >= MODERATE, "moderate")
        .otherwise("weak").alias("strength"),
        F.when(F.col("spread") <= HIGH_AGREEMENT, "high").when(F.col("spread") <= MIXED_AGREEMENT, "mixed")
        .otherwise("low").alias("agreement"),
    )


SAME_BAND = 0.005
SCENARIO_BROADCAST_LIMIT = 10000


def counterfactual_scores(rows: DataFrame, key: str, scenarios: DataFrame,
                          models: dict | None = None) -> DataFrame:
    """Per scenario, row and model: base and overridden probability and the change.

    Scenarios are one map of feature overrides each; dependent features are
    not recomputed. The scenario table is a small rule table: it is broadcast
    when its size is within ``SCENARIO_BROADCAST_LIMIT`` rows.
    """
    models = models or STAND_IN_MODELS
    per = scenarios.groupBy("scenario").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", F.col("value").cast("double")))).alias("ov")
    )
    n_scen = per.count()
    side = F.broadcast(per) if n_scen <= SCENARIO_BROADCAST_LIMIT else per
    feats = sorted({c for c in pg.NUMERIC_FEATURES if c in rows.columns})
    base_probs = {n: _sigmoid(f()) for n, f in models.items()}
    j = rows.select(key, *feats, *[p.alias(f"_base_{n}") for n, p in base_probs.items()]).crossJoin(side)
    over = j.select(
        key, "scenario", *[f"_base_{n}" for n in models],
        *[F.coalesce(F.element_at(F.col("ov"), F.lit(c)), F.col(c)).alias(c) for c in feats],
    )
    items = F.array(*[
        F.struct(F.lit(n).alias("model"), F.col(f"_base_{n}").alias("base"), _sigmoid(f()).alias("new"))
        for n, f in models.items()
    ])
    out = over.select("scenario", key, F.explode(items).alias("m")).select(
        "scenario", key, "m.model", "m.base", "m.new"
    ).withColumn("delta", F.col("new") - F.col("base"))
    return out.withColumn(
        "direction",
        F.when(F.col("delta") > SAME_BAND, "better").when(F.col("delta") < -SAME_BAND, "worse").otherwise("same"),
    )
