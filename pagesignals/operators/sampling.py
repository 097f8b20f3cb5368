"""Seeded splits, folds, samples and resampling with exact counts.

Every random choice is a seeded hash of a row key (see
:func:`pagesignals.operators.ranking.seeded_hash`), so results depend on the
seed and the data only, never on partitioning. Class quotas are computed on
the driver from the class counts (a table with one row per class).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesignals.operators.ranking import hash_rank, seeded_hash, uniform

#: Draws that one task jitters, about.
TASK_DRAWS = 10_000


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def test_quotas(counts: dict, test_size: float) -> dict:
    """Per-class test counts: ``ceil(n * test_size)`` shared by largest remainder.

    Remainder ties go to the larger class, then to the larger label.
    """
    n = sum(counts.values())
    total = math.ceil(n * test_size)
    exact = {c: total * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -counts[c], -c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(
    df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Adds ``is_test``: a seeded per-class choice of exactly the quota of test rows."""
    quotas = test_quotas(class_counts(df, label), test_size)
    ranked = hash_rank(df, [label], seeded_hash(seed, "split", key), key)
    q = F.create_map(*[x for c, k in quotas.items() for x in (F.lit(c), F.lit(k))])
    return ranked.withColumn("is_test", F.col("rank") <= q[F.col(label)]).drop("rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in ``0..k-1``; within a class fold sizes differ by at most one."""
    ranked = hash_rank(df, [label], seeded_hash(seed, "fold", key), key)
    return ranked.withColumn("fold", F.pmod(F.col("rank") - 1, F.lit(k)).cast("int")).drop("rank")


def sample_rows(df: DataFrame, key: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the first in a seeded order (a top-n report)."""
    h = seeded_hash(seed, "sample", key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def capped_class_sample(
    df: DataFrame, key: str, label: str, n: int = 2000, seed: int = 42
) -> DataFrame:
    """At most ``n`` rows per class, the first in a seeded order."""
    ranked = hash_rank(df, [label], seeded_hash(seed, "scatter", key), key)
    return ranked.filter(F.col("rank") <= n).drop("rank")


def _draws(df: DataFrame, key: str, label: str, sizes: dict, wanted: dict, seed: int, purpose: str):
    """Rows drawn with replacement: ``wanted[c]`` draws from class ``c`` (draw numbers from 1)."""
    spark = df.sparkSession
    ranked = hash_rank(df, [label], seeded_hash(seed, purpose + "-order", key), key)
    plans = None
    for c, m in wanted.items():
        if m <= 0:
            continue
        part = spark.range(1, m + 1).select(
            F.lit(c).alias(label), F.col("id").cast("long").alias("draw")
        )
        plans = part if plans is None else plans.unionByName(part)
    if plans is None:
        return None
    size = F.create_map(*[x for c, k in sizes.items() for x in (F.lit(c), F.lit(k))])
    picks = plans.withColumn(
        "rank",
        F.pmod(seeded_hash(seed, purpose, F.col(label), F.col("draw")), size[F.col(label)]) + 1,
    )
    return picks.join(ranked, [label, "rank"]).drop("rank")


def random_oversample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Every row (``draw`` 0) plus seeded draws until each class matches the largest."""
    sizes = class_counts(df, label)
    top = max(sizes.values())
    extra = _draws(df, key, label, sizes, {c: top - k for c, k in sizes.items()}, seed, "oversample")
    base = df.withColumn("draw", F.lit(0).cast("long"))
    if extra is None:
        return base.withColumn("draw", F.col("draw").cast("int"))
    out = base.unionByName(extra.select(*base.columns))
    return out.withColumn("draw", F.col("draw").cast("int"))


def feature_profile(df: DataFrame, features: list[str]) -> dict[str, dict]:
    """Per feature: population deviation, whether never negative, whether whole numbers only."""
    aggs = []
    for f in features:
        c = F.col(f)
        aggs += [
            F.stddev_pop(c).alias(f"{f}__sd"),
            F.min(c).alias(f"{f}__min"),
            F.bool_and(F.coalesce(c == F.floor(c), F.lit(True))).alias(f"{f}__whole"),
        ]
    row = df.agg(*aggs).collect()[0].asDict()
    return {
        f: {
            "sd": float(row[f"{f}__sd"] or 0.0),
            "nonneg": row[f"{f}__min"] is not None and row[f"{f}__min"] >= 0,
            "whole": bool(row[f"{f}__whole"]),
        }
        for f in features
    }


def gaussian(h1, h2):
    """Standard normal from two uniform hashes (Box-Muller)."""
    return F.sqrt(-2.0 * F.log(uniform(h1))) * F.cos(2.0 * math.pi * uniform(h2))


def bootstrap_augment(
    df: DataFrame, key: str, label: str, features: list[str], factor: int = 5,
    noise: float = 0.02, seed: int = 42,
) -> DataFrame:
    """``factor`` times each class size seeded draws with jittered numeric features.

    Noise per feature has deviation ``noise * stddev_pop`` over the whole
    input; features never negative are floored at 0, and whole-number
    features are rounded (half to even) after the floor. Originals are not kept.
    Adds ``draw_id`` (unique) and keeps ``source_<f>`` for checking.
    """
    sizes = class_counts(df, label)
    prof = feature_profile(df, features)
    drawn = _draws(df, key, label, sizes, {c: factor * k for c, k in sizes.items()}, seed, "augment")
    offset = {}
    acc = 0
    for c in sorted(sizes):
        offset[c] = acc
        acc += factor * sizes[c]
    off = F.create_map(*[x for c, k in offset.items() for x in (F.lit(c), F.lit(k))])
    drawn = drawn.withColumn("draw_id", (off[F.col(label)] + F.col("draw")).cast("long"))
    # Two hashes per feature make rows slow to jitter, though they are small enough to end up in one task.
    drawn = drawn.repartition(math.ceil(acc / TASK_DRAWS), "draw_id")
    cols = []
    for f in features:
        p = prof[f]
        z = gaussian(
            seeded_hash(seed, "noise-a", F.col("draw_id"), F.lit(f)),
            seeded_hash(seed, "noise-b", F.col("draw_id"), F.lit(f)),
        )
        v = F.col(f) + F.lit(noise * p["sd"]) * z
        if p["nonneg"]:
            v = F.greatest(v, F.lit(0.0))
        if p["whole"]:
            v = F.bround(v, 0)
        cols.append(v.cast("double").alias(f))
    others = [c for c in df.columns if c not in features]
    return drawn.select(
        "draw_id", *others, *cols, *[F.col(f).alias(f"source_{f}") for f in features]
    )
