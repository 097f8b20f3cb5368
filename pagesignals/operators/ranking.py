"""Ranks, running totals and exact percentiles without one task per group.

A window partitioned only by a class label or a model name puts half the
table in one task. These helpers split each group into buckets along the
sort key, total each bucket (a table of ``groups x buckets`` rows), turn the
totals into offsets on that small table, and finish with a window inside
each ``(group, bucket)``. Results equal the plain window's.

Buckets come either from a uniform seeded hash (for pseudo-random orders) or
from approximate quantile boundaries of the sort key (for value orders); the
approximation only balances the buckets and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 52


def seeded_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """First 13 hex digits of ``md5(seed:purpose:key...)`` as a non-negative long."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 13), 16, 10).cast("long")


def uniform(h: Column) -> Column:
    """``(h + 0.5) / 2^52``: uniform on (0, 1)."""
    return (h.cast("double") + 0.5) / float(2**HASH_BITS)


def _bucketed_positions(
    df: DataFrame, group_cols: list[str], bucket: Column, order: list[Column],
    weights: dict[str, Column] | None = None,
) -> DataFrame:
    """Adds running totals of ``weights`` (``_pos`` counting rows by default) in ``order`` within groups."""
    weights = weights or {"_pos": F.lit(1).cast("long")}
    b = df.withColumn("_b", bucket)
    for name, w in weights.items():
        b = b.withColumn(f"_w{name}", w)
    totals = b.groupBy(*group_cols, "_b").agg(
        *[F.sum(f"_w{name}").alias(f"_t{name}") for name in weights]
    )
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_b",
        *[F.coalesce(F.sum(f"_t{name}").over(before), F.lit(0)).alias(f"_o{name}") for name in weights],
    )
    inner = Window.partitionBy(*group_cols, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = b.join(offsets, group_cols + ["_b"])
    for name in weights:
        out = out.withColumn(name, F.col(f"_o{name}") + F.sum(f"_w{name}").over(inner))
    return out.drop("_b", *[f"_w{n}" for n in weights], *[f"_o{n}" for n in weights])


def hash_rank(
    df: DataFrame, group_cols: list[str], h: Column, tiebreak: str, bucket_bits: int = 10
) -> DataFrame:
    """Adds ``rank`` (1-based) by ``(h, tiebreak)`` within each group, buckets from the hash's top bits."""
    bucket = F.shiftright(h, HASH_BITS - bucket_bits)
    out = _bucketed_positions(
        df.withColumn("_h", h), group_cols, bucket, [F.col("_h"), F.col(tiebreak)]
    )
    return out.withColumnRenamed("_pos", "rank").drop("_h")


def _value_buckets(df: DataFrame, group_cols: list[str], value: str, n_buckets: int) -> DataFrame:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(value, probs, 10 * n_buckets).alias("_bounds")
    )
    return df.join(F.broadcast(bounds), group_cols, "left") if group_cols else df.crossJoin(
        F.broadcast(bounds)
    )


def value_running_sum(
    df: DataFrame, group_cols: list[str], value: str, weights: list[str], descending: bool = True,
    n_buckets: int = 64,
) -> DataFrame:
    """Adds ``cum_<w>``: total of each weight over rows up to this one in ``value`` order.

    Rows must be distinct in ``group_cols + [value]`` (aggregate first), so a
    running total at a row counts every row with a value at least as far along.
    """
    with_bounds = _value_buckets(df, group_cols, value, n_buckets)
    v = F.col(value)
    below = F.size(F.filter("_bounds", lambda x: x < v))
    bucket = (F.lit(n_buckets) - below) if descending else below
    order = [v.desc() if descending else v.asc()]
    out = _bucketed_positions(
        with_bounds, group_cols, bucket, order, {f"cum_{w}": F.col(w) for w in weights}
    )
    return out.drop("_bounds")


def exact_percentiles(
    df: DataFrame, group_cols: list[str], value: str, probs: dict[str, float], n_buckets: int = 64
) -> DataFrame:
    """Linearly interpolated percentiles per group, as the values at ranks ``(n - 1) p``.

    Equal values are counted first, so a value that most rows share is one row
    from then on. Running totals of the counts give the ranks that each value
    covers, and one aggregate picks the values at the wanted ranks. Nulls are
    ignored. One output row per group with one column per name in ``probs``.
    """
    v = F.col("_v")
    vals = df.filter(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_v"))
    counts = vals.groupBy(*group_cols, "_v").agg(F.count("*").alias("_c"))
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    ranked = value_running_sum(counts, group_cols, "_v", ["_c"], descending=False, n_buckets=n_buckets)
    ranked = ranked.join(sizes, group_cols) if group_cols else ranked.crossJoin(sizes)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank > F.col("cum__c") - F.col("_c")) & (rank <= F.col("cum__c")), v))

    place = {name: (F.col("_n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    picked = ranked.groupBy(*group_cols, "_n").agg(
        *[at(F.floor(p) + 1).alias(f"_lo_{name}") for name, p in place.items()],
        *[at(F.ceil(p) + 1).alias(f"_hi_{name}") for name, p in place.items()],
    )
    return picked.select(*group_cols, *[
        (F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * (p - F.floor(p))).alias(name)
        for name, p in place.items()
    ])
