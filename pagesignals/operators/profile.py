"""Profiles of the labelled feature table: counts, histograms, spreads, correlations, tests.

Features are unpivoted to a long ``(feature, value, label)`` table once, so
every per-feature statistic is one grouped aggregate. Correlations use
``covar_pop / (stddev_pop * stddev_pop)`` with ``try_divide`` so that a
constant column gives null instead of an error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesignals.operators.ranking import exact_percentiles
from pagesignals.session import materialize


def long_features(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``feature`` and ``value`` (double), one row per feature."""
    return df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        keep, features, "feature", "value"
    )


def corpus_summary(df: DataFrame, label: str, n_features: int) -> DataFrame:
    agg = df.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count_distinct("domain").alias("distinct_domains"),
    )
    return agg.select(
        "rows", "positives", "negatives",
        F.try_divide(F.col("positives"), F.col("rows")).cast("double").alias("positive_rate"),
        "distinct_urls", "distinct_domains",
        F.lit(n_features).cast("int").alias("feature_count"),
        (F.col("negatives") / F.greatest(F.lit(1), F.col("positives"))).cast("double").alias("imbalance"),
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    counts = df.groupBy(label).agg(F.count("*").alias("count"))
    return counts.withColumn(
        "percentage", 100.0 * F.col("count") / F.sum("count").over(Window.partitionBy())
    )


def domain_breakdown(df: DataFrame, label: str, top: int | None = None) -> DataFrame:
    out = (
        df.groupBy("domain")
        .agg(
            F.count_if(F.col(label) == 0).alias("negatives"),
            F.count_if(F.col(label) == 1).alias("positives"),
        )
    )
    if top is not None:
        out = out.orderBy((F.col("negatives") + F.col("positives")).desc(), "domain").limit(top)
    return out


def _bounds(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def _binned(long_df: DataFrame, bounds: DataFrame, bins: int) -> DataFrame:
    """Adds ``bin``, from 1; the division may miss by one, so it is held against the edges of :func:`_grid`."""
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    near = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins))
    )
    b = F.col("bin")
    moved = (
        F.when((b > 1) & (F.col("value") < F.col("lo") + (b - 1) * width), b - 1)
        .when((b < bins) & (width > 0) & (F.col("value") >= F.col("lo") + b * width), b + 1)
        .otherwise(b)
    )
    placed = long_df.join(F.broadcast(bounds), "feature").withColumn("bin", near.cast("int"))
    return placed.withColumn("bin", moved)


def _grid(bounds: DataFrame, bins: int, labels: list[int], label: str) -> DataFrame:
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    g = bounds.select(
        "feature", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).crossJoin(bounds.sparkSession.createDataFrame([(c,) for c in labels], [label]))
    return g.select(
        "feature", "bin", label,
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
    )


def feature_histogram(df: DataFrame, features: list[str], label: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of every feature over all rows, counted per class, zeros included."""
    lf = long_features(df, features, [label]).filter(F.col("value").isNotNull())
    bounds = _bounds(lf)
    counts = _binned(lf, bounds, bins).groupBy("feature", "bin", label).agg(F.count("*").alias("count"))
    grid = _grid(bounds, bins, [0, 1], label)
    return grid.join(counts, ["feature", "bin", label], "left").select(
        "feature", "bin", F.col(label).cast("int").alias(label), "lower", "upper",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def clipped_histogram(df: DataFrame, feature: str, label: str, bins: int = 29,
                      upper_q: float = 0.98) -> DataFrame:
    """Per-class counts on ``bins`` equal bins from the minimum to the ``upper_q`` percentile."""
    lf = long_features(df, [feature], [label]).filter(F.col("value").isNotNull())
    q = exact_percentiles(lf, ["feature"], "value", {"p": upper_q})
    # One row per feature, read three times below: stored once.
    bounds = materialize(lf.groupBy("feature").agg(F.min("value").alias("lo")).join(q, "feature").select(
        "feature", "lo", F.col("p").alias("hi")
    ))
    kept = lf.join(F.broadcast(bounds), "feature").filter(F.col("value") <= F.col("hi")).drop("lo", "hi")
    counts = _binned(kept, bounds, bins).groupBy("bin", label).agg(F.count("*").alias("count"))
    grid = _grid(bounds, bins, [0, 1], label).drop("feature")
    return grid.join(counts, ["bin", label], "left").select(
        "bin", F.col(label).cast("int").alias(label), "lower", "upper",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def log_histogram(df: DataFrame, column: str = "pagerank", bins: int = 40,
                  floor: float = 1e-6) -> DataFrame:
    """Counts of ``log10(max(v, floor))`` on equal bins, edges reported as powers of ten."""
    lf = df.select(F.lit(column).alias("feature"),
                   F.log10(F.greatest(F.col(column).cast("double"), F.lit(floor))).alias("value"))
    bounds = _bounds(lf)
    counts = _binned(lf, bounds, bins).groupBy("bin").agg(F.count("*").alias("count"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    grid = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        "bin",
        F.pow(F.lit(10.0), F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.pow(F.lit(10.0), F.when(F.col("bin") == bins, F.col("hi"))
              .otherwise(F.col("lo") + F.col("bin") * width)).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def box_stats(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Per feature and class: quartiles, mean, 1.5-IQR whiskers and outlier count."""
    lf = long_features(df, features, [label]).filter(F.col("value").isNotNull())
    g = ["feature", label]
    q = exact_percentiles(lf, g, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    means = lf.groupBy(*g).agg(F.avg("value").alias("mean"))
    stats = q.join(means, g).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # One pass: a value is an outlier exactly when it lies outside the fences,
    # since the whiskers are the extreme values inside them.
    out = lf.join(stats, g).groupBy(*g, "q1", "median", "q3", "mean").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).alias("outliers"),
    )
    return out.select(
        "feature", F.col(label).cast("int").alias(label), "q1", "median", "q3", "mean",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("long").alias("outliers"),
    )


def class_density(df: DataFrame, features: list[str], label: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per class on ``points`` grid values from each feature's min to max.

    Bandwidth ``h = s n^(-1/5)`` with the class's sample deviation ``s``;
    classes with ``s = 0`` or fewer than two rows give no rows. The grid is a
    broadcast table of ``features x points`` rows joined to every value.
    """
    lf = long_features(df, features, [label]).filter(F.col("value").isNotNull())
    bounds = _bounds(lf)
    grid = bounds.select(
        "feature", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "lo", "hi"
    ).select(
        "feature", "point",
        F.when(F.lit(points) > 1, F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(max(points - 1, 1)))
        .otherwise(F.col("lo")).alias("x"),
    )
    cls = lf.groupBy("feature", label).agg(
        F.count("*").alias("n"), F.stddev_samp("value").alias("s")
    ).filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    vals = lf.join(F.broadcast(cls), ["feature", label])
    kern = vals.join(F.broadcast(grid), "feature").select(
        "feature", label, "point", "x",
        (F.exp(-0.5 * F.pow((F.col("x") - F.col("value")) / F.col("h"), 2))
         / (F.col("h") * math.sqrt(2 * math.pi)) / F.col("n")).alias("k"),
    )
    return kern.groupBy("feature", label, "point", "x").agg(F.sum("k").alias("density")).select(
        "feature", F.col(label).cast("int").alias(label), F.col("point").cast("int").alias("point"),
        "x", "density",
    )


def _pearson(a, b):
    den = F.stddev_pop(a) * F.stddev_pop(b)
    return F.when(den > 0, F.covar_pop(a, b) / den)


def target_correlation(df: DataFrame, features: list[str], label: str, top_k: int = 12) -> DataFrame:
    """Top features by absolute Pearson r with the label; constant columns left out."""
    lf = long_features(df, features, [label])
    r = lf.groupBy("feature").agg(_pearson(F.col("value"), F.col(label).cast("double")).alias("r"))
    return (
        r.filter(F.col("r").isNotNull())
        .orderBy(F.abs("r").desc(), "feature")
        .limit(top_k)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.abs("r").desc(), "feature")).cast("int"))
        .select("rank", "feature", "r")
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns; null when either column is constant.

    Columns (gaps read as 0) are standardised first, since MLlib takes a
    variance below 1e-12 for none. It then computes the matrix in one
    distributed pass; only its ``k x k`` values reach the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    stats = filled.agg(*[
        F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd"), (F.min(c) < F.max(c)).alias("varies")).alias(c)
        for c in columns
    ]).first()
    varies = [bool(stats[c].varies) and stats[c].sd > 0 for c in columns]
    scaled = filled.select(*[
        ((F.col(c) - stats[c].mean) / stats[c].sd if v else F.lit(0.0)).alias(c) for c, v in zip(columns, varies)
    ])
    vec = VectorAssembler(inputCols=columns, outputCol="_v").transform(scaled).select("_v")
    mat = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            r = float(mat[i][j])
            rows.append((a, b, (1.0 if i == j else r) if varies[i] and varies[j] else None))
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def describe_features(df: DataFrame, features: list[str]) -> DataFrame:
    lf = long_features(df, features, []).filter(F.col("value").isNotNull())
    basic = lf.groupBy("feature").agg(
        F.count("*").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_percentiles(lf, ["feature"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return basic.join(q, "feature").select(
        "feature", F.col("count").cast("long"), "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max",
    )


def class_tests(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Welch t for continuous features, uncorrected Pearson chi-square for 0/1 features."""
    lf = long_features(df, features, [label])
    y = F.col(label)
    v = F.col("value")
    s = lf.groupBy("feature").agg(
        F.bool_and(v.isin(0.0, 1.0)).alias("binary"),
        F.count_if(y == 1).alias("n1"), F.count_if(y == 0).alias("n0"),
        F.avg(F.when(y == 1, v)).alias("m1"), F.avg(F.when(y == 0, v)).alias("m0"),
        F.var_samp(F.when(y == 1, v)).alias("v1"), F.var_samp(F.when(y == 0, v)).alias("v0"),
        F.count_if((y == 1) & (v == 1)).alias("a11"), F.count_if((y == 1) & (v == 0)).alias("a10"),
        F.count_if((y == 0) & (v == 1)).alias("a01"), F.count_if((y == 0) & (v == 0)).alias("a00"),
    )
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    se2 = F.col("v1") / n1 + F.col("v0") / n0
    t_ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & (se2 > 0)
    t_stat = (F.col("m1") - F.col("m0")) / F.sqrt(se2)
    t_df = F.pow(se2, 2) / (
        F.pow(F.col("v1") / n1, 2) / (n1 - 1) + F.pow(F.col("v0") / n0, 2) / (n0 - 1)
    )
    n = n1 + n0
    cells = [("a11", "n1", "c1"), ("a10", "n1", "c0"), ("a01", "n0", "c1"), ("a00", "n0", "c0")]
    c1 = F.col("a11") + F.col("a01")
    c0 = F.col("a10") + F.col("a00")
    cols = {"c1": c1.cast("double"), "c0": c0.cast("double")}
    chi = None
    for cell, row_n, col_n in cells:
        e = F.col(row_n).cast("double") * cols[col_n] / n
        term = F.pow(F.col(cell) - e, 2) / e
        chi = term if chi is None else chi + term
    chi_ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & (c1 > 0) & (c0 > 0)
    return s.select(
        "feature",
        F.when(F.col("binary"), F.lit("chi2")).otherwise(F.lit("t")).alias("test"),
        F.when(F.col("binary"), F.when(chi_ok, chi)).otherwise(F.when(t_ok, t_stat)).alias("statistic"),
        F.when(F.col("binary"), F.when(chi_ok, F.lit(1.0))).otherwise(F.when(t_ok, t_df)).alias("df"),
    )


def term_class_contrast(weights: DataFrame, pages: DataFrame, vocabulary: DataFrame,
                        label: str, top_k: int = 20) -> DataFrame:
    """Mean TF-IDF weight per class (absent terms count 0) and its difference, top by |diff|."""
    sizes = pages.groupBy(label).agg(F.count("*").alias("n"))
    w = weights.join(pages.select("fetch_id", label), "fetch_id")
    sums = w.groupBy("term").agg(
        F.sum(F.when(F.col(label) == 0, F.col("weight")).otherwise(0.0)).alias("s0"),
        F.sum(F.when(F.col(label) == 1, F.col("weight")).otherwise(0.0)).alias("s1"),
    )
    n = sizes.agg(
        F.max(F.when(F.col(label) == 0, F.col("n"))).alias("n0"),
        F.max(F.when(F.col(label) == 1, F.col("n"))).alias("n1"),
    )
    t = vocabulary.select("term").join(sums, "term", "left").crossJoin(F.broadcast(n))
    out = t.select(
        "term",
        F.coalesce(F.try_divide(F.coalesce("s0", F.lit(0.0)), F.col("n0")), F.lit(0.0)).alias("mean_neg"),
        F.coalesce(F.try_divide(F.coalesce("s1", F.lit(0.0)), F.col("n1")), F.lit(0.0)).alias("mean_pos"),
    ).withColumn("diff", F.col("mean_pos") - F.col("mean_neg"))
    return out.orderBy(F.abs("diff").desc(), "term").limit(top_k)


def augmentation_fidelity(before: DataFrame, after: DataFrame, features: list[str],
                          label: str) -> DataFrame:
    lb = long_features(before, features, [])
    la = long_features(after, features, [label])
    b = lb.groupBy("feature").agg(F.avg("value").alias("mean_before"),
                                  F.stddev_pop("value").alias("std_before"))
    a = la.groupBy("feature").agg(F.avg("value").alias("mean_after"),
                                  F.stddev_pop("value").alias("std_after"))
    share = after.agg(F.avg(F.col(label).cast("double")).alias("pos_share_after"))
    return b.join(a, "feature").crossJoin(F.broadcast(share)).select(
        "feature", "mean_before", "std_before", "mean_after", "std_after", "pos_share_after"
    )
