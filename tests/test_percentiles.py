"""Exact percentiles and box statistics against numpy on small hand-made groups."""

import numpy as np
import pandas as pd
import pytest

from pagesignals.operators import profile as pf
from pagesignals.operators.ranking import exact_percentiles


def _groups():
    rng = np.random.default_rng(7)
    rows = []
    # A large group with many ties, a group of one, a constant group, and nulls.
    for v in rng.integers(0, 40, size=3000):
        rows.append(("a", float(v)))
    rows.append(("b", 5.0))
    rows += [("c", 2.5)] * 17
    rows += [("a", None), ("d", None), ("d", -1.0), ("d", 3.0)]
    for v in rng.normal(size=500):
        rows.append(("e", float(v)))
    return rows


@pytest.mark.parametrize("n_buckets", [4, 64])
def test_exact_percentiles_match_numpy(spark, n_buckets):
    rows = _groups()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "q1": 0.25, "med": 0.5, "p98": 0.98, "p100": 1.0}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs, n_buckets).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    assert set(got) == set(pdf.g)
    for g, vals in pdf.groupby("g").v:
        for name, p in probs.items():
            assert getattr(got[g], name) == pytest.approx(np.percentile(vals.to_numpy(), 100 * p), rel=1e-12)


def test_exact_percentiles_without_groups(spark):
    vals = [float(x) for x in range(101)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = exact_percentiles(df, [], "v", {"q": 0.333}).collect()
    assert len(r) == 1 and r[0].q == pytest.approx(np.percentile(np.arange(101.0), 33.3))


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"x": np.concatenate([rng.exponential(size=400), [50.0, -20.0]]),
                        "y": rng.integers(0, 3, size=402).astype(float)})
    pdf["label"] = np.arange(402) % 2
    got = {(r.feature, r.label): r for r in pf.box_stats(spark.createDataFrame(pdf), ["x", "y"], "label").collect()}
    for f in ["x", "y"]:
        for lab in [0, 1]:
            v = pdf.loc[pdf.label == lab, f].to_numpy()
            q1, med, q3 = np.percentile(v, [25, 50, 75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            r = got[(f, lab)]
            assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
            assert r.mean == pytest.approx(v.mean())
            assert r.lower_whisker == pytest.approx(v[v >= lo].min())
            assert r.upper_whisker == pytest.approx(v[v <= hi].max())
            assert r.outliers == int(((v < lo) | (v > hi)).sum())
