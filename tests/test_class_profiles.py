"""Profiles of labelled rows, compared with NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from pagesignals.operators import profile


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(8)
    y = (rng.random(90) < 0.3).astype(int)
    return pd.DataFrame({"url": [f"u{k % 80}" for k in range(90)], "domain": rng.choice(["a", "b", "c"], 90), "x": rng.normal(size=90) + y,
                         "flag": (rng.random(90) < 0.4).astype(float), "same": 3.0, "y": y})


def test_summary_and_breakdown(spark, table):
    df, positive = spark.createDataFrame(table), int(table.y.sum())
    r = profile.corpus_summary(df, "y", 3).first()
    assert tuple(r) == (90, positive, 90 - positive, pytest.approx(positive / 90), 80, 3, 3, pytest.approx((90 - positive) / positive))
    assert {(r.domain, r.negatives, r.positives) for r in profile.domain_breakdown(df, "y").collect()} == {
        (d, int((g.y == 0).sum()), int(g.y.sum())) for d, g in table.groupby("domain")}
    shares = {r.y: (r["count"], r.percentage) for r in profile.class_balance(df, "y").collect()}
    assert shares[1] == (positive, pytest.approx(100 * positive / 90))


def test_description_and_correlation(spark, table):
    df = spark.createDataFrame(table)
    found = {r.feature: tuple(r)[1:] for r in profile.describe_features(df, ["x", "same"]).collect()}
    assert found["x"] == pytest.approx(tuple(table.x.describe())) and found["same"] == pytest.approx((90, 3, 0, 3, 3, 3, 3, 3))
    top = [(r["rank"], r.feature, r.r) for r in profile.target_correlation(df, ["x", "flag", "same"], "y").collect()]
    expected = sorted(((f, np.corrcoef(table[f], table.y)[0, 1]) for f in ("x", "flag")), key=lambda i: -abs(i[1]))
    assert sorted(top) == [(k, f, pytest.approx(r)) for k, (f, r) in enumerate(expected, 1)]


def test_class_tests(spark, table):
    found = {r.feature: r for r in profile.class_tests(spark.createDataFrame(table), ["x", "flag", "same"], "y").collect()}
    a, b = table.x[table.y == 1], table.x[table.y == 0]
    va, vb = a.var() / len(a), b.var() / len(b)
    assert found["x"].test == "t" and found["x"].statistic == pytest.approx((a.mean() - b.mean()) / (va + vb) ** 0.5)
    assert found["x"].df == pytest.approx((va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1)))
    seen = pd.crosstab(table.flag, table.y).to_numpy()
    usual = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
    assert (found["flag"].test, found["flag"].df) == ("chi2", 1) and found["flag"].statistic == pytest.approx(((seen - usual) ** 2 / usual).sum())
    assert found["same"].statistic is None
