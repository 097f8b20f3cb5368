"""Suggestions, seeded splits and resampling with exact counts."""

from pyspark.sql import functions as F

from pagesignals.operators import recommend as rc
from pagesignals.operators import sampling as sm


def _row(spark, images, coverage, **over):
    base = dict(title_length=45.0, has_meta_description=1.0, meta_description_length=140.0,
                keyword_in_title=1.0, h2_count=5.0, keyword_density=0.02, internal_link_count=4.0,
                word_count=900.0, image_count=float(images), alt_text_coverage=float(coverage))
    base.update(over)
    cols = sorted(base)
    return spark.createDataFrame([tuple([1, "topic"] + [base[c] for c in cols])],
                                 "fetch_id long, query string, " + ", ".join(f"{c} double" for c in cols))


def test_padding_and_alt_text(spark):
    clean = rc.ranked_recommendations(_row(spark, 2, 1.0), "fetch_id").orderBy("position").collect()
    assert [r.target_feature for r in clean] == ["internal_link_count", "word_count", "_external"]
    assert [r.position for r in clean] == [1, 2, 3]
    alt = rc.ranked_recommendations(_row(spark, 7, 3 / 7), "fetch_id").orderBy("position").collect()
    assert [r.target_feature for r in alt] == ["alt_text_coverage", "internal_link_count", "word_count"]
    why = rc.rule_suggestions(_row(spark, 7, 3 / 7), "fetch_id").first().why
    assert "4 of 7" in why


def test_rule_edges(spark):
    fired = {}
    for tl in [29.0, 30.0, 60.0, 61.0]:
        fired[tl] = [r.rule_no for r in rc.rule_suggestions(_row(spark, 0, 0, title_length=tl), "fetch_id").collect()]
    assert fired == {29.0: [1], 30.0: [], 60.0: [], 61.0: [2]}
    desc = [r.rule_no for r in rc.rule_suggestions(_row(spark, 5, 0.8, meta_description_length=119.0), "fetch_id").collect()]
    assert desc == [4]


def _table(spark, n=103, pos_every=4):
    return spark.createDataFrame([(i, int(i % pos_every == 0), float(i % 7)) for i in range(n)],
                                 "fetch_id long, is_top_10 int, word_count double")


def test_split_and_folds_are_exact_and_stable(spark):
    t = _table(spark)
    quotas = sm.test_quotas({1: 26, 0: 77}, 0.2)
    assert sum(quotas.values()) == 21
    s1 = sm.stratified_split(t, "fetch_id", "is_top_10")
    counts = {r[0]: r[1] for r in s1.filter("is_test").groupBy("is_top_10").count().collect()}
    assert counts == quotas
    s2 = sm.stratified_split(t.repartition(7), "fetch_id", "is_top_10")
    assert sorted(s1.filter("is_test").select("fetch_id").collect()) == sorted(
        s2.filter("is_test").select("fetch_id").collect())
    folds = sm.stratified_folds(t, "fetch_id", "is_top_10", 5)
    sizes = folds.groupBy("is_top_10", "fold").count().groupBy("is_top_10").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in sizes)


def test_resampling_counts(spark):
    t = _table(spark)
    over = sm.random_oversample(t, "fetch_id", "is_top_10")
    per = {r[0]: r[1] for r in over.groupBy("is_top_10").count().collect()}
    assert per == {0: 77, 1: 77}
    assert over.filter("draw = 0").count() == 103
    aug = sm.bootstrap_augment(t, "fetch_id", "is_top_10", ["word_count"], factor=5)
    assert aug.count() == 515 and aug.select("draw_id").distinct().count() == 515
    assert aug.filter(F.col("word_count") < 0).count() == 0
    assert aug.filter(F.col("word_count") != F.floor("word_count")).count() == 0
    many = sm.bootstrap_augment(t, "fetch_id", "is_top_10", ["word_count"], factor=400)
    assert many.select(F.spark_partition_id()).distinct().count() > 1  # small rows, but slow to jitter
    capped = sm.capped_class_sample(t, "fetch_id", "is_top_10", n=10)
    assert {r[0]: r[1] for r in capped.groupBy("is_top_10").count().collect()} == {0: 10, 1: 10}
    assert sm.sample_rows(t, "fetch_id", 100).count() == 100
