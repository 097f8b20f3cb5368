"""The labelled feature table and the jobs over it, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesignals.operators import pages as pg
from pagesignals.operators import profile as pf
from pagesignals.operators import sampling as sm
from pagesignals.operators import tfidf as tf
from pagesignals.plans.corpus import corpus
from pagesignals.session import dataset_output

LABEL = pg.LABEL
FEATURES = pg.NUMERIC_FEATURES


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = corpus(spark, data_dir).labelled
    return t


def labelled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl log and search responses to one labelled feature row per queried page, written out."""
    t = labelled(spark, data_dir)
    if t.limit(1).count() == 0:
        raise ValueError("the feature table is empty: no accepted page has a topic query")
    out = dataset_output(spark, data_dir, "labelled_features")
    t.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).vocabulary


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).tfidf_weights


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table plus one ``tfidf_<term>`` column per vocabulary term, written out."""
    c = corpus(spark, data_dir)
    names = [r.term for r in c.vocabulary.orderBy("idx").collect()]
    out = dataset_output(spark, data_dir, "feature_matrix")
    tf.wide_weights(c.labelled, c.tfidf_weights, names, "fetch_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def term_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return pf.term_class_contrast(c.tfidf_weights, labelled(spark, data_dir), c.vocabulary, LABEL)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_frame_of(labelled(spark, data_dir))


def model_frame_of(table: DataFrame) -> DataFrame:
    """Label as int and the numeric features as an array, nulls and NaN as 0."""
    if LABEL not in table.columns:
        raise ValueError(f"the table has no {LABEL} column")
    feats = [
        F.when(F.isnan(F.col(f).cast("double")) | F.col(f).isNull(), F.lit(0.0))
        .otherwise(F.col(f).cast("double"))
        for f in FEATURES
    ]
    return table.select("fetch_id", F.col(LABEL).cast("int").alias("label"), F.array(*feats).alias("features"))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.corpus_summary(labelled(spark, data_dir), LABEL, len(FEATURES))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.class_balance(labelled(spark, data_dir), LABEL).select(
        F.col(LABEL).cast("int").alias(LABEL), F.col("count").cast("long"), "percentage"
    )


def domain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.domain_breakdown(labelled(spark, data_dir), LABEL)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.feature_histogram(labelled(spark, data_dir), FEATURES, LABEL, 30)


def clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.clipped_histogram(labelled(spark, data_dir), "word_count", LABEL)


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.log_histogram(labelled(spark, data_dir), "pagerank")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.box_stats(labelled(spark, data_dir), FEATURES, LABEL)


DENSITY_FEATURES = ["word_count", "flesch_reading_ease", "keyword_density", "title_length",
                    "internal_link_count", "pagerank"]


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.class_density(labelled(spark, data_dir), DENSITY_FEATURES, LABEL, 200)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.target_correlation(labelled(spark, data_dir), FEATURES, LABEL, 12)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.correlation_matrix(labelled(spark, data_dir), FEATURES + [LABEL])


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.describe_features(labelled(spark, data_dir), pg.GRAPH_FEATURES)


def class_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.class_tests(labelled(spark, data_dir), FEATURES, LABEL)


# ------------------------------------------------------------------ splits and resampling


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.stratified_split(labelled(spark, data_dir), "fetch_id", LABEL, 0.2, 42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir).select("fetch_id", "is_test")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir).filter(~F.col("is_test")).drop("is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.stratified_folds(training_rows(spark, data_dir), "fetch_id", LABEL, 5, 42).select(
        "fetch_id", "fold"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir)
    counts = train.groupBy(LABEL).agg(F.count("*").alias("rows"))
    tot = counts.agg(F.sum("rows").alias("n"), F.count("*").alias("c"),
                     F.sum(F.when(F.col(LABEL) == 1, F.col("rows"))).alias("pos"),
                     F.sum(F.when(F.col(LABEL) == 0, F.col("rows"))).alias("neg"))
    j = counts.crossJoin(F.broadcast(tot))
    return j.select(
        F.col(LABEL).cast("int").alias(LABEL), F.col("rows").cast("long"),
        (F.col("n") / (F.col("c") * F.col("rows"))).cast("double").alias("balanced"),
        F.when(F.col(LABEL) == 1,
               F.when(F.coalesce("pos", F.lit(0)) > 0, F.coalesce("neg", F.lit(0)) / F.col("pos")).otherwise(1.0))
        .otherwise(1.0).cast("double").alias("pos_weight"),
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir)
    table = labelled(spark, data_dir)
    stats = pf.long_features(train, FEATURES, []).groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")
    )
    lf = pf.long_features(table, FEATURES, ["fetch_id"])
    return lf.join(F.broadcast(stats), "feature").select(
        "fetch_id", "feature",
        ((F.col("value") - F.col("mean")) / F.when(F.col("sd") > 0, F.col("sd")).otherwise(1.0)).alias("value"),
    )


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.random_oversample(training_rows(spark, data_dir), "fetch_id", LABEL, 42).select(
        "fetch_id", "draw", F.col(LABEL).cast("int")
    )


def augmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.bootstrap_augment(labelled(spark, data_dir), "fetch_id", LABEL, FEATURES, 5, 0.02, 42)


def bootstrap_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    return augmented(spark, data_dir).select(
        "draw_id", "fetch_id", F.col(LABEL).cast("int"), "word_count", "pagerank"
    )


def augmentation_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.augmentation_fidelity(labelled(spark, data_dir), augmented(spark, data_dir), FEATURES, LABEL)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.sample_rows(labelled(spark, data_dir), "fetch_id", 100, 42).select(
        "fetch_id", F.col(LABEL).cast("int")
    )


def capped_class_sample(spark: SparkSession, data_dir: str, x: str = "word_count",
                        y: str = "pagerank", n: int = 2000) -> DataFrame:
    s = sm.capped_class_sample(labelled(spark, data_dir), "fetch_id", LABEL, n, 42)
    return s.select("fetch_id", F.col(LABEL).cast("int"), F.col(x).alias("x"), F.col(y).alias("y"))
