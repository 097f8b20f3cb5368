"""The corpus pipeline on documents made up for the test: copies, benchmark text and an insult among clean ones."""

import corpus_pipeline
import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, texts):
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", " ".join(f"question{k}" for k in range(20)))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (8, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_each_stage_drops_its_documents(spark, tmp_path):
    words = [f"word{k}" for k in np.random.default_rng(1).permutation(200)]
    clean, near = " ".join(words), " ".join(words[:-4] + ["a", "few", "other", "endings"])
    texts = {1: clean, 2: clean.replace(" ", "\n"), 3: near, 4: f"{' '.join(words[::-1])} " + " ".join(f"Question{k}," for k in range(20)), 5: "You are an idiot.",
             6: None, 7: "", 9: "Something else altogether. " * 3, 10: "x" * 50_000}
    docs = tables(spark, tmp_path, texts)
    left, kept = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    every = set(texts)
    assert kept == [every - {5}, every - {5, 2, 7}, every - {5, 2, 7, 3}, every - {5, 2, 7, 3, 4}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 6, 9, 10}


def test_no_documents(spark, tmp_path):
    tables(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
