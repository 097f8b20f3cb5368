"""The corpus operators on small made-up rows, compared with plain Python."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagesignals.llm import (chat, decontamination, exact_dedup, licenses, line_dedup, near_dedup, piece_sampling,
                             token_files, toxicity, url_filter)

SCHEMA = "doc_id long, text string, kept string"  # a column named like one of the results


@pytest.fixture(scope="module")
def words():
    return [f"w{k}" for k in range(60)]


def rows(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in texts], SCHEMA)


def test_exact_copies(spark):
    docs = rows(spark, [(3, "a  b"), (1, "a\tb"), (1, "a\tb"), (2, None), (5, ""), (7, "A b"), (None, "a b")])
    found = exact_dedup.copy_groups(docs).collect()
    assert sorted((r.doc_id if r.doc_id is not None else 99, r.keep_id, r.group_size) for r in found) == [
        (1, 1, 4), (1, 1, 4), (2, 2, 2), (3, 1, 4), (5, 2, 2), (7, 7, 1), (99, 1, 4)]
    assert sum(r.kept for r in found) == 3
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == [1, 2, 7]
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_near_copies(spark, words):
    base = " ".join(words)
    chain = " ".join([*words[3:], "n1", "n2", "n3"])  # close to base; the next one is close to this one only
    far = " ".join([*words[6:], "n1", "n2", "n3", "n4", "n5", "n6", "n7"])
    docs = rows(spark, [(9, base.upper()), (4, base), (5, chain), (6, far), (7, "only four words here"), (8, "only  four words HERE"), (1, None), (2, " ")])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {9: (56, 4), 4: (56, 4), 5: (56, 4), 6: (57, 4), 7: (1, 7), 8: (1, 7), 1: (0, 1), 2: (0, 2)}
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()) == [1, 2, 4, 7]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_posterior_bound_keeps_pairs_at_the_threshold():
    least = near_dedup.least_matches()
    equal = np.random.default_rng(1).random((20_000, near_dedup.HASHES)) < 0.75
    seen = np.cumsum(equal, axis=1)[:, near_dedup.BATCH - 1 :: near_dedup.BATCH]
    assert (seen >= least).all(axis=1).mean() > 0.999


def test_benchmark_windows(spark, words):
    items = spark.createDataFrame([("b", " ".join(words[:20])), ("a", "Short ITEM"), ("c", None), ("d", "...")], "item_id string, text string")
    docs = rows(spark, [(1, "x, y é. " + "-".join(words[2:16]) + " z"), (2, "a short item, " * 2), (3, None), (4, " ".join(words[:12]))])
    found = {r.row.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    assert [(s.first, s.end) for s in found[1].spans] == [(3, 17)] and found[1]["items"] == ["b"]
    assert [(s.first, s.end) for s in found[2].spans] == [(1, 3), (4, 6)] and found[2]["items"] == ["a"]
    assert found[3].n_words == 0 and not found[4].spans
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [3, 4]
    cut = decontamination.find_contamination(docs, items).select("row.doc_id", decontamination.cut_spans(F.col("row.text"), F.col("spans")).alias("t"))
    assert {r.doc_id: r.t for r in cut.collect()}[1] == "x, y é.  z"


def test_toxic_clauses(spark):
    # Invented insults in an invented language mark the toxic rows.
    texts = [(k, f"mira blorgin{k % 7} tal. Sun ve {k}" if k % 3 == 0 else f"mira sol tal {k}. Sun ve") for k in range(60)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(60)], "doc_id long, toxic int")
    lexicon = toxicity.learn(rows(spark, texts), labels)
    asked = rows(spark, [(1, "tal blorgina ve"), (2, "tal sol ve"), (3, None), (4, ""), (5, "you are an idiot"), (6, "we will kill the process")])
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(asked, lexicon).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[5] > 0.5 > scores[6] and scores[3] == scores[4] < 0.5


def test_toxic_words_after_any_punctuation_and_in_capitals(spark):
    # Insults and a threat made up for the test.
    asked = rows(spark, enumerate(["¡Idiota!", "“Idiot”", "—idiot", "ICH WERDE DICH TÖTEN", "¡Hola!"]))
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(asked, {}).collect()}
    assert min(scores[k] for k in range(4)) > 0.5 > scores[4]


def test_licence_places(spark):
    docs = rows(spark, [(1, "See: CC-BY 4.0; all rights reserved. All Rights Reserved"), (2, "licensed under the GNU General Public License, version 3"), (3, None), (4, "--")])
    found = {r.row.doc_id: r for r in licenses.phrase_report(licenses.scan_licenses(docs)).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (11, 3, 1, 8)
    assert found[1].labels == "cc-by,cc-by-4.0,reserved"
    assert found[2].labels == "gpl,gpl-3" and 0 < found[2].score <= 1
    assert (found[3].n_words, found[3].first_word, found[4].n_words, found[4].score) == (0, None, 0, 0.0)
    assert len(licenses.rules()) > 200 and all(re.compile(r.signature) for r in licenses.rules())


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = {1: "http://B.a.ORG/xy?q", 2: "http://a.org/y", 3: "http://aa.org/x", 4: "http://a.org?x", 5: None, 6: "no url", 7: "http://a.com/x"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {1: ("b.a.org", "/xy", "a.org/x", "block"), 2: ("a.org", "/y", "org/", "allow"), 3: ("aa.org", "/x", "org/", "allow"),
                     4: ("a.org", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("a.com", "/x", None, "allow")}


def test_chat_round_trip():
    # Made-up turns with control strings and backslashes in them.
    turns = [("user", "<|end|>\n\\<|"), ("assistant", "a</s>[INST]"), ("", ""), ("assistant", "\\\\b<")]
    text, spans, loss, rewrites = chat.locate(turns, chat.tagged)
    assert chat.read_tagged(text) == turns and not rewrites and spans[-1][1] == len(text)
    assert [chat.unescape(text[a:b]) for a, b in loss] == ["a</s>[INST]", "\\\\b<"]
    assert chat.locate(turns, lambda t: f"{len(t)} turns: {t[-1][1]}")[3]


def test_repeated_lines(spark, words):
    line = " ".join(words[:8])
    docs = rows(spark, [(1, f"{line}\nunique one"), (2, f"new\n{line} more\n\n{line.upper()}"), (3, None), (4, "")])
    found = {r.doc_id: (r.text, r.n_lines, r.removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: (f"{line}\nunique one", 2, []), 2: ("new\n", 4, [1, 3]), 3: (None, 0, []), 4: ("", 1, [])}


@pytest.mark.parametrize("ids", [[5], [0] * 5000, [*range(9000)], [7, 2**32 - 1, 0], [1] * 4095 + [60_000] * 3])
def test_token_blocks(ids):
    ids = np.array(ids, dtype=np.uint32)
    names, counts, back = token_files.from_bytes(token_files.to_bytes([None, 4], np.array([1, len(ids) - 1]), ids))
    assert names == [None, 4] and counts.sum() == len(ids) and (back == ids).all()


def test_chunked_encoding_equals_whole_texts():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a  b\n\n c", "it's, one. one, One! é. 9: x.. 'd. ).", "", None, "x   y it's", "<|endoftext|> é ▁ 🙂🙂", " \t ", "end "]
    for row, end, counts, ids in token_files.encode(token_files.Words(tokenizer), pa.array(texts), 2):
        parts = np.split(ids, np.cumsum(counts)[:-1])
        assert [p.tolist() for p in parts] == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts[row:end]]


def test_sampled_pieces(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = rows(spark, [(1, "The  ▁ weather\n\tis 🙂 unbelievable"), (2, None), (3, ""), (None, " x"), (4, "unbelievable " * 300)])
    one, two = ({r.doc_id: r for r in piece_sampling.sample_pieces(docs, model).collect()} for _ in range(2))
    assert one == two and all(r.lossless for r in one.values()) and one[2].n_pieces == one[3].n_pieces == 0
    assert piece_sampling.sample_pieces(docs, model, seed=1).where("doc_id = 4").first().pieces != one[4].pieces


def test_longest_pieces_are_drawn(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    read = sentencepiece.SentencePieceProcessor(model_file=model)
    long = [p for p in map(read.id_to_piece, range(read.get_piece_size())) if len(p.replace("▁", " ").encode()) > 16]
    docs = rows(spark, [(k, p.replace("▁", " ").strip(" ")) for k, p in enumerate(long * 20)])
    found = piece_sampling.sample_pieces(docs, model).collect()
    assert long and all(r.lossless for r in found)
    assert {read.piece_to_id(p) for p in long if p.startswith("▁")} <= {k for r in found for k in r.pieces}


def test_columns_with_spaces_in_their_names(spark):
    docs = spark.createDataFrame([(1, "a plain text", "x")], "doc_id long, text string, `source url` string")
    items = spark.createDataFrame([("b", "another text")], "item_id string, text string")
    assert decontamination.drop_contaminated(docs, items).columns == docs.columns
    assert toxicity.score_toxicity(docs, {}).select("row.*").collect() == docs.collect()
