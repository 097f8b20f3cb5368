"""Token counts, whitening and phrases, compared with plain Python on rows made up for the test."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from pagesignals.llm import collocations, token_counts, whitening


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        library = token_counts.load(file.read())
    texts = ["", None, "Plain words, twice: plain words.", "it's we'll 12345 !?  \n\n  x ", "été à  Paris  et  là", "a<|endoftext|> b <|endoftext|>",
             "漢字かな交じり文。 ไทย 👩‍🚀   end ", " ", "\t\t x", "x" * 30_000, "thandou reoush " * 20_000, "é word", "same", "same", "\x00 \x1c x\x1f y"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, `n tokens` string")
    found = {r.row.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert found == {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_cross_products_are_exact():
    x = np.random.default_rng(3).integers(0, 1 << 40, (333, 5)).astype(np.uint64)
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 5
    nan = float("nan")
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [
        (900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [nan] * 6, 1), (903, [float("inf")] * 6, 1), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, n int").repartition(7)
    found = sorted(whitening.whiten(table, "v", top=4).collect(), key=lambda r: r.row.vec_id)
    assert [r.row.vec_id for r in found] == list(range(400))
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    assert [r.deviation for r in found] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    whitened = np.array([r.whitened for r in found])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-9 and found[0].identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert found[0].explained == pytest.approx(values[:4] / values.sum())


def test_whitening_of_few_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, v array<float>")
    assert whitening.whiten(empty, "v").count() == 0
    same = spark.createDataFrame([(1, [2.0, 1e300]), (2, [2.0, 1e300])], "vec_id long, v array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(same, "v").collect()] == [(2, 0, []), (2, 0, [])]


def plain_collocations(rows, least, longest, top):
    totals, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inner = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and counts[(p[0], *p[i:j])] == a}
    found = []
    for p, a in frequent.items():
        if p not in inner:
            cuts = [(1000 * a * totals[p[0]] // (counts[p[:k]] * counts[(p[0], *p[k:])]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[(p[0], *p[k:])], totals[p[0]]))
    out = []
    for lang in {f[0] for f in found}:
        mine = sorted(f for f in found if f[0] == lang)[:top]
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (_, score, a, p, l, r, n) in enumerate(mine, 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 1000])
def test_collocations_equal_plain_counting(spark, top):
    rng = np.random.default_rng(5)
    words = ["New", "york", "city", "the", "of", "é", "ß-x", "a", "Big", "apple"]
    rows = [(["en", "de", None][rng.integers(3)], "".join(words[min(9, rng.geometric(0.3) - 1)] + [" ", "  ", "\t", ", ", ".\n"][min(4, rng.geometric(0.6) - 1)]
             for _ in range(rng.integers(0, 60)))) for _ in range(120)]
    rows += [("en", None), ("fr", ""), ("fr", "..."), ("en", "once upon a time, " * 2_000), ("de", "one one one one one one one one"), *[("es", "ein Satz mit sechs Worten hier")] * 6]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, rank int").repartition(5)
    found = collocations.collocations(docs, least=5, top=top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 5, top)
    assert collocations.collocations(docs.limit(0)).count() == 0
