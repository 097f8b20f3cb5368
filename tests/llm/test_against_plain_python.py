"""Near-duplicates and benchmark hits of random texts made up for the test, compared with plain Python."""

import re

import numpy as np

from pagesignals.llm import decontamination, near_dedup


def random_texts(seed):
    """Chains of ever more changed texts, short and odd ones, and repeats."""
    rng = np.random.default_rng(seed)
    texts = [None, "", "  ", "one", "One", "five small words in all", "x " * 5_000]
    for _ in range(12):
        words = [f"w{k}" for k in rng.integers(0, 400, rng.integers(4, 90))]
        for _ in range(rng.integers(1, 7)):
            texts.append(" ".join(words))
            for at in rng.integers(0, len(words), rng.integers(0, 3)):
                words[at] = f"v{rng.integers(0, 400)}"
    return list(enumerate(texts + texts[-3:]))


def test_near_duplicates(spark):
    rows = random_texts(2)
    sets = {}
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k, _ in rows}
    for _ in rows:  # the smallest identifier spreads along links
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in group}


def test_benchmark_hits(spark):
    rng = np.random.default_rng(6)
    said = lambda n: "".join(f"{['a', 'b', 'É', '7'][rng.integers(4)]}{[' ', '-', '. '][rng.integers(3)]}" for _ in range(n))
    items = [(f"i{k}", said(n)) for k, n in enumerate([1, 3, 4, 5, 8, 13, 14, 20])] + [("none", None), ("blank", " .")]
    docs = [(k, said(rng.integers(0, 60))) for k in range(30)] + [(40, f"b b {items[-3][1]} a"), (41, items[6][1] * 300), (42, None)]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    windows = {i: {tuple(w[k : k + 13]) for k in range(max(1, len(w) - 12))} for i, text in items if (w := words(text))}
    expected = {}
    for k, text in docs:
        mine, hit, names = words(text), set(), set()
        for name, some in windows.items():
            for window in some:
                for at in range(len(mine) - len(window) + 1):
                    if tuple(mine[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        expected[k] = (len(mine), len(hit), sorted(names))
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    got = found.select("row.doc_id", "n_words", decontamination.n_hit(found.spans).alias("n_hit"), "items").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in got} == expected
