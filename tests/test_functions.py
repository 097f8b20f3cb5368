"""URL identities, title queries and text measures on hand-made rows."""

from urllib.parse import urlparse, urlunparse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagesignals.functions import text as tx
from pagesignals.functions import urls


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


def test_url_keys(spark):
    cases = {
        "https://Docs.Python.org/3/library/asyncio.html/": "docs.python.org/3/library/asyncio.html",
        "HTTPS://Example.com/Path/": "example.com/path",
        "https://example.com/p?q=1": "example.com/p",
        "http://a.example:8443/x/;jsessionid=12": "a.example:8443/x",
        "https://www.a.example/": "www.a.example",
    }
    df = spark.createDataFrame(list(cases.items()), "u string, want string")
    rows = df.select("want", urls.url_key("u").alias("got")).collect()
    assert all(r.want == r.got for r in rows), rows
    same = spark.createDataFrame([("http://docs.python.org/a",), ("https://docs.python.org/a",)], "u string")
    assert same.select(urls.url_key("u")).distinct().count() == 1


def _py_key(u):
    p = urlparse(u)
    return (p.netloc.lower() + p.path.rstrip("/")).lower()


def _py_norm(u):
    p = urlparse(u)
    return urlunparse((p.scheme.lower(), p.netloc.lower(), p.path, p.params, p.query, ""))


segment = st.text(alphabet="abcXYZ09-._~é", min_size=0, max_size=6)


@st.composite
def web_urls(draw):
    scheme = draw(st.sampled_from(["http", "https", "HTTPS", "Http"]))
    host = draw(st.sampled_from(["Example.com", "www.a.example", "b.example:8443", "ÜBER.test"]))
    path = "/".join(draw(st.lists(segment, max_size=4)))
    url = f"{scheme}://{host}/{path}"
    if draw(st.booleans()):
        url += ";jsessionid=" + draw(segment)
    if draw(st.booleans()):
        url += "?" + draw(st.sampled_from(["q=1", "ref=2&x=Y", "utm_source=s"]))
    if draw(st.booleans()):
        url += "#" + draw(segment)
    return url


@settings(max_examples=1, deadline=None)
@given(st.lists(web_urls(), min_size=150, max_size=150))
def test_url_identities_agree_with_urllib(spark, batch):
    df = spark.createDataFrame([(u,) for u in batch], "u string")
    rows = df.select("u", urls.url_key("u").alias("k"), urls.normalize_url("u").alias("n")).collect()
    for r in rows:
        assert r.k == _py_key(r.u), r.u
        assert r.n == _py_norm(r.u), r.u


def test_topic_queries(spark):
    cases = {
        "asyncio — Asynchronous I/O — Python 3.12": "asyncio",
        "useEffect – React": "useEffect",
        "Pods | Kubernetes": "Pods",
        "Built-in Functions — Python": "Built",
        "|": "|",
        "  padded title \n": "padded title",
        "": "",
    }
    df = spark.createDataFrame(list(cases.items()), "t string, want string")
    rows = df.select("t", "want", tx.topic_query("t").alias("got")).collect()
    assert all(r.want == r.got for r in rows), rows
    assert spark.createDataFrame([(None,)], "t string").select(tx.topic_query("t")).first()[0] == ""


def test_words_and_scores(spark):
    got = _one(spark, tx.words, "café über don't abc1 a_b 'hi' plain")
    assert got == ["don't", "hi", "plain"]
    df = spark.createDataFrame([("", "asyncio"), ("Some text here.", ""), (".", "x")], "t string, q string")
    rows = df.select(
        tx.keyword_density("t", "q").alias("kd"),
        tx.flesch_reading_ease(tx.words("t"), F.size(tx.sentences("t"))).alias("fre"),
    ).collect()
    assert [r.kd for r in rows] == [0.0, 0.0, 0.0]
    assert rows[0].fre == 0.0 and rows[2].fre == 0.0
    one = spark.createDataFrame([("The cat sat.",)], "t string").select(
        tx.flesch_reading_ease(tx.words("t"), F.size(tx.sentences("t")))
    ).first()[0]
    assert abs(one - (206.835 - 1.015 * 3 - 84.6 * 1.0)) < 1e-9


def test_reading_ease_counts_each_word_at_least_once(spark):
    rows = spark.createDataFrame([("The EE rhythm psst tree.", 5), ("e", 1), ("aerie idea. Be", 5)], "text string, n int")
    w = tx.words("text")
    found = rows.select("n", tx.syllables(w).alias("found"), F.size(w).alias("words"), tx.flesch_reading_ease(w, F.lit(1.0)).alias("ease"))
    for r in found.collect():
        assert r.found == r.n
        assert r.ease == 206.835 - 1.015 * r.words - 84.6 * (r.n / r.words)


def test_reading_ease_counts_sentences_once(spark):
    ease = tx.flesch_reading_ease(tx.words("t"), F.size(tx.sentences("t")))
    assert str(ease).count("split(") == 1


def test_measures_find_the_words_once(spark):
    assert str(tx.measures("t", F.lit("tide"))).count("regexp_extract_all(") <= 4  # the text's, the query's, and those of rare letters
    texts = ["", "Low tide. TIDE pools!  \n ? Tide's", "The \u212aelp \u0130s kelp.", "caf\u00e9 tide", "...", None]
    df = spark.createDataFrame([(t, q) for t in texts for q in ("tide pools", "kelp", "", None)], "t string, q string")
    w, n = tx.words("t"), F.size(tx.sentences("t")).cast("double")
    apart = [F.size(w).cast("double"), n, tx.flesch_reading_ease(w, n), tx.keyword_density("t", F.coalesce("q", F.lit("")))]
    for r in df.select(tx.measures("t", F.coalesce("q", F.lit(""))).alias("found"), F.array(*apart).alias("apart")).collect():
        assert list(r.found) == r.apart
