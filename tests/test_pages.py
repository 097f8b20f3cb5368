"""Features of one hand-made page and of a page without a description."""

from pyspark.sql import functions as F

from pagesignals.operators import pages as pg

PAGE = """<html><head><title>Rock pools at low tide | Shore walks</title>
<style>h2 {color: teal}</style><script>let tide = "</p>low";</script>
<meta name="description" content="Where to look for crabs and anemones, and when to turn back.">
</head><body><!-- draft: check the tide table -->
<h2>Before you go</h2><p>Check the tide table twice. Wear boots!</p>
<h2>What lives there</h2><p>Crabs hide under weed. Anemones close when the water leaves.</p>
<h2>Getting home</h2><p>See the <a href="../maps/north.html">north map</a>, the <a href="/tides/">tides</a>
or the <a href="https://coast.example.net/rescue">rescue service</a>.</p>
<img src="crab.jpg" alt="a shore crab"><img src="weed.jpg" alt="bladder wrack"><img src="x.jpg"><img src="y.jpg" alt="boots">
<p>Text &copy; Shore &amp; Sea</p></body></html>
"""

BARE = "<html><head><title>Plain page</title></head><body><p>No description here.</p></body></html>"


def test_page_features(spark):
    df = spark.createDataFrame(
        [(1, "https://walks.example.org/shore/pools.html", PAGE, "rock pools"),
         (2, "https://walks.example.org/other.html", BARE, "plain")],
        "fetch_id long, url string, html string, query string",
    )
    parsed = pg.parse_pages(df)
    rows = {r.fetch_id: r for r in pg.page_features(parsed).collect()}
    a = rows[1]
    assert (a.h1_count, a.h2_count, a.h3_count) == (0.0, 3.0, 0.0)
    assert (a.internal_link_count, a.external_link_count) == (2.0, 1.0)
    assert (a.image_count, a.alt_text_coverage) == (4.0, 0.75)
    assert a.keyword_in_title == 1.0 and a.has_meta_description == 1.0
    assert a.meta_description_length > 10
    assert a.word_count > 0 and a.sentence_count >= 1 and 0 <= a.keyword_density <= 1
    text = parsed.filter("fetch_id = 1").select("page.text").first()[0]
    assert "draft" not in text and "let tide" not in text and "© Shore & Sea" in text
    b = rows[2]
    assert (b.has_meta_description, b.meta_description_length) == (0.0, 0.0)
    links = pg.page_records(parsed.withColumn("status", F.lit(200)).withColumn(
        "domain", F.lit("walks.example.org")).withColumn("fetched_at", F.current_timestamp()).withColumn(
        "content_length", F.lit(0))).filter("fetch_id = 1").first().outbound_links
    assert links == [
        "https://walks.example.org/maps/north.html",
        "https://walks.example.org/tides/",
        "https://coast.example.net/rescue",
    ]
