"""Labels and metrics per search engine on hand-made pages and responses."""

from datetime import datetime
from pagesignals.operators import queries as qu


def test_labels_come_from_each_engines_earliest_answer(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.test/x", "q"), (2, "http://a.test/y/", "q"), (3, "http://a.test/z", "unanswered")], "fetch_id long, url string, query_id string")
    day = lambda n: datetime(2026, 3, n)
    answers = spark.createDataFrame([
        (7, "q", "web", day(2), [("https://A.test/x/",)]),
        (5, "q", "web", day(2), [("http://a.test/y",), ("http://a.test/y",)]),  # as early, but with a smaller id
        (1, "q", "web", day(3), [("http://a.test/x",)]),
        (9, "q", "organic", day(9), [("http://a.test/x",), (None,)]),
    ], "response_id long, query_id string, provider string, received_at timestamp, items array<struct<url:string>>")
    found = {(r.fetch_id, r.provider): r.label for r in qu.engine_labels(pages, answers).collect()}
    assert found == {(1, "web"): 0, (2, "web"): 1, (1, "organic"): 1, (2, "organic"): 0}
