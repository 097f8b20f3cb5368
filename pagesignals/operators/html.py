"""One event-based pass over raw HTML that yields every field later stages need.

The pass is the only per-row Python in the feature pipeline. It runs as a
scalar pandas UDF, so Spark feeds it Arrow batches of ``(url, html)`` and it
returns one struct per page:

``title``        text of the first ``<title>`` (entities decoded, not stripped), null if none
``description``  ``content`` of the first ``<meta name="description">``, null if none
``text``         visible text: stripped non-empty text nodes outside script, style,
                 template and comments, joined by one space
``h1, h2, h3``   start-tag counts
``images``       ``<img>`` count, ``images_with_alt`` those with a non-blank ``alt``
``anchors``      every ``<a href>`` in document order: the raw ``href``, the href
                 resolved against the page URL, and the stripped href resolved

Everything downstream (counts, link kinds, normalisation) is a Spark
expression over this struct. The parser needs only the standard library, and
the module is pickled by value so executors need not have the package
installed.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANCHOR = T.StructType(
    [
        T.StructField("href", T.StringType()),
        T.StructField("resolved", T.StringType()),
        T.StructField("resolved_stripped", T.StringType()),
    ]
)

PARSED_PAGE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("h1", T.IntegerType()),
        T.StructField("h2", T.IntegerType()),
        T.StructField("h3", T.IntegerType()),
        T.StructField("images", T.IntegerType()),
        T.StructField("images_with_alt", T.IntegerType()),
        T.StructField("anchors", T.ArrayType(ANCHOR)),
    ]
)

_HIDDEN = {"script", "style", "template"}


class _PageParser(HTMLParser):
    def __init__(self, base_url: str):
        super().__init__(convert_charrefs=True)
        self.base_url = base_url or ""
        self.hidden_depth = 0
        self.title: str | None = None
        self.in_title = False
        self.title_done = False
        self.title_parts: list[str] = []
        self.title_has_child = False
        self.description: str | None = None
        self.texts: list[str] = []
        self.h = {"h1": 0, "h2": 0, "h3": 0}
        self.images = 0
        self.images_with_alt = 0
        self.anchors: list[tuple] = []

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the base class counts here, are not needed."""
        return j

    def _resolve(self, href: str) -> str | None:
        try:
            return urljoin(self.base_url, href)
        except ValueError:
            return None

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN:
            # script and style bodies are raw text to html.parser; template is skipped by depth.
            self.hidden_depth += 1
            return
        if self.in_title:
            self.title_has_child = True
        if tag in self.h:
            self.h[tag] += 1
        elif tag == "a":
            for name, value in attrs:
                if name == "href":
                    href = value or ""
                    resolved, bare = self._resolve(href), href.strip()
                    self.anchors.append((href, resolved, resolved if bare == href else self._resolve(bare)))
                    break
        elif tag == "img":
            self.images += 1
            alt = next((v for n, v in attrs if n == "alt"), None)
            if alt and alt.strip():
                self.images_with_alt += 1
        elif tag == "meta":
            if self.description is None:
                d = dict(attrs)
                if d.get("name") == "description":
                    self.description = d.get("content") or ""
        elif tag == "title" and not self.title_done and not self.in_title:
            self.in_title = True

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in _HIDDEN:
            self.hidden_depth -= 1
        elif tag == "title" and self.in_title:
            self._close_title()

    def _close_title(self):
        self.in_title = False
        self.title_done = True
        if self.title_parts and not self.title_has_child:
            self.title = "".join(self.title_parts)

    def handle_endtag(self, tag):
        if tag in _HIDDEN:
            if self.hidden_depth > 0:
                self.hidden_depth -= 1
            return
        if tag == "title" and self.in_title:
            self._close_title()

    def handle_data(self, data):
        if self.hidden_depth > 0:
            return
        if self.in_title:
            self.title_parts.append(data)
        s = data.strip()
        if s:
            self.texts.append(s)

    def result(self) -> dict:
        if self.in_title:
            self._close_title()
        return {
            "title": self.title,
            "description": self.description,
            "text": " ".join(self.texts),
            "h1": self.h["h1"],
            "h2": self.h["h2"],
            "h3": self.h["h3"],
            "images": self.images,
            "images_with_alt": self.images_with_alt,
            "anchors": [
                {"href": a, "resolved": b, "resolved_stripped": c} for a, b, c in self.anchors
            ],
        }


def parse_html(url: str | None, html: str | None) -> dict:
    """Parse one page; markup errors end the parse and keep what was read."""
    p = _PageParser(url or "")
    try:
        p.feed(html or "")
        p.close()
    except Exception:
        pass
    return p.result()


@F.pandas_udf(PARSED_PAGE)
def _parse_batch(urls: pd.Series, htmls: pd.Series) -> pd.DataFrame:
    rows = [parse_html(u, h) for u, h in zip(urls, htmls)]
    return pd.DataFrame(rows, columns=[f.name for f in PARSED_PAGE.fields])


def parse_page(url: Column | str, html: Column | str) -> Column:
    """Column of :data:`PARSED_PAGE` structs for ``(url, html)``."""
    return _parse_batch(F.col(url) if isinstance(url, str) else url,
                        F.col(html) if isinstance(html, str) else html)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
