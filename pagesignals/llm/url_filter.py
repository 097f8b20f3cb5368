"""Allow and block rules for URLs, looked up by hash.

A rule names a host and the start of a path. Each URL is expanded into all
suffixes of its host combined with the path prefixes whose lengths occur among
the rules. Expressions and rules meet in an equi-join on the first digits of
their SHA-256; the full digests then confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 8  # hex digits of the digest in the join key
_AZ = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *_AZ)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> dict[str, Column]:
    return {"_digest": F.sha2(expression, 256), "_short": F.substring(F.sha2(expression, 256), 1, SHORT)}


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The input rows as column ``row``, with host, path, rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host, all subdomains,
    and paths that start with its own. Of rules that fit, the longest decides; of
    equal ones, a block. ``rule`` is null and ``verdict`` is ``default`` where none
    fits. Null URLs, and those without ``://``, have an empty host and path.
    """
    url = pages[url_col]
    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("row"),
                        url_host(url).alias("host"), url_path(url).alias("path"))
    rule = F.concat("host", "path")
    rules = rules.select(rule.alias("rule"), "verdict", F.length("path").alias("_length"), *[c.alias(k) for k, c in _digest(rule).items()])
    # At most one row per length of a path, however many rules there are.
    lengths = sorted(r[0] for r in rules.select("_length").distinct().collect())

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(fitting, lambda n: F.concat(s, F.col("path").substr(F.lit(1), n)))))
    places = rows.select("host", "path").distinct()
    matches = (
        places.withColumn("_expression", F.explode(F.array_distinct(expressions)))
        .withColumns(_digest(F.col("_expression")))
        .join(rules.withColumnRenamed("_digest", "_full"), "_short")
        .where("_digest = _full")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), F.col("verdict"), F.col("rule"))).alias("_best"))
    )
    return rows.join(matches, ["host", "path"], "left").select(
        "row", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
