"""Editing suggestions for pages from their features.

Eight rules, checked in order, each naming the feature it would change:

1. title shorter than 30 characters (``title_length``)
2. title longer than 60 characters (``title_length``)
3. no meta description (``has_meta_description``)
4. a description shorter than 120 characters (``meta_description_length``)
5. no query word in the title, for a non-empty query (``keyword_in_title``)
6. fewer than two ``h2`` headings (``h2_count``)
7. images with alt text on fewer than 80% of them (``alt_text_coverage``)
8. query words under 0.5% of the text, for a non-empty query (``keyword_density``)

Ranked recommendations list the firing rules (optionally ordered by the
absolute attribution of their feature) and pad to three items with generic
advice. Everything is a per-row array expression: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesignals.functions import text as tx

TITLE_MIN, TITLE_MAX = 30, 60
DESCRIPTION_MIN = 120
H2_MIN = 2
ALT_MIN = 0.8
DENSITY_MIN = 0.005
MIN_SUGGESTIONS = 3
GENERIC_TARGETS = ["internal_link_count", "word_count", "_external"]


def _f(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _item(no: int, target: str, current: Column, why: Column) -> Column:
    return F.struct(
        F.lit(no).cast("int").alias("rule_no"),
        F.lit(target).alias("target_feature"),
        current.cast("double").alias("current_value"),
        why.alias("why"),
    )


def rule_items(query: Column) -> Column:
    """Array of the firing rules' items, in rule order."""
    has_query = ~tx.is_blank(query)
    tl, hm, ml = _f("title_length"), _f("has_meta_description"), _f("meta_description_length")
    kit, h2 = _f("keyword_in_title"), _f("h2_count")
    imgs, alt, kd = _f("image_count"), _f("alt_text_coverage"), _f("keyword_density")
    missing_alt = F.bround(imgs * (F.lit(1.0) - alt), 0).cast("long")
    rules = [
        (tl < TITLE_MIN, _item(1, "title_length", tl, F.format_string(
            "The title has %d characters; lengthen it to 30-60.", tl.cast("long")))),
        (tl > TITLE_MAX, _item(2, "title_length", tl, F.format_string(
            "The title has %d characters; shorten it to 30-60.", tl.cast("long")))),
        (hm == 0, _item(3, "has_meta_description", hm, F.lit(
            "There is no meta description; add one of 120-160 characters."))),
        ((hm != 0) & (ml < DESCRIPTION_MIN), _item(4, "meta_description_length", ml, F.format_string(
            "The meta description has %d characters; extend it to 120-160.", ml.cast("long")))),
        ((kit == 0) & has_query, _item(5, "keyword_in_title", kit, F.format_string(
            "The title shares no word with the topic '%s'; work it in.", tx.strip(query)))),
        (h2 < H2_MIN, _item(6, "h2_count", h2, F.format_string(
            "Add %d more h2 heading(s) to structure the page.", (F.lit(H2_MIN) - h2).cast("long")))),
        ((imgs > 0) & (alt < ALT_MIN), _item(7, "alt_text_coverage", alt, F.format_string(
            "%d of %d images lack alt text; describe them.", missing_alt, imgs.cast("long")))),
        ((kd < DENSITY_MIN) & has_query, _item(8, "keyword_density", kd, F.format_string(
            "Topic words are %s%% of the text; use them more.",
            F.format_number(F.bround(kd * 100.0, 2), 2)))),
    ]
    return F.array_compact(F.array(*[F.when(cond, item) for cond, item in rules]))


def rule_suggestions(rows: DataFrame, key: str, query_col: str = "query") -> DataFrame:
    """One row per row and firing rule."""
    return rows.select(key, F.explode(rule_items(F.coalesce(F.col(query_col), F.lit("")))).alias("r")).select(
        key, "r.rule_no", "r.target_feature", "r.current_value", "r.why"
    )


def _generic_items() -> Column:
    return F.array(
        F.struct(F.lit("internal_link_count").alias("target_feature"),
                 _f("internal_link_count").alias("current_value"),
                 F.lit("Link to related pages of the site.").alias("why")),
        F.struct(F.lit("word_count").alias("target_feature"), _f("word_count").alias("current_value"),
                 F.lit("Cover the topic in more depth.").alias("why")),
        F.struct(F.lit("_external").alias("target_feature"), F.lit(0.0).alias("current_value"),
                 F.lit("Earn links from other sites.").alias("why")),
    )


def ranked_recommendations(rows: DataFrame, key: str, query_col: str = "query",
                           attributions: DataFrame | None = None,
                           min_items: int = MIN_SUGGESTIONS) -> DataFrame:
    """Rule suggestions, padded to ``min_items`` with generic items, numbered from 1.

    With ``attributions`` (long ``key, feature, phi``) rules are stably ordered
    by the absolute attribution of their target feature, largest first, and
    carry it as ``impact``; otherwise they keep rule order with impact 0.
    """
    items = rule_items(F.coalesce(F.col(query_col), F.lit("")))
    base = rows.select("*", items.alias("_rules"))
    if attributions is not None:
        amap = attributions.groupBy(key).agg(
            F.map_from_entries(F.collect_list(F.struct("feature", F.abs("phi")))).alias("_phi")
        )
        base = base.join(amap, key, "left")
    else:
        base = base.withColumn("_phi", F.lit(None).cast("map<string,double>"))

    def impact(r: Column) -> Column:
        return F.coalesce(F.element_at(F.col("_phi"), r["target_feature"]), F.lit(0.0))

    scored = F.transform("_rules", lambda r: F.struct(
        impact(r).alias("impact"), (-r["rule_no"]).alias("neg_no"), r["target_feature"].alias("target_feature"),
        r["current_value"].alias("current_value"), r["why"].alias("why"),
    ))
    ordered = F.reverse(F.array_sort(scored))
    rules_out = F.transform(ordered, lambda r: F.struct(
        r["target_feature"].alias("target_feature"), r["current_value"].alias("current_value"),
        r["impact"].alias("impact"), r["why"].alias("why"),
    ))
    pad_n = F.greatest(F.lit(min_items) - F.size("_rules"), F.lit(0))
    pads = F.transform(F.slice(_generic_items(), 1, F.least(pad_n, F.lit(3))), lambda g: F.struct(
        g["target_feature"].alias("target_feature"), g["current_value"].alias("current_value"),
        F.lit(0.0).alias("impact"), g["why"].alias("why"),
    ))
    full = F.when(pad_n > 0, F.concat(rules_out, pads)).otherwise(rules_out)
    return base.select(key, F.posexplode(full).alias("p", "s")).select(
        key, (F.col("p") + 1).cast("int").alias("position"), "s.target_feature", "s.current_value",
        "s.impact", "s.why",
    )
