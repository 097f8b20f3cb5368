r"""Licence notices in texts, found with ordered signature rules.

Texts become lower-case words (``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``) with single
spaces between them, so signatures needn't care for punctuation or line ends. A
rule's signature is searched only in texts that hold its keyword. All places are
reported; a place inside a longer one, or equal to one of an earlier rule, is
marked as suppressed.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    label: str
    keyword: str  # a word or words that every match holds
    signature: str  # regular expression over words


#: Phrases that are reported wherever they stand, also inside longer notices.
PHRASES = [
    Rule("cc-by", "cc by", "cc by"),
    Rule("gpl", "general public license", "general public license"),
    Rule("reserved", "all rights reserved", "all rights reserved"),
]

#: Notices that have one usual wording.
NOTICES = [
    Rule("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy( of this software)?"),
    Rule("mit", "mit", "(under|the) (the )?mit licen[cs]e"),
    Rule("mit", "mit", "spdx license identifier mit"),
    Rule("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose"),
    Rule("isc", "isc", "(under|the) (the )?isc licen[cs]e"),
    Rule("bsd", "redistribution and use", "redistribution and use in source and binary forms( with or without modification)?"),
    Rule("bsd-2-clause", "bsd", "(2|two) clause bsd( licen[cs]e)?|(simplified|freebsd) bsd licen[cs]e|bsd 2 clause"),
    Rule("bsd-3-clause", "bsd", "(3|three) clause bsd( licen[cs]e)?|(new|modified|revised) bsd licen[cs]e|bsd 3 clause"),
    Rule("bsd", "bsd", "bsd( style)? licen[cs]ed?"),
    Rule("unlicense", "public domain", "free and unencumbered software released into the public domain"),
    Rule("public-domain", "public domain", "(is|are|released|dedicated|placed|work) (in|into|to) the public domain"),
    Rule("cc0", "cc0", "cc0( 1 0)?( universal)?"),
    Rule("zlib", "zlib", "zlib( libpng)? licen[cs]e"),
    Rule("wtfpl", "wtfpl", "wtfpl"),
    Rule("apache-2.0", "apache", "apache (v ?)?2 0"),
    Rule("boost", "boost", "boost software licen[cs]e( version)?( 1 0)?"),
    Rule("openssl", "openssl", "openssl licen[cs]e"),
    Rule("proprietary", "confidential", "(proprietary and confidential|confidential and proprietary)"),
    Rule("proprietary", "prohibited", "unauthori[sz]ed (copying|use|reproduction|distribution)( [^ ]+){0,12}? (is )?(strictly )?prohibited"),
    Rule("proprietary", "prior written", "without( the)?( express)? prior written (permission|consent)"),
    Rule("copyright", "copyright", "copyright( c)?( [^ ]+){0,2}? (19|20)[0-9][0-9]( (19|20)[0-9][0-9])*"),
]

#: Licences with versions: label, keyword and name, versions.
VERSIONED = [
    ("agpl", "affero", "(gnu )?affero general public licen[cs]e", ("1 0", "3 0", "3")),
    ("agpl", "agpl", "(gnu )?agpl", ("1 0", "3 0", "3")),
    ("lgpl", "lesser", "(gnu )?lesser general public licen[cs]e", ("2 1", "3 0", "3")),
    ("lgpl", "library general", "(gnu )?library general public licen[cs]e", ("2 0", "2")),
    ("lgpl", "lgpl", "(gnu )?lgpl", ("2 0", "2 1", "3 0", "2", "3")),
    ("gpl", "general public", "(gnu )?general public licen[cs]e", ("1 0", "2 0", "3 0", "1", "2", "3")),
    ("gpl", "gpl", "(gnu )?gpl", ("1 0", "2 0", "3 0", "1", "2", "3")),
    ("gfdl", "free documentation", "(gnu )?free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache", "apache( software)? licen[cs]e", ("1 0", "1 1", "2 0", "2")),
    ("mpl", "mozilla", "mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", "mpl", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public licen[cs]e", ("1 0", "2 0")),
    ("eupl", "european union", "european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("cddl", "common development", "common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("artistic", "artistic", "artistic licen[cs]e", ("1 0", "2 0")),
    ("ofl", "open font", "(sil )?open font licen[cs]e", ("1 0", "1 1")),
    ("odbl", "open database", "open database licen[cs]e", ("1 0",)),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e", ("1 0",)),
    ("osl", "open software", "open software licen[cs]e", ("1 0", "1 1", "2 0", "2 1", "3 0")),
    ("python", "python software foundation", "python software foundation licen[cs]e", ("2",)),
]

#: Terms of Creative Commons licences: short form and spoken form.
CREATIVE_COMMONS = {
    "by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(ative)?s",
    "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(ative)?s",
}


def rules() -> list[Rule]:
    """All rules, the most telling first."""
    out = [*PHRASES]
    for terms, spoken in sorted(CREATIVE_COMMONS.items(), key=lambda x: -len(x[0])):
        label = "cc-" + terms.replace(" ", "-")
        for version in ("4 0", "3 0", "2 5", "2 0", "1 0"):
            out += [Rule(f"{label}-{version.replace(' ', '.')}", f"cc {terms}", f"cc {terms} {version}"),
                    Rule(f"{label}-{version.replace(' ', '.')}", "creative commons", f"creative commons {spoken} {version}( international| unported| generic)?")]
        out += [Rule(label, f"cc {terms}", f"cc {terms}"), Rule(label, "creative commons", f"creative commons {spoken}( licen[cs]e)?")]
    for label, keyword, name, versions in VERSIONED:
        for version in versions:
            full = f"{label}-{version.replace(' ', '.')}"
            out += [Rule(f"{full}-or-later", keyword, f"{name} (version |v ?)?{version} or( [^ ]+){{0,4}}? later( version)?"),
                    Rule(full, keyword, f"{name} (version |v ?)?{version}( only)?")]
        out.append(Rule(label, keyword, name))
    return out + NOTICES


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Each match of a rule: first word, word after the last one, position in the rules, label."""
    signature = F.concat(F.lit(" (?:"), rule["signature"], F.lit(")(?= )"))
    # Lengths in words of the matches, and of what stands before each of them.
    sizes = F.transform(F.regexp_extract_all(words, signature, F.lit(0)), _spaces)
    gaps = F.transform(F.split(words, signature, -1), _spaces)
    kind = "array<struct<start:int,end:int,rule:int,label:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("places"))

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + match["size"]
        place = F.struct(start.alias("start"), end.alias("end"), rule["rule"].alias("rule"), rule["label"].alias("label"))
        return F.struct(end.alias("at"), F.concat(done["places"], F.array(place)).alias("places"))

    matches = F.filter(F.arrays_zip(sizes.alias("size"), gaps.alias("gap")), lambda match: match["size"].isNotNull())
    return F.aggregate(matches, begin, add, lambda done: done["places"])


def _resolved(places: Column) -> Column:
    """The places in order, without those that an earlier, longer or equal one covers."""
    kind = "array<struct<start:int,end:int,rule:int,label:string>>"
    ordered = F.array_sort(F.transform(places, lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("minus_end"), p["rule"].alias("rule"), p["label"].alias("label"))))
    begin = F.struct(F.lit(0).alias("covered"), F.array().cast(kind).alias("kept"))

    def add(done: Column, p: Column) -> Column:
        end = -p["minus_end"]
        place = F.struct(p["start"].alias("start"), end.alias("end"), p["rule"].alias("rule"), p["label"].alias("label"))
        new = end > done["covered"]
        return F.struct(F.greatest(end, done["covered"]).alias("covered"),
                        F.when(new, F.concat(done["kept"], F.array(place))).otherwise(done["kept"]).alias("kept"))

    return F.aggregate(ordered, begin, add, lambda done: done["kept"])


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows as column ``row``, with n_words, places, kept and score.

    ``places`` holds every match (first word, end word, rule, label), ``kept``
    those that overlap resolution leaves. ``score`` grows with the share of words
    inside notices and with their number, from 0 without any to 1. Null texts have
    no words.
    """
    listed = rules()
    keywords = sorted({r.keyword for r in listed})
    by_keyword = [{"keyword": f" {k} ", "rules": [{"rule": n, "label": r.label, "signature": r.signature} for n, r in enumerate(listed) if r.keyword == k]} for k in keywords]
    table = F.from_json(F.lit(json.dumps(by_keyword)), "array<struct<keyword:string,rules:array<struct<rule:int,label:string,signature:string>>>>")
    # Lower-casing changes some letters beyond A-Z too; they are word characters either way.
    words = F.regexp_replace(F.lower(F.coalesce(docs[text_col], F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.concat(F.lit(" "), F.trim(words), F.lit(" ")).alias("_words"))
    rows = rows.withColumn("_gated", F.col("_words").rlike(" (" + "|".join(keywords) + ") "))
    likely = F.flatten(F.transform(F.filter(table, lambda k: F.contains(F.col("_words"), k["keyword"])), lambda k: k["rules"]))
    places = F.flatten(F.transform(likely, lambda r: _places(F.col("_words"), r)))
    rows = rows.withColumn("places", F.when(F.col("_gated"), places))
    rows = rows.withColumn("kept", F.when(F.col("_gated"), _resolved(F.col("places"))))
    none = F.array().cast("array<struct<start:int,end:int,rule:int,label:string>>")
    covered = F.aggregate("kept", F.lit(0), lambda n, p: n + p["end"] - p["start"])
    n_words = F.when(F.col("_words") == "  ", 0).otherwise(_spaces(F.col("_words")) - 1)
    return rows.select(
        "row", n_words.cast("long").alias("n_words"),
        F.coalesce("places", none).alias("places"), F.coalesce("kept", none).alias("kept"),
        F.coalesce(1 - F.pow(F.lit(0.5), F.size("kept") + covered / n_words), F.lit(0.0)).alias("score"),
    )


def phrase_report(scanned: DataFrame) -> DataFrame:
    """Adds what the plain phrases gave, and all labels, to :func:`scan_licenses`' columns."""
    base = F.filter("places", lambda p: p["rule"] < len(PHRASES))
    names = lambda places: F.transform(places, lambda p: p["label"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    return scanned.withColumns({
        "n_base": F.size(base).cast("long"),
        "first_word": F.array_min(F.transform(base, lambda p: p["start"])).cast("long"),
        "last_word": F.array_max(F.transform(base, lambda p: p["start"])).cast("long"),
        "base_labels": joined(names(base)),
        "labels": joined(F.concat(names(base), names(F.col("kept")))),
    })
