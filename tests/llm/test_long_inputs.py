"""Texts with thousands of notices and conversations with thousands of turns."""

import random
import re
import time

from pagesignals.llm import chat, licenses

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def base_report(text):
    """Number, first and last start and labels of the plain phrases, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_licence_phrases_against_plain_python(spark):
    draw = random.Random(3)
    parts = ["CC", "by", "cc-BY", "general", "public", "License", "all", "rights", "RESERVED", "é", "cc by cc by", "General Public License, version 3", "\n", "."]
    texts = [None, "", "...", *(" ".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.phrase_report(licenses.scan_licenses(docs)).select("row.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {k: base_report(t) for k, t in enumerate(texts)}


def test_a_text_with_ten_thousand_notices(spark):
    text = "Some words. All rights reserved. " * 10_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = licenses.phrase_report(licenses.scan_licenses(docs)).first()
    assert (found.n_words, found.n_base, found.first_word, found.last_word) == (50_000, 10_000, 2, 49_997)
    assert time.monotonic() - began < 30


def test_apache_needs_a_licence_or_a_version(spark):
    docs = spark.createDataFrame([(1, "an apache helicopter"), (2, "Apache License"), (3, "under Apache 2.0")], "doc_id long, text string")
    found = licenses.phrase_report(licenses.scan_licenses(docs)).collect()
    assert {r.row.doc_id: r.labels for r in found} == {1: "", 2: "apache", 3: "apache-2.0"}


def test_a_conversation_with_five_thousand_turns():
    turns = [(("user", "assistant")[k % 2], f"made-up turn {k} " * 5) for k in range(5000)]
    began = time.monotonic()
    text, spans, loss, rewrites = chat.locate(turns, chat.tagged)
    assert time.monotonic() - began < 30
    assert chat.read_tagged(text) == turns and not rewrites and len(spans) == 5000
    assert [text[a:b] for a, b in loss] == [said for role, said in turns if role == "assistant"]


def test_control_strings_that_overlap_are_read_back():
    # Made-up roles and texts from pieces of control strings.
    draw = random.Random(5)
    pieces = ["<", "|", ">", "\\", "\n", "s>", "</s>", "[", "/INST]", "end", "<|>\n", ""]
    for _ in range(2000):
        turns = [tuple("".join(draw.choices(pieces, k=draw.randrange(6))) for _ in range(2)) for _ in range(3)]
        assert chat.read_tagged(chat.tagged(turns)) == turns
