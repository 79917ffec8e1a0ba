"""Licence places against a word-by-word search."""

from __future__ import annotations

import random
import re
import string

from ghostwatch.llm.license_scan import NOTICES, PHRASES, license_report

SCHEMA = "doc_id long, text string, template string, label string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(text):
    ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(ws))
              if ws[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(ws), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_a_word_search(spark):
    rng = random.Random(3)
    pieces = ["MIT", "License", "license", "apache", "general", "public", "\n", "the", "é", "Kelvin", "İ", "mit-license"]
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(150)]
    texts += [None, "", "license", "x " * 20_000 + "General\tPublic LICENSE", "mit license"]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(7, texts[7], None, "y"), (None, "mit license", "", "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted((tuple(r)[:6] for r in license_report(df).collect()), key=str)
    assert got == sorted(((i, *plain(t)) for i, t, *_ in rows), key=str)


def test_notice_with_changed_words_is_found_and_loose_words_are_not(spark):
    notice = next(t for t, label in NOTICES.items() if label == "bsd").split()
    changed = notice[:6] + ["also", "other"] + notice[6:12] + notice[13:]
    shuffled = notice[::-1]
    df = spark.createDataFrame([(1, "intro " + " ".join(changed), "", ""), (2, " ".join(shuffled), "", "")], SCHEMA)
    got = {r.doc_id: r for r in license_report(df).collect()}
    assert got[1].labels == "bsd" and got[1].base_labels == "" and 0.6 <= got[1].score < 1
    assert got[2].labels == "" and got[2].score == 0


def test_empty_table(spark):
    assert license_report(spark.createDataFrame([], SCHEMA)).count() == 0
