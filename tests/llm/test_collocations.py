"""Phrases against a plain Python version of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ghostwatch.llm.collocations import collocations

SCHEMA = "text string, lang string, phrase int, n string"


def expected(rows, support, top, longest=5, absorbed=100):
    out = []
    for lang in {r[1] or "und" for r in rows}:
        f, n = Counter(), 0
        for text in (r[0] or "" for r in rows if (r[1] or "und") == lang):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split("[.,;:!?\x0a-\x0d]", text):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= absorbed * f[p[i : i + k]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                cuts = [(1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("absorbed", [100, 60])
def test_phrases_equal_a_plain_count(spark, absorbed):
    rng = random.Random(4)
    plain = ["the", "Of", "river", "été", "É", "bank", "a-b", "\x00x", "日本", " ", "x"]
    fixed = ["New York City hall", "new york", "by and large", "a b c d e f", "once upon a time"]
    rows = []
    for i in range(500):
        text = "".join(rng.choice([*plain, *fixed]) + rng.choice(["  ", " ", " ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randrange(60)))
        rows.append((text, rng.choice(["en", "en", "de", None]), 1, "x"))
    rows += [(None, "en", 1, None), ("", None, None, "x"), ("...!", "fr", 1, "x"), ("over and over " * 20_000, "en", 1, "x")] + [rows[0]] * 30
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(7), support=15, top=40, absorbed_percent=absorbed, shards=4)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 15, 40, absorbed=absorbed)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
