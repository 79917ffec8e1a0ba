"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ghostwatch.llm.importance import crc32s, resample

SCHEMA = "doc_id long, text string, rank string, weight int"


def expected(docs, target, longest, buckets=10_000):
    def words(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in ((d[0], d[1]) for d in docs):
        f = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in f)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(f), weight, score, len(words(text)) >= 20))
    usable = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(usable[: len(usable) // 10])}
    return sorted(((*r[:4], rank.get(r[0])) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_weights_and_draws(spark, longest):
    rng = random.Random(1)
    vocabulary = ["Tree", "river", "ÉTÉ", "été", "a1", "x", "日本", "stone", "walk", "green-house"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 90))), "r", 1) for i in range(400)]
    docs += [(900, None, None, None), (901, "", None, 1), (None, "lone words", "r", 1), (902, ".,; \x00 \n", "r", 1), (903, "w" * 5000 + " tree " * 30_000, "r", 1)]
    target = ["river stone river", None, "", "stone 日本"]
    got = resample(
        spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, longest)


def test_crcs_of_many_lengths():
    features = [bytes([i % 251] * (i % 40)) + str(i).encode() for i in range(3000)] + [b""]
    assert crc32s(features).tolist() == [zlib.crc32(f) for f in features]


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0
    same = spark.createDataFrame([(1, "word " * 30, "r", 1)] * 20, SCHEMA)
    assert sorted(r.rank or 0 for r in resample(same, none).collect()) == [0] * 18 + [1, 2]
