"""Near-duplicate classes against brute force over all pairs. The texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ghostwatch.llm import dart_minhash
from ghostwatch.llm.dart_minhash import dart_signatures, drop_near_duplicates, near_duplicates, shingle_units

SCHEMA = "doc_id long, text string, class_id int, src string"


def shingles(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def similarity(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(800)]
    rows = []
    for group in range(40):
        base = rng.choices(vocabulary, k=rng.choice([3, 30, 120, 400]))
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            words = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words + words[:20] * rng.choice([0, 0, 0, 1])))
    rng.shuffle(rows)
    return [(i, t, 1, "x") for i, t in enumerate(rows)]


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(1)
    words = [f"v{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(2000)]
    texts = [" ".join(base), " ".join(base[:1500] + rng.choices(words, k=500)), " ".join(base[:500] * 3)]
    units, doc = shingle_units(texts)
    got = dart_signatures(units, doc, 3)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        want = similarity(shingles(texts[i]), shingles(texts[j]))
        assert abs((got[i] == got[j]).mean() - want) < 4 * np.sqrt(want * (1 - want) / 128) + 0.01


def test_classes_match_brute_force(spark):
    rows = corpus()
    sets = [shingles(t) for _, t, *_ in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            if similarity(sets[i], sets[j]) >= 0.8:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert got == {i: find(i) for i in range(len(rows))}
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(got.values())


def test_pairs_inside_a_family_just_below_the_threshold(spark):
    # All texts share 400 words and are 0.78 alike; two neighbours also share a few words more, and are 0.82 alike.
    shared = " ".join(f"s{i}" for i in range(400))
    texts = [f"{shared} " + " ".join(f"p{i // 2}x{j}" if j < 13 else f"t{i}x{j}" for j in range(56)) for i in range(400)]
    sets = [shingles(t) for t in texts]
    assert similarity(sets[0], sets[1]) > 0.81 and similarity(sets[0], sets[2]) < 0.79
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.class_id for r in near_duplicates(df).collect()} == {i: i - i % 2 for i in range(400)}


def test_a_large_family_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Copies of one text with up to 8 other words each; those with about 3 lie at the threshold.
    rng = random.Random(7)
    base = [f"b{i}" for i in range(150)]
    texts = []
    for i in range(500):
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(9)):
            words[at] = f"o{i}x{at}"
        texts.append(" ".join(words))
    compared = []

    def counted(pairs, *others, similar=dart_minhash._similar):
        compared.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(dart_minhash, "_similar", counted)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    sets = [set(shingles(t)) for t in texts]
    for i in range(500):
        for j in range(i):
            both = len(sets[i] & sets[j])
            assert got[i] == got[j] or both < 0.8 * (len(sets[i]) + len(sets[j]) - both)
    assert sum(compared[2:]) < len(texts)


def test_odd_rows_and_empty_tables(spark):
    long = " ".join(f"é{i}" for i in range(60_000))
    rows = [(1, None, 1, ""), (2, "", 1, ""), (3, " ,", 1, ""), (4, long, 1, None), (5, long + " end", 1, None),
            (6, "a b", 1, ""), (7, "A, b!", 1, ""), (7, "A, b!", 1, ""), (None, "only here", 1, ""), (None, "a b", 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.class_id) for r in near_duplicates(df).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 6), (None, None), (None, 6)}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
