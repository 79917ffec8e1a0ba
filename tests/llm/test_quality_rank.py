"""Quality scores order held-out documents. The texts are made up."""

from __future__ import annotations

import random

import numpy as np

from ghostwatch.llm import quality_rank
from ghostwatch.llm.quality_rank import DECISION, fit_quality, learn_ranking, quality

SCHEMA = "doc_id long, text string, quality int, x int"


def documents(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(30, 200))]
        good = int(i % 4 > 0)
        yield seed * 10_000 + i, (" " if good else " | ").join(words), good, 1


def test_better_documents_score_higher(spark):
    train = spark.createDataFrame(list(documents(400, 1)), SCHEMA)
    model = fit_quality(train, train.select("doc_id", "quality"))
    rows = spark.createDataFrame(list(documents(200, 2)), SCHEMA).withColumn("p", quality(spark, model, "text")).collect()
    worst_good, best_bad = min(r.p for r in rows if r.quality), max(r.p for r in rows if not r.quality)
    assert worst_good > best_bad
    below = sum(r.p < DECISION for r in rows) / len(rows)
    assert abs(below - 0.25) < 0.05


def test_all_labelled_documents_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(quality_rank, "GROUP_ROWS", 100)
    train = spark.createDataFrame(list(documents(400, 1)), SCHEMA)
    model = fit_quality(train, train.select("doc_id", "quality"))
    rows = np.stack([quality_rank.features(r.text) for r in train.collect()])
    np.testing.assert_allclose(model.mean, rows.mean(axis=0), atol=1e-4)
    assert abs((model.raw(rows) < model.cut).mean() - 0.25) < 0.01
    assert model.raw(rows).std() > 0


def test_quantile_sets_the_share_below_the_decision():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 4)).astype(np.float32)
    model = learn_ranking(rows, rows[:, 0] > 0, quantile=0.4)
    assert abs((model.raw(rows) < model.cut).mean() - 0.4) < 0.01


def test_odd_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = fit_quality(none, none)
    odd = spark.createDataFrame([(1, None, None, 1), (1, "", 1, None), (None, "é|" * 300_000, 0, 1)], SCHEMA)
    assert all(0 <= r.p <= 1 for r in odd.withColumn("p", quality(spark, model, "text")).collect())
    assert none.withColumn("p", quality(spark, fit_quality(odd, odd), "text")).count() == 0
