"""Copy counts follow a Poisson distribution with the mean that the weights ask for."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ghostwatch.llm.source_mix import mix_sources, poisson_steps


@pytest.mark.parametrize("mean", [0.0, 1e-9, 0.3, 2.5, 40.0, 900.0])
def test_steps_are_the_distribution_function(mean):
    steps = poisson_steps(mean)
    terms = [math.exp(-mean + (k * math.log(mean) if k else 0) - math.lgamma(k + 1)) if mean else float(k == 0)
             for k in range(len(steps))]
    assert all(abs(a - sum(terms[: k + 1])) < 1e-9 for k, a in enumerate(steps)) and steps[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"),
        F.when(F.col("id") % 4 > 0, "big").when(F.col("id") % 8 == 0, "small").alias("source"), F.lit(1).alias("copy"))
    out = mix_sources(docs, {"big": 0.3, "small": 0.5, "absent": 0.1}, copy_col="number")
    assert out.columns == [*docs.columns, "number"]
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    for source, want in (("big", 12_000), ("small", 20_000), (None, 4_000)):
        assert abs(n[source] - want) < 5 * math.sqrt(want)
    # A mean of 4 copies: the share of documents left out is exp(-4).
    left = 5000 - out.filter("source = 'small'").select("doc_id").distinct().count()
    assert abs(left - 5000 * math.exp(-4)) < 50
    assert sorted(map(str, out.collect())) == sorted(map(str, mix_sources(docs.repartition(3), {"big": 0.3, "small": 0.5, "absent": 0.1}, copy_col="number").collect()))


def test_nulls_and_empty_tables(spark):
    schema = "doc_id long, source string, text string, `order` int"
    rows = [(None, None, None, 1), (None, "a", "x", None), (1, "a", "", 2), (1, "a", "", 2)]
    out = mix_sources(spark.createDataFrame(rows, schema), {"a": 0.5}, total=4000)
    assert out.columns == ["doc_id", "source", "text", "order"] and abs(out.count() - 4000) < 400
    assert mix_sources(spark.createDataFrame([], schema), {"a": 1.0}).count() == 0


def test_every_source_gets_a_weight(spark):
    # One source dominates, one holds a single document and is repeated thousands of times, rows without a source count as one.
    source = F.when(F.col("id") < 8100, "big").when(F.col("id") < 9000, "mid").when(F.col("id") < 9999, None).otherwise("tiny")
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit("t").alias("text"),
                                      F.lit("kept").alias("Copy"))
    sizes = {"big": 8100, "mid": 900, None: 999, "tiny": 1}
    out = mix_sources(docs, total=40_000, copy_col="copy")
    assert out.columns == ["doc_id", "source", "text", "Copy", "copy_"] and out.filter("`Copy` = 'kept'").count() == out.count()
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    for name, size in sizes.items():
        want = 40_000 * math.sqrt(size) / sum(map(math.sqrt, sizes.values()))
        assert abs(n[name] - want) < 5 * math.sqrt(want)
    tiny = out.filter("source = 'tiny'").agg(F.max("copy_"), F.count_distinct("copy_")).first()
    assert tiny[0] == tiny[1] == n["tiny"]


def test_many_sources_need_no_broadcast(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id doc_id", "concat('s', id % 7) source", "'t' text")
    want = sorted(map(tuple, mix_sources(docs).collect()))
    monkeypatch.setattr("ghostwatch.llm.source_mix.BROADCAST_SOURCES", 3)
    assert sorted(map(tuple, mix_sources(docs).collect())) == want


def test_a_huge_rate_keeps_the_plan_small(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    assert abs(mix_sources(docs, total=1_000_000).count() - 1_000_000) < 5000
