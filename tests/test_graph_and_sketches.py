"""Connected components against union-find, and the sketch reports against exact answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ghostwatch.operators.graph import connected_components
from ghostwatch.plans import common as C
from ghostwatch.plans import positions, reports


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [("g", f"n{rng.randrange(60):02d}", f"n{rng.randrange(60):02d}") for _ in range(70)]
    edges += [("g", f"c{i:02d}", f"c{i + 1:02d}") for i in range(40)]
    df = spark.createDataFrame(edges, "g string, src string, dst string")
    got = {r.node: r.component for r in connected_components(df, ["g"]).collect()}
    want = union_find([(a, b) for _, a, b in edges])
    assert got == want


def test_a_long_chain_with_random_names_is_one_component(spark):
    names = random.Random(1).sample(range(10**6), 2000)
    df = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    assert {r.component for r in connected_components(df).select("component").distinct().collect()} == {min(names)}


def test_vehicle_blocks_cover_every_trip(spark, small):
    blocks = positions.vehicle_block_chains(spark, small)
    pos = C.positions(C.tables(spark, small)).filter("vehicle_id <> '' AND trip_id <> ''")
    assert blocks.count() == pos.select(F.to_date("collected_at"), "trip_id").distinct().count()
    assert blocks.filter("block_id > trip_id").count() == 0


def test_delay_quantiles_within_rank_error(spark, small):
    obs = C.observations(C.tables(spark, small)).filter("reported_delay_seconds IS NOT NULL")
    approx = {(r.operator, r.spine): r for r in reports.delay_quantiles_approx(spark, small).collect()}
    groups = obs.groupBy("operator", "spine").agg(F.sort_array(F.collect_list("reported_delay_seconds")).alias("v"))
    for g in groups.collect():
        v, n = g.v, len(g.v)
        row = approx[(g.operator, g.spine)]
        assert row.n == n
        for q, got in ((0.5, row.p50_delay_s), (0.9, row.p90_delay_s)):
            exact_rank = math.ceil(q * n)
            lo = v.index(got) + 1
            hi = n - v[::-1].index(got)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_distinct_vehicles_within_three_percent(spark, small):
    approx = positions.distinct_vehicles_approx(spark, small)
    exact = (C.positions(C.tables(spark, small)).filter("vehicle_id <> ''")
             .withColumn("poll_date", F.to_date("collected_at"))
             .groupBy("operator", "poll_date").agg(F.count_distinct("vehicle_id").alias("x")))
    for r in approx.join(exact, ["operator", "poll_date"]).collect():
        assert abs(r.vehicles_approx - r.x) <= (2 if r.x < 50 else 0.03 * r.x)
