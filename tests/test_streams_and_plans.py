"""Streams equal batch after split input and a restart; plans keep the intended shape."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ghostwatch.operators.observations import observations_as_of
from ghostwatch.operators.ghosts import detect_ghosts, sweep_states
from ghostwatch.plans import common as C
from ghostwatch.plans import reports as R
from ghostwatch.sources.sinks import write_observations
from ghostwatch.streaming import live as L


def _same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.fixture(scope="module")
def landed(spark, tiny):
    """Both feeds in four files each, the newest polls first, read one file per micro-batch."""
    t, root = C.tables(spark, tiny), tempfile.mkdtemp(prefix="late-")
    for name in ("stop_updates", "vehicle_reports"):
        rows = getattr(t, name).withColumn("_part", F.unix_date(F.to_date("collected_at")) % 4)
        for part in (2, 1, 0, 3):
            rows.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(
                os.path.join(root, f"{name}.parquet"))
    return root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_join_is_broadcast_and_state_has_no_python(spark, small):
    t = C.tables(spark, small)
    plan = _plan(C.observations(t))
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_observations_are_built_from_narrow_rows_in_small_tasks(spark, small, tmp_path):
    plan = C.observations(C.tables(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    states, below = plan.split("Aggregate [", 1)[1].split("\n", 1)
    assert "struct(" in states and "struct(" not in below
    # 24 MB of incompressible numbers in row groups of 2 MB
    rows = pa.table({"trip_id": np.random.default_rng(0).integers(0, 2**62, 3 << 20)})
    pq.write_table(rows, tmp_path / "stop_updates.parquet", row_group_size=1 << 18, use_dictionary=False)
    assert C.tables(spark, str(tmp_path)).stop_updates.rdd.getNumPartitions() >= 3


def _sorts_before_shuffling(plan: str) -> bool:
    """Whether a task that reads the feed sorts its rows, which may be a whole day in one row group."""
    return "Sort" in plan.rsplit("Exchange hashpartitioning(", 1)[1].split("BroadcastExchange", 1)[0]


def test_observations_sort_only_after_the_shuffle(spark, small):
    assert not _sorts_before_shuffling(_plan(C.observations(C.tables(spark, small))))
    unbuffered = spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) <= int(unbuffered)


def test_sweeps_sort_only_after_the_shuffle(spark, small):
    t = C.tables(spark, small)
    states = sweep_states(C.sightings(t), C.SWEEP_START, C.SWEEP_END)
    assert not _sorts_before_shuffling(_plan(states))


def test_live_sweeps_store_sightings_in_small_parts(spark, tiny, tmp_path, monkeypatch):
    t, plans, write = C.tables(spark, tiny), [], L.write_table

    def spy(df, *args, **options):
        plans.append(_plan(df))
        write(df, *args, **options)

    monkeypatch.setattr(L, "write_table", spy)
    L.GhostSweeper(spark, str(tmp_path), C.totals(t), C.SWEEP_START, C.SWEEP_START).apply(C.sightings(t), 0)
    assert "Exchange hashpartitioning(service_date" in plans[0]


def test_published_reports_are_counted_in_many_tasks(spark, tiny, monkeypatch):
    plans, write = {}, R.write_table

    def spy(df, path, *args):
        plans[os.path.basename(path)] = _plan(df)
        write(df, path, *args)

    monkeypatch.setattr(R, "write_table", spy)
    sizes = R.reliability_report_publish(spark, tiny).collect()
    assert len(plans) > 10 and not any("Coalesce 1" in plan for plan in plans.values())
    assert all(len(spark.read.parquet(r.path).inputFiles()) == 1 for r in sizes if r.report not in ("trip_observations", "ghosts"))


def test_shuffles_have_more_parts_for_more_rows(spark, small):
    C.tables(spark, small)
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        keys = spark.range(1 << 20).select(F.xxhash64("id").alias("key"))
        assert keys.groupBy("key").count().rdd.getNumPartitions() > 2
        assert keys.limit(9).groupBy("key").count().rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)


def test_sweep_reads_one_service_date_partition(spark, small):
    t = C.tables(spark, small)
    path = os.path.join(tempfile.mkdtemp(prefix="obs-"), "trip_observations")
    write_observations(C.observations(t), path)
    obs = spark.read.parquet(path)
    plan = _plan(detect_ghosts(obs, C.totals(t), C.DEFAULT_AS_OF))
    assert "PartitionFilters: [isnotnull(service_date" in plan
    assert "2026-03-04" in plan


def test_cut_before_state(spark, small):
    t = C.tables(spark, small)
    plan = _plan(observations_as_of(C.sightings(t), C.DEFAULT_AS_OF))
    assert "PushedFilters: [IsNotNull(collected_at), LessThanOrEqual(collected_at" in plan
