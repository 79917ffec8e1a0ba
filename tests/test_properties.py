"""Order-free state, idempotent inserts, and the backfill against sweep-by-sweep detection."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ghostwatch.operators.ghosts import backfill_ghosts, detect_ghosts
from ghostwatch.operators.observations import (
    build_observations,
    finish_partials,
    merge_partials,
    observations_as_of,
    sighting_partials,
    upsert_observations,
)
from ghostwatch.plans import common as C
from ghostwatch.schemas import OBSERVATION_COLUMNS

UTC = dt.timezone.utc


def rows_equal(a, b):
    a, b = a.select(*OBSERVATION_COLUMNS), b.select(*OBSERVATION_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=2, max_value=5), st.integers(min_value=0, max_value=10_000))
def test_state_ignores_batching_order_and_repeats(spark, tiny, parts, seed):
    s = C.sightings(C.tables(spark, tiny)).withColumn("_b", F.abs(F.hash("feed_pos", F.lit(seed))) % parts)
    whole = build_observations(s.drop("_b"))
    partials = None
    for i in reversed(range(parts)):
        piece = merge_partials(sighting_partials(s.filter(F.col("_b") == i).drop("_b")))
        partials = piece if partials is None else partials.unionByName(piece)
    repeated = partials.unionByName(partials)
    assert rows_equal(finish_partials(merge_partials(repeated)), whole)


def test_upsert_is_idempotent(spark, tiny):
    t = C.tables(spark, tiny)
    once = upsert_observations(t.observation_state, C.sightings(t)).checkpoint()
    twice = upsert_observations(once, C.sightings(t))
    assert rows_equal(once, twice)


def test_backfill_equals_sweep_by_sweep(spark, tiny):
    t = C.tables(spark, tiny)
    s = C.sightings(t).checkpoint()
    totals = C.totals(t)
    start = dt.datetime(2026, 3, 4, 6, 0, tzinfo=UTC)
    end = dt.datetime(2026, 3, 4, 20, 0, tzinfo=UTC)
    got = backfill_ghosts(s, totals, start, end).collect()
    seen, want = set(), {}
    at = start
    while at <= end:
        for r in detect_ghosts(observations_as_of(s, at), totals, at).collect():
            if r.trip_id not in seen:
                seen.add(r.trip_id)
                want[r.trip_id] = (r, at)
        at += dt.timedelta(minutes=30)
    assert {r.trip_id for r in got} == set(want)
    for r in got:
        ref, when = want[r.trip_id]
        assert r.detected_at.replace(tzinfo=None) == when.replace(tzinfo=None)
        assert (r.route_id, r.last_stop_sequence, r.first_seen, r.last_seen) == (
            ref.route_id, ref.last_stop_sequence, ref.first_seen, ref.last_seen)
