"""Stored tables: a load touches only the partitions it brings rows for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ghostwatch.plans import common as C
from ghostwatch.plans import trips
from ghostwatch.plans.positions import append_new_positions, expire_positions, position_table
from ghostwatch.operators.observations import upsert_observations
from ghostwatch.schemas import OBSERVATION_COLUMNS, VEHICLE_POSITIONS

UTC = dt.timezone.utc


def same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_an_upsert_leaves_other_service_dates_alone(spark, tiny, tmp_path):
    t = C.tables(spark, tiny)
    table = trips.observation_table(spark, str(tmp_path / "observations"))
    table.add(t.observation_state)
    before = dict(table.entries())
    sightings = C.sightings(t).filter("service_date = '2026-03-03'")
    want = upsert_observations(t.observation_state, sightings).select(*OBSERVATION_COLUMNS)
    same(trips.merge_into(table, sightings).select(*OBSERVATION_COLUMNS), want)
    after = dict(table.entries())
    assert {p for p in after if after[p] != before.get(p)} == {"service_date=2026-03-03"} and len(before) > 1
    same(trips.merge_into(table, sightings).select(*OBSERVATION_COLUMNS), want)


def position(vehicle, hour, minute=0):
    return vehicle, dt.datetime(2026, 3, 4, hour, minute, tzinfo=UTC), "t", "r", "o", "s", 1.0, 2.0


def positions(spark, *rows):
    names = ["vehicle_id", "collected_at", "trip_id", "route_id", "operator", "spine", "latitude", "longitude"]
    data = [tuple(dict(zip(names, r))[f.name] for f in VEHICLE_POSITIONS) for r in rows]
    return spark.createDataFrame(data, VEHICLE_POSITIONS)


def test_new_positions_are_compared_with_their_own_hours(spark, tmp_path):
    table = position_table(spark, str(tmp_path / "positions"))
    assert table.read().count() == 0
    table.add(positions(spark, position("a", 5), position("b", 9), position("c", 11)))
    more = positions(spark, position("b", 9), position("b", 9, 1), position("a", 7))
    hours = table.partitions_of(more)
    assert sorted(hours) == ["poll_date=2026-03-04/poll_hour=7", "poll_date=2026-03-04/poll_hour=9"]
    assert [r.vehicle_id for r in table.read(hours).collect()] == ["b"]
    assert sorted((r.vehicle_id, r.collected_at.minute) for r in append_new_positions(table, more).collect()) == [("a", 0), ("b", 1)]
    assert append_new_positions(table, more).count() == 0 and table.read().count() == 5


def test_expiry_takes_out_hours_without_rewriting_the_rest(spark, tmp_path):
    table = position_table(spark, str(tmp_path / "positions"))
    table.add(positions(spark, position("a", 4, 59), position("b", 5, 10), position("c", 5, 40), position("d", 11), position("e", 12)))
    before = set(table.entries())
    kept = expire_positions(table, dt.datetime(2026, 3, 4, 11, 30, tzinfo=UTC))
    assert sorted(r.vehicle_id for r in kept.collect()) == ["c", "d"]
    assert before - set(table.entries()) == {e for e in before if e[0].endswith("poll_hour=4")}
    assert sorted(r.vehicle_id for r in table.read().select(F.col("vehicle_id")).collect()) == ["b", "c", "d", "e"]
