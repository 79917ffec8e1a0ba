"""Observation history, shown delays and published figures on small cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ghostwatch.operators.accuracy import prediction_accuracy, published_vs_measured
from ghostwatch.operators.observations import LAST_COLUMNS, build_observations, observation_versions
from ghostwatch.plans import common as C
from ghostwatch.schemas import OBSERVATION_KEY

SIGHTING = ("trip_id string, stop_id string, stop_sequence int, collected_at timestamp, feed_pos long, route_id string, "
            "reported_delay_seconds int, service_date date, actual_arrival_secs long, actual_departure_secs long")


def at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def sightings(spark, rows):
    day = dt.date(2026, 3, 2)
    return spark.createDataFrame([(t, s, q, at(m), pos, "r", d, day, None, None) for t, s, q, m, pos, d in rows], SIGHTING)


def test_returning_values_make_a_new_version(spark):
    rows = [("t", "s", 1, m, 1, d) for m, d in enumerate([60, 60, None, None, 60])]
    rows += [("t", "s", 1, 1, 0, 999), rows[0]]  # an earlier feed position in the same poll, and a repeated row
    got = observation_versions(sightings(spark, rows)).orderBy("valid_from").collect()
    assert [(r.reported_delay_seconds, r.polls) for r in got] == [(60, 2), (None, 2), (60, 1)]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


@pytest.mark.parametrize("instant", ["2026-03-02 09:30:00", "2026-03-04 18:00:00", "2026-03-12 00:00:00"])
def test_history_restores_the_observation_table(spark, tiny, instant):
    seen, when = C.sightings(C.tables(spark, tiny)), F.lit(instant).cast("timestamp")
    columns = [*OBSERVATION_KEY, *LAST_COLUMNS]
    restored = observation_versions(seen).filter(
        (F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))).select(*columns)
    want = build_observations(seen.filter(F.col("collected_at") <= when)).select(*columns)
    assert restored.exceptAll(want).count() == 0 and want.exceptAll(restored).count() == 0
