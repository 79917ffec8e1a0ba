"""Hand-written rows for the ghost thresholds and the ingestion and KPI rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from ghostwatch.operators.ghosts import detect_ghosts, new_ghosts, trip_totals
from ghostwatch.operators.kpis import kpi_pct_change, kpi_target_attainment
from ghostwatch.operators.observations import build_observations, enrich_stop_updates
from ghostwatch.operators.routes import route_dimension
from ghostwatch.schemas import KPI_REPORTS, STOP_UPDATES, TRIP_OBSERVATIONS

UTC = dt.timezone.utc
DAY = dt.date(2026, 2, 24)
AS_OF = dt.datetime(2026, 2, 24, 12, 0, tzinfo=UTC)


def at(h, m):
    return dt.datetime(2026, 2, 24, h, m, tzinfo=UTC)


def obs_rows(trip, points, day=DAY, route="R1"):
    """(stop_sequence, seen) pairs, first and last seen at the same minute."""
    return [
        (trip, f"S{seq}", seq, day, route, "Op", None, None, None, None, None, "legacy", t, t)
        for seq, t in points
    ]


CASES = {
    # trip: (rows, flagged in row scope, flagged in trip scope, expected last stop)
    "plain": ([(1, at(11, 0)), (10, at(11, 20))], True, True, 10),
    "under80": ([(1, at(11, 0)), (15, at(11, 20))], True, True, 15),
    "exactly80": ([(1, at(11, 0)), (16, at(11, 20))], False, False, None),
    "first5": ([(5, at(11, 0)), (10, at(11, 20))], True, True, 10),
    "first6": ([(6, at(11, 0)), (10, at(11, 20))], False, False, None),
    "silent15": ([(1, at(11, 45))], False, False, None),
    "seen3h": ([(1, at(9, 0))], False, False, None),
    "reporting": ([(1, at(11, 0)), (8, at(11, 30)), (18, at(11, 59))], True, False, 8),
    "origin_old": ([(1, at(8, 50)), (10, at(9, 30))], False, False, None),
    "two_totals": ([(1, at(11, 0)), (18, at(11, 20))], True, True, 18),
    "unscheduled": ([(1, at(11, 0))], False, False, None),
    "zero_total": ([(1, at(11, 0))], False, False, None),
}


def test_ghost_thresholds(spark):
    rows = []
    for trip, (points, *_rest) in CASES.items():
        rows += obs_rows(trip, points)
    rows += obs_rows("yesterday", [(1, at(11, 0))], day=DAY - dt.timedelta(days=1))
    obs = spark.createDataFrame(rows, TRIP_OBSERVATIONS)
    counts = [(t, 20) for t in CASES if t not in ("unscheduled", "zero_total", "two_totals")]
    counts += [("two_totals", 20), ("two_totals", 25), ("zero_total", 0), ("yesterday", 20)]
    totals = trip_totals(spark.createDataFrame(counts, "trip_id string, total_stops int"))
    for scope, idx in (("row", 1), ("trip", 2)):
        got = {r.trip_id: r for r in detect_ghosts(obs, totals, AS_OF, scope=scope).collect()}
        want = {t for t, case in CASES.items() if case[idx]}
        assert set(got) == want, scope
        for t in want:
            assert got[t].last_stop_sequence == CASES[t][3]
            assert got[t].confirmed_ghost is True
    row = detect_ghosts(obs, totals, AS_OF).filter("trip_id = 'two_totals'").first()
    assert row.expected_total_stops == 25


def test_flagged_trip_is_never_flagged_again(spark):
    obs = spark.createDataFrame(obs_rows("again", [(1, at(11, 0))]), TRIP_OBSERVATIONS)
    totals = spark.createDataFrame([("again", 20)], "trip_id string, total_stops int")
    found = detect_ghosts(obs, totals, AS_OF)
    assert found.count() == 1
    assert new_ghosts(found, found.select("trip_id")).count() == 0


def _updates(spark, rows):
    full = [
        (t, pos, "T1", "R1", d, s, seq, arr, dep, ad, dd) for t, pos, d, s, seq, arr, dep, ad, dd in rows
    ]
    return spark.createDataFrame(full, STOP_UPDATES)


def _dimension(spark):
    routes = spark.createDataFrame([("R1", "A1", "legacy")], "route_id string, agency_id string, spine string")
    agencies = spark.createDataFrame([("A1", "Op")], "agency_id string, operator string")
    return route_dimension(routes, agencies)


def test_zero_means_missing_and_delay_rule(spark):
    t = at(10, 0)
    rows = [
        (t, 1, 0, "A", 1, None, None, 0, 0),
        (t, 2, 1, "B", 2, None, None, 0, 45),
        (t, 3, 1, "C", 3, None, None, -30, 45),
    ]
    s = {r.stop_id: r for r in enrich_stop_updates(_updates(spark, rows), _dimension(spark)).collect()}
    assert s["A"].reported_delay_seconds is None and s["A"].direction_id is None
    assert s["B"].reported_delay_seconds == 45 and s["B"].direction_id == 1
    assert s["C"].reported_delay_seconds == -30


def test_service_date_rollover(spark):
    base = dt.datetime(2026, 2, 24, tzinfo=UTC)
    before = int((base + dt.timedelta(hours=3, minutes=59, seconds=59)).timestamp())
    after = int((base + dt.timedelta(hours=4)).timestamp())
    rows = [
        (at(3, 0), 1, 1, "A", 1, before, None, None, None),
        (at(4, 0), 2, 1, "B", 2, after, None, None, None),
        (at(2, 0), 3, 1, "C", 3, None, None, None, None),
    ]
    s = {r.stop_id: r for r in enrich_stop_updates(_updates(spark, rows), _dimension(spark)).collect()}
    assert s["A"].service_date == dt.date(2026, 2, 23)
    assert s["B"].service_date == DAY
    assert s["C"].service_date == DAY


def test_upsert_rules(spark):
    t1, t2 = at(10, 0), at(10, 1)
    rows = [
        (t1, 5, 1, "A", 1, None, None, 60, None),
        (t2, 5, 1, "A", 1, None, None, None, None),
        (t1, 7, 1, "B", 2, None, None, 10, None),
        (t1, 9, 1, "B", 2, None, None, 20, None),
    ]
    obs = {r.stop_id: r for r in build_observations(
        enrich_stop_updates(_updates(spark, rows), _dimension(spark))).collect()}
    assert obs["A"].reported_delay_seconds is None
    naive = (t1.replace(tzinfo=None), t2.replace(tzinfo=None))
    assert (obs["A"].first_seen_at, obs["A"].last_seen_at) == naive
    assert obs["B"].reported_delay_seconds == 20


def test_scheduled_time_is_frozen_at_first_sight(spark):
    t1, t2 = at(10, 0), at(10, 1)
    later = int(at(10, 30).timestamp())
    rows = [
        (t1, 1, 1, "A", 1, None, None, None, None),
        (t2, 1, 1, "A", 1, later, None, None, None),
    ]
    obs = build_observations(enrich_stop_updates(_updates(spark, rows), _dimension(spark))).collect()
    assert len(obs) == 1
    assert obs[0].scheduled_arrival_secs is None and obs[0].actual_arrival_secs == later


def _kpis(spark, rows):
    full = [("Apr-2024", "Q1-2019 vs Q1-2024", ph, "S", None, m, b, c) for ph, m, b, c in rows]
    return spark.createDataFrame(full, KPI_REPORTS)


def test_kpi_rounding_and_formulas(spark):
    d = Decimal
    rows = [
        ("Phase 1", "lost_km_pct", d("8.00"), d("10.10")),
        ("Phase 2", "lost_km_pct", None, d("1.00")),
        ("Phase 3", "lost_km_pct", d("0.00"), d("1.00")),
        ("Programme Total", "access_jobs", d("16.00"), d("9.00")),
    ]
    k = _kpis(spark, rows)
    change = {r.nrd_phase: r.pct_change for r in kpi_pct_change(k).collect()}
    assert change == {"Phase 1": d("26.2"), "Phase 2": None, "Phase 3": None}
    target = kpi_target_attainment(k).first()
    assert target.attainment_pct == d("56.2")


def test_dublin_hours(spark):
    from ghostwatch.functions.columns import local_hour

    df = spark.createDataFrame(
        [(dt.datetime(2026, 2, 24, 17, 30, tzinfo=UTC),), (dt.datetime(2026, 7, 1, 17, 30, tzinfo=UTC),)],
        "ts timestamp",
    )
    assert [r[0] for r in df.select(local_hour("ts")).collect()] == [17, 18]


def test_vehicle_first_row_wins(spark):
    from ghostwatch.operators.positions import dedup_positions, enrich_vehicle_reports
    from ghostwatch.schemas import VEHICLE_REPORTS

    t = at(10, 0)
    reports = spark.createDataFrame(
        [(t, 2, "V1", "T1", "R1", 53.1, -6.1), (t, 1, "V1", "T1", "R1", 53.2, -6.2),
         (t, 3, None, "T2", "R1", None, None), (t, 4, None, "T3", "R1", 1.0, 1.0),
         (t, 5, "V2", "T1", "OTHER", 1.0, 1.0)],
        VEHICLE_REPORTS,
    )
    rows = {r.vehicle_id: r for r in dedup_positions(
        enrich_vehicle_reports(reports, _dimension(spark))).collect()}
    assert set(rows) == {"V1", ""}
    assert rows["V1"].latitude == 53.2
    assert rows[""].trip_id == "T2" and rows[""].latitude == 0.0


def test_kpi_csv_round_trip(spark, small, tmp_path):
    from ghostwatch.operators.kpis import conform, read_kpi_csv
    from ghostwatch.sources.tables import read_table

    table = conform(read_table(spark, small, "kpi_reports"))
    path = str(tmp_path / "kpis_csv")
    table.coalesce(1).write.option("header", True).option("nullValue", "").csv(path)
    back = read_kpi_csv(spark, path)
    assert back.schema == table.schema
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    assert back.filter("launch_date IS NULL").count() == table.filter("launch_date IS NULL").count() > 0
