"""Sweep log, waits left by vanished buses, delay correction, route lists and KPI files."""

from __future__ import annotations

import datetime as dt

from ghostwatch.operators.kpis import parse_kpi_files
from ghostwatch.operators.reliability import on_time_correction
from ghostwatch.operators.routes import merge_route_lists
from ghostwatch.plans import kpis, reports, trips


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_sweep_log_inserts_every_ghost_of_the_history_once(spark, tiny):
    log = trips.ghost_sweep_counts(spark, tiny).toPandas()
    known = spark.read.parquet(f"{tiny}/flagged_ghosts.parquet").select("trip_id")
    history = trips.ghost_backfill(spark, tiny).join(known, "trip_id", "left_anti").groupBy("detected_at").count().toPandas()
    assert len(log) == 431  # half-hourly over nine days, empty sweeps included
    assert (log.candidates == log.inserted + log.already_flagged).all()
    inserted = log[log.inserted > 0].set_index("sweep_at").inserted.to_dict()
    assert inserted == history.set_index("detected_at")["count"].to_dict()


def test_zero_delay_counts_as_on_time_only_when_corrected(spark):
    day = dt.date(2026, 3, 2)
    rows = [
        ("t", "s1", 1, day, at(0), 1, "op", 60, 60, None),
        ("t", "s1", 1, day, at(1), 1, "op", None, 0, None),  # the latest sighting decides
        ("t", "s2", 2, day, at(0), 2, "op", 120, None, 120),
        ("t", "s3", 3, day, at(0), 3, "op", 30, 0, 30),  # the arrival comes first
    ]
    sightings = spark.createDataFrame(
        rows, "trip_id string, stop_id string, stop_sequence int, service_date date, collected_at timestamp, "
        "feed_pos long, operator string, reported_delay_seconds int, arrival_delay int, departure_delay int"
    )
    r = on_time_correction(sightings).first()
    assert (r.n, r.avg_delay_min, r.corrected_n, round(r.corrected_avg_delay_min, 6), r.on_time) == (2, 1.25, 3, 0.666667, 2)


def test_legacy_list_decides_and_prefixes_fill_in(spark):
    corridors = spark.createDataFrame([("10_a", "A"), ("10_b", "B"), ("99_c", "C")], "route_id string, spine string")
    legacy = spark.createDataFrame([("10_b", "x"), ("10_d", "y")], "route_id string, agency_id string")
    merged = {r.route_id: tuple(r)[1:] for r in merge_route_lists(corridors, legacy, {"1": "short", "10": "long"}).collect()}
    assert merged == {
        "10_a": ("A", "long", 1), "10_b": ("legacy", "x", 2), "99_c": ("C", None, 1), "10_d": ("legacy", "y", 1),
    }


def test_kpi_files_keep_text_and_read_empty_fields_as_null(spark):
    head = "report_date,comparison_period,nrd_phase,spine,launch_date,metric,value_2019_baseline,value_current"
    text = f'{head}\r\n\r\nApr-2024,Q1,"Phase 1, north", A ,,m,4.60,\r\n'
    rows = parse_kpi_files(spark.createDataFrame([("f", text), ("g", "")], "path string, content string")).collect()
    assert [tuple(r)[2:6] for r in rows] == [("Phase 1, north", " A ", None, "m")]
    assert str(rows[0].value_2019_baseline) == "4.60" and rows[0].value_current is None


def test_kpi_files_agree_with_the_table(spark, tiny):
    matched = kpis.kpi_csv_load(spark, tiny)
    assert matched.count() and matched.filter("csv_rows != table_rows").isEmpty()


def test_published_report_tables_can_be_read_back(spark, tiny):
    published = {r.report: r for r in reports.reliability_report_publish(spark, tiny).collect()}
    assert {"trip_observations", "ghosts", "rush_hour_delay", "kpi_by_spine"} <= set(published)
    one = published["ghosts_per_route"]
    assert spark.read.parquet(one.path).count() == one.rows > 0
