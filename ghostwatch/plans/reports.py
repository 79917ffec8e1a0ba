"""Reliability report jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghostwatch.operators import accuracy
from ghostwatch.operators import kpis as K
from ghostwatch.operators import reliability as R
from ghostwatch.operators.ghosts import detect_ghosts
from ghostwatch.operators.observations import enrich_stop_updates, observations_as_of
from ghostwatch.operators.risk import run_features, score_runs
from ghostwatch.operators import silence
from ghostwatch.operators.silence import cancellation_check, silent_trips, trip_sessions, vanished_waits
from ghostwatch.plans import common as C
from ghostwatch.schemas import TRIP_OBSERVATIONS
from ghostwatch.session import run_dir
from ghostwatch.sources.sinks import read_written, write_observations, write_table

STUDY_START = dt.date(2026, 3, 2)
STUDY_END = dt.date(2026, 3, 6)


def rush_hour_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per operator and Dublin rush period of first sight."""
    return R.rush_hour_delay(C.observations(C.tables(spark, folder)))


def operator_delay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse one operator's rush delay is than the other's."""
    rush = R.rush_hour_delay(C.observations(C.tables(spark, folder)))
    return R.operator_delay_gap(rush, C.SUBJECT_OPERATOR, C.BASE_OPERATOR)


def ghost_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Mean journey share completed by ghosts, per operator and spine."""
    return R.ghost_completion(C.ghost_history(C.tables(spark, folder)))


def ghost_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ghosts by operator and Dublin hour of first sight."""
    return R.ghost_time_of_day(C.ghost_history(C.tables(spark, folder)))


def ghosts_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Ghost counts per listed route, zeros included."""
    t = C.tables(spark, folder)
    return R.ghosts_per_route(C.ghost_history(t), C.dimension(t))


def legacy_ghost_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio of the two operators' ghosts per legacy route."""
    t = C.tables(spark, folder)
    return R.legacy_ghost_ratio(C.ghost_history(t), C.dimension(t), C.SUBJECT_OPERATOR,
                                C.BASE_OPERATOR)


def ghost_share_of_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Ghosts as a share of distinct trip ids per operator."""
    t = C.tables(spark, folder)
    return R.ghost_share_of_trips(C.ghost_history(t), C.observations(t))


def trip_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a day's trip ids also used the day before."""
    return R.trip_id_reuse(C.observations(C.tables(spark, folder)))


def field_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Null share of each observation column."""
    return R.field_null_rate(C.observations(C.tables(spark, folder)))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of observations per operator."""
    return R.coverage_summary(C.observations(C.tables(spark, folder)))


def delay_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's t-test of the two operators' per-run rush delays."""
    return R.delay_significance(C.observations(C.tables(spark, folder)), C.SUBJECT_OPERATOR,
                                C.BASE_OPERATOR)


def study_period_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy-route weekday delay per operator over the study week."""
    return R.study_period_delay(C.observations(C.tables(spark, folder)), STUDY_START, STUDY_END)


def delay_by_stop_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay by operator and stop sequence."""
    return R.delay_by_stop_sequence(C.observations(C.tables(spark, folder)))


def delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delay median and 90th percentile per operator and spine."""
    return R.delay_quantiles_approx(C.observations(C.tables(spark, folder)))


def split_service_date_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips split over two service dates by the rollover rule."""
    return R.split_service_date_trips(C.observations(C.tables(spark, folder)))


def stop_delay_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per listed stop with its position."""
    t = C.tables(spark, folder)
    return R.stop_delay_hotspots(C.observations(t), t.bus_stops)


def timetable_delay_check(spark: SparkSession, folder: str) -> DataFrame:
    """Feed times against the static timetable, per operator."""
    t = C.tables(spark, folder)
    return R.timetable_delay_check(C.observations(t), t.timetable_stops)


def operator_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reliability summary per operator."""
    t = C.tables(spark, folder)
    return R.operator_daily_summary(C.observations(t), C.ghost_history(t, per_day=True))


def route_reliability_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One scorecard row per listed route."""
    t = C.tables(spark, folder)
    return R.route_reliability_scorecard(C.observations(t), C.ghost_history(t, per_day=True),
                                         C.dimension(t))


def ghost_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids flagged on more than one service day."""
    return R.ghost_recurrence(C.ghost_history(C.tables(spark, folder), per_day=True))


def ghost_vehicle_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the vehicle feed still showed each ghost after it vanished."""
    t = C.tables(spark, folder)
    ghosts = detect_ghosts(observations_as_of(C.sightings(t), C.DEFAULT_AS_OF), C.totals(t),
                           C.DEFAULT_AS_OF)
    return R.ghost_vehicle_crosscheck(ghosts, t.vehicle_reports, C.DEFAULT_AS_OF)


TRAIN_FROM = dt.date(2026, 3, 2)
TRAIN_TO = dt.date(2026, 3, 6)
SCORE_ON = dt.date(2026, 3, 9)


def ghost_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Ghost risk of each run of the scoring day, learnt from earlier days only; written once."""
    t, path = C.tables(spark, folder), run_dir(spark, "ghost_risk")
    runs = run_features(C.observations(t), C.totals(t)).checkpoint()
    write_table(score_runs(runs, TRAIN_FROM, TRAIN_TO, SCORE_ON), path)
    return spark.read.parquet(path)


def on_time_stop_correction(spark: SparkSession, folder: str) -> DataFrame:
    """How much mean delays change once on-time stops count."""
    t = C.tables(spark, folder)
    sightings = enrich_stop_updates(t.stop_updates, C.dimension(t), keep=("arrival_delay", "departure_delay"))
    return R.on_time_correction(sightings)


def reliability_report_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reliability and KPI results as tables for a BI tool; one row per table with its path and size.

    Observations and ghosts are built once, published with the rest, and every report reads them.
    """
    t, out = C.tables(spark, folder), run_dir(spark, "report")
    stored = {name: os.path.join(out, name) for name in ("trip_observations", "ghosts")}
    write_observations(C.observations(t), stored["trip_observations"])
    write_table(C.ghost_history(t), stored["ghosts"])
    seen = read_written(spark, stored["trip_observations"], TRIP_OBSERVATIONS)
    ghosts, routes = spark.read.parquet(stored["ghosts"]), C.dimension(t)
    rush = R.rush_hour_delay(seen)
    reports = {
        "rush_hour_delay": rush,
        "operator_delay_gap": R.operator_delay_gap(rush, C.SUBJECT_OPERATOR, C.BASE_OPERATOR),
        "delay_significance": R.delay_significance(seen, C.SUBJECT_OPERATOR, C.BASE_OPERATOR),
        "ghost_completion": R.ghost_completion(ghosts),
        "ghosts_per_route": R.ghosts_per_route(ghosts, routes),
        "legacy_ghost_ratio": R.legacy_ghost_ratio(ghosts, routes, C.SUBJECT_OPERATOR, C.BASE_OPERATOR),
        "ghost_share_of_trips": R.ghost_share_of_trips(ghosts, seen),
        "coverage_summary": R.coverage_summary(seen),
        "kpi_pct_change": K.kpi_pct_change(t.kpi_reports),
        "kpi_target_attainment": K.kpi_target_attainment(t.kpi_reports),
        "kpi_reform_vs_control": K.kpi_reform_vs_control(t.kpi_reports),
        "kpi_deterioration": K.kpi_deterioration(t.kpi_reports),
        "kpi_by_spine": K.kpi_by_spine(t.kpi_reports),
    }
    for name, report in reports.items():
        stored[name] = os.path.join(out, name)
        # Few files, but only finished rows meet in one task, not what they are counted from.
        write_table(report.hint("rebalance"), stored[name])
    sizes = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        for name, path in stored.items()
    ]
    return reduce(DataFrame.unionByName, sizes)


def _sessions(t) -> DataFrame:
    return trip_sessions(C.sightings(t), highest=("direction_id",))


def _silent(t, sessions: DataFrame) -> DataFrame:
    return silent_trips(sessions, C.totals(t), t.stop_updates.agg(F.max("collected_at")).first()[0])


def ghost_cancellation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether and when the feed declared each silent trip cancelled."""
    t = C.tables(spark, folder)
    return cancellation_check(_silent(t, _sessions(t)), t.trip_notices)


def vanished_bus_wait(spark: SparkSession, folder: str) -> DataFrame:
    """How long passengers waited where one or several buses in a row vanished."""
    t = C.tables(spark, folder)
    sessions = _sessions(t)
    return vanished_waits(sessions, _silent(t, sessions))


def departure_vanish_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often each scheduled departure vanished, its trips matched across days by timetable."""
    t = C.tables(spark, folder)
    sessions = trip_sessions(C.sightings(t)).checkpoint()
    return silence.departure_vanish_rate(sessions, _silent(t, sessions), C.totals(t), t.timetable_stops)


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far the delays shown some minutes ahead were from the last one reported."""
    t = C.tables(spark, folder)
    sessions = trip_sessions(C.sightings(t)).checkpoint()
    return accuracy.prediction_accuracy(C.sightings(t), sessions, _silent(t, sessions), C.dimension(t))


def published_vs_measured(spark: SparkSession, folder: str) -> DataFrame:
    """Published punctuality and lost kilometres beside measured lateness and vanished trips."""
    t = C.tables(spark, folder)
    sessions = trip_sessions(C.sightings(t)).checkpoint()
    return accuracy.published_vs_measured(
        t.kpi_reports, C.observations(t), sessions, _silent(t, sessions), C.totals(t), C.dimension(t)
    )
