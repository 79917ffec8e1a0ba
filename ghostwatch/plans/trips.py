"""Jobs on the trip-update feed: observations, schedule totals, ghost detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghostwatch.operators import ghosts as G
from ghostwatch.operators.observations import (
    finish_partials, merge_partials, observation_versions, observations_as_of, reduce_sightings, stored_partials,
)
from ghostwatch.plans import common as C
from ghostwatch.schemas import GHOST_CANDIDATES, TRIP_OBSERVATIONS
from ghostwatch.session import run_dir
from ghostwatch.sources.partitions import PartitionTable
from ghostwatch.sources.sinks import read_written, write_observations, write_table


def route_operator_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The route dimension, written once so both feeds broadcast the same small table."""
    t = C.tables(spark, folder)
    path = run_dir(spark, "route_dimension")
    write_table(C.dimension(t).coalesce(1), path)
    return spark.read.parquet(path)


def observation_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the observation table from every in-scope stop update, partitioned by service date."""
    t = C.tables(spark, folder)
    path = run_dir(spark, "trip_observations")
    write_observations(C.observations(t), path)
    return read_written(spark, path, TRIP_OBSERVATIONS)


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of every observed stop, so that the observation table can be restored at any instant."""
    versions, path = observation_versions(C.sightings(C.tables(spark, folder))), run_dir(spark, "observation_history")
    write_observations(versions, path)
    return read_written(spark, path, versions.schema)


def observation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all stop updates into a copy of the stored observation table."""
    t = C.tables(spark, folder)
    table = observation_table(spark, run_dir(spark, "trip_observations"))
    table.add(t.observation_state)
    return merge_into(table, C.sightings(t))


def observation_table(spark: SparkSession, root: str) -> PartitionTable:
    """The stored observation table, partitioned by service date."""
    return PartitionTable(spark, root, TRIP_OBSERVATIONS, ["service_date"])


def merge_into(table: PartitionTable, sightings: DataFrame) -> DataFrame:
    """Upsert sightings into the stored table, reading and writing only their service dates."""
    new = reduce_sightings(sightings).checkpoint()
    stored = stored_partials(table.read(table.partitions_of(new)))
    table.add(finish_partials(merge_partials(stored.unionByName(new))), replace=True)
    return table.read()


def trip_total_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled stops per trip, the largest where a trip is listed twice."""
    return C.totals(C.tables(spark, folder))


def schedule_stop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled stops per trip derived from the timetable's stop times."""
    return G.schedule_stop_counts(C.tables(spark, folder).timetable_stops)


def trip_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per run (trip, service date, route): sightings span, stops reached and completion."""
    t = C.tables(spark, folder)
    return G.trip_progress(C.observations(t), C.totals(t))


def _ghosts_at(t, as_of, scope: str) -> DataFrame:
    return G.detect_ghosts(observations_as_of(C.sightings(t), as_of), C.totals(t), as_of,
                           scope=scope)


def ghost_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that had vanished mid-journey at the audit instant (stop-row staleness)."""
    return _ghosts_at(C.tables(spark, folder), C.DEFAULT_AS_OF, "row")


def ghost_detection_trip_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Ghost detection with silence and lookback tested on the whole trip."""
    return _ghosts_at(C.tables(spark, folder), C.DEFAULT_AS_OF, "trip")


def ghost_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled sweep: candidates never flagged before, appended to a copy of the ghost store.

    The stored table is copied into this run's folder and the new rows are
    appended to it; the rows returned are the ones inserted.
    """
    t = C.tables(spark, folder)
    candidates = _ghosts_at(t, C.DEFAULT_AS_OF, "row")
    store = run_dir(spark, "ghost_bus_candidates")
    write_table(t.flagged_ghosts.select(*GHOST_CANDIDATES.fieldNames()), store)
    inserted = append_new_ghosts(spark, candidates, store)
    return inserted


def append_new_ghosts(spark: SparkSession, candidates: DataFrame, store: str) -> DataFrame:
    """Append to the ghost table at ``store`` the candidates whose trip id it lacks.

    The new rows are first written to a staging folder of this run, so the
    anti join reads the store before anything is appended; the staged rows
    are then appended and returned. Running it again adds nothing.
    """
    stored = read_written(spark, store, GHOST_CANDIDATES)
    fresh = G.new_ghosts(candidates.select(*GHOST_CANDIDATES.fieldNames()), stored)
    staging = run_dir(spark, "ghost_staging")
    write_table(fresh, staging)
    staged = read_written(spark, staging, GHOST_CANDIDATES)
    write_table(staged, store, mode="append")
    return staged


def ghost_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The ghost history that half-hourly sweeps accumulate over the whole span, written once."""
    t = C.tables(spark, folder)
    path = run_dir(spark, "ghost_history")
    write_table(C.ghost_history(t), path)
    return spark.read.parquet(path)


def ghost_backfill_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep history with the service date in the ghost key."""
    return C.ghost_history(C.tables(spark, folder), per_day=True)


def ghost_count(df: DataFrame) -> int:
    """Rows inserted by a sweep, for the run log."""
    return df.agg(F.count(F.lit(1))).first()[0]


def ghost_sweep_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The log of the half-hourly sweeps: trips found, inserted and flagged before."""
    t = C.tables(spark, folder)
    found = G.sweep_candidates(C.sightings(t), C.totals(t), C.SWEEP_START, C.SWEEP_END)
    return G.sweep_log(found, t.flagged_ghosts, C.SWEEP_START, C.SWEEP_END)


def ghost_detection_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes between the last sighting of each ghost and the sweep that flagged it."""
    t = C.tables(spark, folder)
    return G.detection_lag(C.ghost_history(t), C.sightings(t))
