"""Shared inputs of the jobs: the route dimension, sightings, observations, totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ghostwatch.operators.ghosts import backfill_ghosts, trip_totals
from ghostwatch.operators.observations import build_observations, enrich_stop_updates
from ghostwatch.operators.positions import dedup_positions, enrich_vehicle_reports
from ghostwatch.operators.routes import route_dimension
from ghostwatch.sources.tables import Tables

UTC = dt.timezone.utc

# The instant the single-sweep reports look at, and the span of the
# half-hourly sweep history. These match the collection period of the data.
DEFAULT_AS_OF = dt.datetime(2026, 3, 4, 18, 0, tzinfo=UTC)
SWEEP_START = dt.datetime(2026, 3, 2, 0, 30, tzinfo=UTC)
SWEEP_END = dt.datetime(2026, 3, 10, 23, 30, tzinfo=UTC)
RETENTION_AS_OF = dt.datetime(2026, 3, 10, 12, 0, tzinfo=UTC)

# The two operators compared in the operator reports.
SUBJECT_OPERATOR = "Réseau Lynfield"
BASE_OPERATOR = "Northgate Buses"

# Feed rows take about six bytes in a Parquet file but hundreds in a sort, so
# tasks take smaller pieces of files and shuffles than Spark's defaults. Adaptive
# execution only merges the parts of a shuffle, so it has to begin with many; up
# to 200 (spark.shuffle.sort.bypassMergeThreshold) are written without a buffer.
TASK_SIZES = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def tables(spark: SparkSession, folder: str) -> Tables:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, size in TASK_SIZES.items():
        spark.conf.set(name, size)
    return Tables(spark, folder)


def dimension(t: Tables) -> DataFrame:
    return route_dimension(t.bus_routes, t.bus_agencies)


def sightings(t: Tables) -> DataFrame:
    return enrich_stop_updates(t.stop_updates, dimension(t))


def observations(t: Tables) -> DataFrame:
    return build_observations(sightings(t))


def totals(t: Tables) -> DataFrame:
    return trip_totals(t.trip_stop_counts)


def ghost_history(t: Tables, per_day: bool = False) -> DataFrame:
    return backfill_ghosts(sightings(t), totals(t), SWEEP_START, SWEEP_END, per_day=per_day)


def positions(t: Tables) -> DataFrame:
    return dedup_positions(enrich_vehicle_reports(t.vehicle_reports, dimension(t)))
