"""Vehicle-feed jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ghostwatch.operators import positions as P
from ghostwatch.operators.graph import vehicle_blocks
from ghostwatch.plans import common as C
from ghostwatch.schemas import POSITION_COLUMNS, VEHICLE_POSITIONS
from ghostwatch.session import run_dir
from ghostwatch.sources.partitions import PartitionTable
from ghostwatch.sources.sinks import read_written, with_hour_partitions, write_positions


def _read_positions(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, VEHICLE_POSITIONS)


def position_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The position history, one row per vehicle and poll, partitioned by UTC date and hour."""
    path = run_dir(spark, "vehicle_positions")
    write_positions(C.positions(C.tables(spark, folder)), path)
    return _read_positions(spark, path).select(*POSITION_COLUMNS)


def position_table(spark: SparkSession, root: str) -> PartitionTable:
    """The stored position table, partitioned by UTC date and hour."""
    return PartitionTable(spark, root, VEHICLE_POSITIONS, ["poll_date", "poll_hour"], with_hour_partitions)


def append_new_positions(table: PartitionTable, candidates: DataFrame) -> DataFrame:
    """Append the candidates whose key the table lacks, and return them.

    Only the hours that the candidates belong to are compared.
    """
    candidates = candidates.checkpoint()
    stored = table.read(table.partitions_of(candidates))
    new = P.insert_new_positions(candidates, stored).select(*POSITION_COLUMNS).checkpoint()
    table.add(new)
    return new


def position_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated in-scope reports not yet stored, appended to a copy of the stored table."""
    t = C.tables(spark, folder)
    table = position_table(spark, run_dir(spark, "stored_positions"))
    table.add(t.stored_positions.select(*POSITION_COLUMNS))
    return append_new_positions(table, C.positions(t))


def position_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The position table after expiry: the last six hours as of the retention instant."""
    table = position_table(spark, run_dir(spark, "vehicle_positions"))
    table.add(C.positions(C.tables(spark, folder)))
    return expire_positions(table, C.RETENTION_AS_OF)


def expire_positions(table: PartitionTable, as_of: dt.datetime, keep: dt.timedelta = P.KEEP) -> DataFrame:
    """Take all hours out of the table that ended by ``as_of - keep``, without reading them.

    Returns the rows seen in the ``keep`` before ``as_of``. The hour in which
    that span begins stays whole in the table until it has ended.
    """
    oldest = as_of - keep

    def ended(hour: dict[str, str]) -> bool:
        start = dt.datetime.fromisoformat(hour["poll_date"]).replace(hour=int(hour["poll_hour"]), tzinfo=dt.timezone.utc)
        return start + dt.timedelta(hours=1) <= oldest

    table.retire(ended)
    return P.retain_positions(table.read(), as_of, keep)


def position_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily data-quality counts of the vehicle feed."""
    t = C.tables(spark, folder)
    return P.position_quality(t.vehicle_reports, C.dimension(t))


def vehicle_trip_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that served each trip per day."""
    return P.vehicle_trip_assignment(C.positions(C.tables(spark, folder)))


def distinct_vehicles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vehicles per operator and day."""
    return P.distinct_vehicles_approx(C.positions(C.tables(spark, folder)))


def vehicle_block_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trips grouped into vehicle blocks per day (connected components)."""
    return vehicle_blocks(C.positions(C.tables(spark, folder)))


def position_staleness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that kept reporting from one place, per day."""
    t = C.tables(spark, folder)
    return P.position_staleness(t.vehicle_tracks, t.bus_routes)
