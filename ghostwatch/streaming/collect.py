"""Streaming collectors: snapshot files in, observation state and positions out.

* :func:`start_ingest` decodes and enriches both feeds as files land and
  writes two flat streams (sightings and positions); nothing is merged.
* :func:`ObservationStore` keeps the observation table current from any
  sighting stream: each micro-batch writes its partial states to a folder of
  its own, and the table is their merge (see ``operators.observations``), so
  late, repeated or re-ordered input gives the same table.
* :func:`start_collectors` runs both collectors over one file stream with a
  checkpoint, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ghostwatch.operators.feeds import TRIP_FEED, VEHICLE_FEED
from ghostwatch.operators.observations import (
    enrich_stop_updates,
    finish_partials,
    merge_partials,
    reduce_sightings,
    stored_partials,
)
from ghostwatch.operators.positions import dedup_positions, enrich_vehicle_reports, insert_new_positions
from ghostwatch.schemas import POSITION_COLUMNS, VEHICLE_POSITIONS
from ghostwatch.sources import snapshots as S
from ghostwatch.sources.sinks import read_written, write_observations, write_positions, write_table
from ghostwatch.streaming.common import batch_path, exists, start

INGEST_COLUMNS = [
    "path", "feed_pos", "collected_at", "trip_id", "route_id", "operator", "spine",
    "direction_id", "stop_id", "stop_sequence", "service_date", "scheduled_arrival_secs",
    "actual_arrival_secs", "actual_departure_secs", "reported_delay_seconds",
]
POSITION_STREAM_COLUMNS = ["path", "feed_pos", *POSITION_COLUMNS]


def sighting_stream(snapshots: DataFrame, dimension: DataFrame) -> DataFrame:
    """In-scope, enriched stop updates of trip-update files; rejected files yield nothing."""
    decoded = S.good_rows(S.decode_trip_snapshots(S.of_feed(snapshots, TRIP_FEED)))
    return enrich_stop_updates(decoded, dimension, keep=("path",)).select(*INGEST_COLUMNS)


def position_stream(snapshots: DataFrame, dimension: DataFrame) -> DataFrame:
    """In-scope, enriched vehicle positions of vehicle files, before deduplication."""
    decoded = S.good_rows(S.decode_vehicle_snapshots(S.of_feed(snapshots, VEHICLE_FEED)))
    return _positions_with_path(decoded, dimension)


def _positions_with_path(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    from ghostwatch.operators.routes import in_scope

    return in_scope(decoded, dimension).select(
        "path",
        "feed_pos",
        F.coalesce("vehicle_id", F.lit("")).alias("vehicle_id"),
        "collected_at",
        F.coalesce("trip_id", F.lit("")).alias("trip_id"),
        "route_id",
        "operator",
        "spine",
        F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
    )


def start_ingest(
    snapshots: DataFrame, dimension: DataFrame, out: str, trigger: str | None = "60 seconds"
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two ingest streams, writing ``out/sightings`` and ``out/positions``."""
    trips = start(
        sighting_stream(snapshots, dimension),
        os.path.join(out, "_checkpoints", "sightings"),
        trigger,
        sink_path=os.path.join(out, "sightings"),
    )
    vehicles = start(
        position_stream(snapshots, dimension),
        os.path.join(out, "_checkpoints", "positions"),
        trigger,
        sink_path=os.path.join(out, "positions"),
    )
    return trips, vehicles


class ObservationStore:
    """Observation state as per-batch partial states under ``root``.

    ``apply(sightings, batch_id)`` writes the batch's partials (partitioned by
    service_date) to the batch's own folder; ``table()`` merges every batch
    with an optional stored base table. The merge is associative and
    idempotent, so batch boundaries, order and replays do not matter.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.base = base

    @property
    def partials_path(self) -> str:
        return os.path.join(self.root, "partials")

    def apply(self, sightings: DataFrame, batch_id: int) -> None:
        partial = reduce_sightings(sightings)
        write_table(partial, batch_path(self.partials_path, batch_id), ["service_date"],
                    mode="overwrite")

    def partials(self) -> DataFrame | None:
        if not exists(self.spark, self.partials_path):
            return None
        return self.spark.read.option("basePath", self.partials_path).parquet(
            os.path.join(self.partials_path, "batch_id=*")
        ).drop("batch_id")

    def table(self) -> DataFrame:
        parts = self.partials()
        pieces = [p for p in (parts, stored_partials(self.base) if self.base is not None else None)
                  if p is not None]
        merged = pieces[0]
        for p in pieces[1:]:
            merged = merged.unionByName(p)
        return finish_partials(merge_partials(merged))

    def publish(self, path: str) -> None:
        """Write the current table, partitioned by service_date, to a new path."""
        write_observations(self.table(), path)


def start_observation_state(
    sightings: DataFrame, store: ObservationStore, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep ``store`` current from a sighting stream."""
    return start(sightings, checkpoint, trigger, foreach_batch=lambda df, bid: store.apply(df, bid))


class PositionStore:
    """Positions from a stream, one row per vehicle and poll.

    Each micro-batch writes its own candidates, partitioned by date and hour,
    to a folder of its own. The table takes the lowest ``feed_pos`` per key over
    all of them, so copies may arrive at any time and a replay changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "candidates")

    def apply(self, enriched: DataFrame, batch_id: int) -> None:
        best = dedup_with_pos(enriched.select(*POSITION_COLUMNS, "feed_pos"))
        write_positions(best, batch_path(self.path, batch_id), mode="overwrite")

    def table(self) -> DataFrame:
        schema = T.StructType([*VEHICLE_POSITIONS.fields, T.StructField("feed_pos", T.LongType())])
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], VEHICLE_POSITIONS)
        return dedup_with_pos(read_written(self.spark, self.path, schema)).select(*POSITION_COLUMNS)


def dedup_with_pos(rows: DataFrame) -> DataFrame:
    """Lowest feed_pos per (vehicle_id, collected_at), keeping feed_pos for later merges."""
    values = F.struct(*[c for c in POSITION_COLUMNS if c not in ("vehicle_id", "collected_at")],
                      "feed_pos")
    return (
        rows.groupBy("vehicle_id", "collected_at")
        .agg(F.min_by(values, "feed_pos").alias("v"))
        .select("vehicle_id", "collected_at", "v.*")
    )


def start_position_dedup(
    positions: DataFrame, store: PositionStore, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append each new (vehicle_id, collected_at) once to the store's position table."""
    return start(positions, checkpoint, trigger, foreach_batch=lambda df, bid: store.apply(df, bid))


def start_collectors(
    snapshots: DataFrame,
    dimension: DataFrame,
    observations: ObservationStore,
    position_table: str,
    rejected: str,
    checkpoint: str,
    trigger: str | None = "60 seconds",
) -> StreamingQuery:
    """Both collectors over one snapshot file stream.

    Each micro-batch of files is decoded once; rejected files are listed in
    ``rejected`` and skipped; trip sightings go to the observation store;
    vehicle positions whose key is not stored are appended to
    ``position_table``. Positions of one poll come from one file (or its
    byte-identical retry), so the first row per key is final.
    """
    spark = snapshots.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        files = batch.checkpoint()
        trips = S.decode_trip_snapshots(S.of_feed(files, TRIP_FEED))
        vehicles = S.decode_vehicle_snapshots(S.of_feed(files, VEHICLE_FEED))
        bad = S.rejected_files(trips).unionByName(S.rejected_files(vehicles))
        write_table(bad, batch_path(rejected, batch_id), mode="overwrite")
        observations.apply(enrich_stop_updates(S.good_rows(trips), dimension), batch_id)
        new = dedup_positions(enrich_vehicle_reports(S.good_rows(vehicles), dimension))
        if exists(spark, position_table):
            stored = read_written(spark, position_table, VEHICLE_POSITIONS)
            new = insert_new_positions(new, stored)
        staged = new.checkpoint()
        write_positions(staged, position_table, mode="append")

    return start(snapshots, checkpoint, trigger, foreach_batch=run)
