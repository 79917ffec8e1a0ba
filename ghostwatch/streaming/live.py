"""Live reports over the stop-update and vehicle streams.

Rows may land late, repeatedly and in any order. Each report therefore keeps
the facts it needs in a log partitioned by date and, for each micro-batch,
recomputes only what the batch touched: windows or service days. The
latest recomputation replaces the earlier ones, so nothing waits for a
watermark, nothing is dropped, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ghostwatch.functions.columns import as_instant, first_present, utc_date
from ghostwatch.operators.feeds import TRIP_FEED, VEHICLE_FEED
from ghostwatch.operators.ghosts import SWEEP_EVERY, backfill_ghosts, new_ghosts
from ghostwatch.operators.routes import in_scope
from ghostwatch.schemas import GHOST_CANDIDATES, GHOST_COLUMNS
from ghostwatch.sources.sinks import write_table
from ghostwatch.streaming.common import batch_path, exists, start

DELAY_WINDOW = 900  # seconds
HEALTH_WINDOW = 600


SWEPT = T.StructType([T.StructField("service_date", T.DateType()), T.StructField("swept_to", T.TimestampType())])
FLAGGED = T.StructType([*GHOST_CANDIDATES.fields, T.StructField("detected_at", T.TimestampType()),
                        T.StructField("service_date", T.DateType())])


def _read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All micro-batches written under ``root``; with a schema, none yet is an empty table."""
    if schema is not None:
        schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not exists(spark, root):
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(root)


class TouchedResults:
    """A grouped result kept current from a log of facts.

    ``compute`` turns facts into results; both hold the ``key`` columns. A
    batch recomputes the keys it holds from all their facts. The facts of a key
    all lie on one ``date_column``, so only those dates are read.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], date_column: str, compute):
        self.spark = spark
        self.root = root
        self.key = key
        self.date_column = date_column
        self.compute = compute

    def apply(self, facts: DataFrame, batch_id: int) -> None:
        log = os.path.join(self.root, "facts")
        write_table(facts.distinct(), batch_path(log, batch_id), [self.date_column], mode="overwrite")
        everything = _read_batches(self.spark, log, facts.schema)
        new = everything.filter(F.col("batch_id") == batch_id)
        dates = [r[0] for r in new.select(self.date_column).distinct().collect()]
        touched = everything.filter(F.col(self.date_column).isin(dates)).drop("batch_id").join(new.select(*self.key).distinct(), self.key, "left_semi")
        write_table(self.compute(touched), batch_path(os.path.join(self.root, "results"), batch_id), mode="overwrite")

    def table(self, schema: T.StructType | None = None) -> DataFrame:
        """The latest results of every key."""
        found = _read_batches(self.spark, os.path.join(self.root, "results"), schema)
        latest = F.max("batch_id").over(Window.partitionBy(*self.key))
        return found.withColumn("latest", latest).filter("batch_id = latest").drop("latest", "batch_id")


class GhostSweeper:
    """Half-hourly sweeps driven by a sighting stream; each trip is flagged once.

    A sweep reads the sightings of its own service day. Each micro-batch runs
    the sweeps now due, and runs those of a day again if it brought rows of
    that day, late ones included. Trips in ``seed`` are never flagged.
    """

    def __init__(self, spark: SparkSession, root: str, totals: DataFrame, start_at, end_at,
                 seed: DataFrame | None = None, every: dt.timedelta = SWEEP_EVERY):
        self.spark = spark
        self.root = root
        self.totals = totals
        self.start_at = as_instant(start_at)
        self.end_at = as_instant(end_at)
        self.seed = seed
        self.every = every

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _grid_floor(self, t: dt.datetime) -> dt.datetime:
        step = int(self.every.total_seconds())
        return dt.datetime.fromtimestamp(int(t.timestamp()) // step * step, dt.timezone.utc)

    def apply(self, sightings: DataFrame, batch_id: int) -> None:
        # Writing by date sorts each task's rows, so they are first dealt out in small parts.
        dealt = sightings.repartition("service_date", "trip_id")
        write_table(dealt, batch_path(self._path("sightings"), batch_id), ["service_date"], mode="overwrite")
        stored = _read_batches(self.spark, self._path("sightings"), sightings.schema)
        new = stored.filter(F.col("batch_id") == batch_id)
        days = {r[0] for r in new.select("service_date").distinct().collect()}
        newest = new.agg(F.max("collected_at")).first()[0]
        if newest is not None:
            self._sweep(stored, days, as_instant(newest), batch_id)

    def _sweep(self, stored: DataFrame, days: set, newest: dt.datetime, batch_id: int) -> None:
        """Run the sweeps of the given days, and of those the stream has newly reached."""
        done = _read_batches(self.spark, self._path("swept"), SWEPT)
        before = done.filter(F.col("batch_id") != batch_id).agg(F.max("swept_to")).first()[0]
        before = self.start_at if before is None else as_instant(before)
        upto = min(self._grid_floor(max(newest, before)), self.end_at)
        day = before.date()
        while day <= upto.date():
            days.add(day)
            day += dt.timedelta(days=1)
        if upto < self.start_at:
            return
        days = [d for d in days if self.start_at.date() <= d <= upto.date()]
        sightings = stored.filter(F.col("service_date").isin(days)).drop("batch_id")
        found = backfill_ghosts(sightings, self.totals, self.start_at, upto, self.every, per_day=True)
        write_table(found, batch_path(self._path("ghosts"), batch_id), mode="overwrite")
        # Written last: until then the earlier sweeps of these days count.
        marks = self.spark.createDataFrame([(d, upto) for d in days], SWEPT)
        write_table(marks, batch_path(self._path("swept"), batch_id), mode="overwrite")

    def ghosts(self) -> DataFrame:
        """Every trip flagged so far, from its earliest sweep."""
        last = _read_batches(self.spark, self._path("swept"), SWEPT).groupBy("service_date").agg(
            F.max("batch_id").alias("batch_id")
        )
        found = _read_batches(self.spark, self._path("ghosts"), FLAGGED).join(last, ["service_date", "batch_id"])
        row = F.struct(*[c for c in GHOST_COLUMNS if c != "trip_id"], "detected_at")
        first = found.groupBy("trip_id").agg(F.min_by(row, "detected_at").alias("g")).select("trip_id", "g.*")
        if self.seed is not None:
            first = new_ghosts(first, self.seed)
        return first.select(*GHOST_COLUMNS, "detected_at")

    def flush(self) -> None:
        """Run the sweeps still due, up to the end of the span, once the input has ended."""
        stored = _read_batches(self.spark, self._path("sightings"))
        if stored is not None:
            self._sweep(stored, set(), self.end_at, 1 << 40)


def start_ghost_sweeps(sightings: DataFrame, sweeper: GhostSweeper, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    return start(sightings, checkpoint, trigger, foreach_batch=lambda df, bid: sweeper.apply(df, bid))


def operator_delay_sightings(stop_updates: DataFrame, dimension: DataFrame) -> DataFrame:
    """In-scope sightings with a delay (arrival unless missing or 0, else departure)."""
    return in_scope(stop_updates, dimension, ("operator",)).select(
        "collected_at", "feed_pos", "operator",
        first_present("arrival_delay", "departure_delay").alias("delay"),
    ).filter(F.col("delay").isNotNull())


def operator_delay_windows(sightings: DataFrame) -> DataFrame:
    """Mean delay per operator in 15-minute tumbling windows; exact repeats counted once."""
    return (
        sightings.dropDuplicates(["collected_at", "feed_pos"])
        .groupBy("operator", "window_start")
        .agg(F.count(F.lit(1)).alias("n"), (F.avg("delay") / 60.0).alias("avg_delay_min"))
        .select("operator", "window_start",
                (F.col("window_start") + F.expr(f"INTERVAL {DELAY_WINDOW} SECONDS")).alias("window_end"),
                "n", "avg_delay_min")
    )


def _with_window(rows: DataFrame, seconds: int) -> DataFrame:
    start_s = F.floor(F.unix_seconds("collected_at") / seconds) * seconds
    return rows.withColumn("window_start", F.timestamp_seconds(start_s)).withColumn(
        "window_date", utc_date("window_start"))


def delay_window_store(spark: SparkSession, root: str) -> TouchedResults:
    return TouchedResults(spark, root, ["operator", "window_start"], "window_date", operator_delay_windows)


def start_operator_delay_windows(sightings: DataFrame, store: TouchedResults, checkpoint: str,
                                 trigger: str | None = None) -> StreamingQuery:
    return start(_with_window(sightings, DELAY_WINDOW), checkpoint, trigger,
                 foreach_batch=lambda df, bid: store.apply(df, bid))


def feed_health(facts: DataFrame) -> DataFrame:
    """Polls, distinct rows and trips per feed and 10-minute window."""
    rows = facts.dropDuplicates(["feed", "collected_at", "feed_pos"])
    return rows.groupBy("feed", "window_start").agg(
        F.count_distinct("collected_at").alias("polls"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
    ).select("feed", "window_start",
             (F.col("window_start") + F.expr(f"INTERVAL {HEALTH_WINDOW} SECONDS")).alias("window_end"),
             "polls", "rows", "trips")


def feed_health_store(spark: SparkSession, root: str) -> TouchedResults:
    return TouchedResults(spark, root, ["feed", "window_start"], "window_date", feed_health)


def start_feed_health(stop_updates: DataFrame, vehicle_reports: DataFrame, health: TouchedResults,
                      checkpoint: str, trigger: str | None = None) -> list[StreamingQuery]:
    """One stream per feed into the same health log."""
    queries = []
    for feed, rows in ((TRIP_FEED, stop_updates), (VEHICLE_FEED, vehicle_reports)):
        facts = _with_window(rows.select(F.lit(feed).alias("feed"), "collected_at", "feed_pos", "trip_id"), HEALTH_WINDOW)
        queries.append(start(facts, os.path.join(checkpoint, feed), trigger,
                             foreach_batch=lambda df, bid, f=feed: health.apply(df, _feed_batch(f, bid))))
    return queries


def _feed_batch(feed: str, batch_id: int) -> int:
    # Two streams share one log; their batch folders are kept apart.
    return batch_id * 2 + (0 if feed == TRIP_FEED else 1)
