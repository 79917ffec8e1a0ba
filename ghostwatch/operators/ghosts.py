"""Ghost trips: trips that vanish from the feed before finishing their route.

A sweep at instant ``as_of`` looks at the observation rows of today's service
day and keeps, **per stop row**, those that went silent more than
``silence`` ago and were first seen within ``lookback``. Grouped per trip and
route, a trip is a ghost when the highest stop it reached is below
``threshold`` of its scheduled stops and it was first seen near its origin
(lowest stop sequence at most ``max_first_stop``). With ``scope='trip'`` the
silence and lookback tests move after grouping, so a bus that is still
reporting is not flagged.

A trip id is flagged once for ever (or once per service day with
``per_day=True``); the stored table only grows.

The backfill rebuilds what half-hourly sweeps would have flagged over a whole
span in one distributed job: each observation key is expanded to the few
sweeps (at most ``lookback / every``) that can see it, with its state as of
each sweep, instead of looping over sweeps on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghostwatch.functions.columns import as_instant, instant_lit, utc_date
from ghostwatch.schemas import GHOST_COLUMNS, OBSERVATION_KEY

THRESHOLD = 0.8
MAX_FIRST_STOP = 5
SILENCE = dt.timedelta(minutes=15)
LOOKBACK = dt.timedelta(hours=3)
SWEEP_EVERY = dt.timedelta(minutes=30)


def trip_totals(stop_counts: DataFrame) -> DataFrame:
    """Scheduled stops per trip: the largest non-null count where a trip is listed twice."""
    return stop_counts.groupBy("trip_id").agg(
        F.max("total_stops").cast("int").alias("total_stops")
    )


def schedule_stop_counts(stop_times: DataFrame) -> DataFrame:
    """Scheduled stops per trip from timetable stop times: distinct stop sequences."""
    return stop_times.groupBy("trip_id").agg(
        F.count_distinct("stop_sequence").cast("int").alias("total_stops")
    )


def _usable_totals(totals: DataFrame) -> DataFrame:
    return totals.select("trip_id", "total_stops").filter(F.col("total_stops").isNotNull())


def _progress_aggs():
    return [
        F.max("stop_sequence").alias("last_stop_sequence"),
        F.min("stop_sequence").alias("first_stop_sequence"),
        F.min("first_seen_at").alias("first_seen"),
        F.max("last_seen_at").alias("last_seen"),
        F.max("operator").alias("operator"),
        F.max("spine").alias("spine"),
    ]


def _qualifies(threshold: float, max_first_stop: int):
    completion = F.try_divide(
        F.col("last_stop_sequence").cast("double"), F.col("total_stops").cast("double")
    )
    return (
        (F.col("total_stops") > 0)
        & (completion < F.lit(threshold))
        & (F.col("first_stop_sequence") <= F.lit(max_first_stop))
    )


def _ghost_row(*extra: str):
    return F.struct(
        "route_id",
        "operator",
        "spine",
        "first_seen",
        "last_seen",
        F.col("last_stop_sequence").cast("int").alias("last_stop_sequence"),
        F.col("total_stops").cast("int").alias("expected_total_stops"),
        F.lit(True).alias("confirmed_ghost"),
        *extra,
    )


def detect_ghosts(
    observations: DataFrame,
    totals: DataFrame,
    as_of,
    threshold: float = THRESHOLD,
    max_first_stop: int = MAX_FIRST_STOP,
    silence: dt.timedelta = SILENCE,
    lookback: dt.timedelta = LOOKBACK,
    scope: str = "row",
) -> DataFrame:
    """Ghost candidates at one instant, one row per trip_id (lowest qualifying route).

    ``observations`` is the observation table as it stood at ``as_of``. The
    service-date test is on a key column, so on a table partitioned by
    service_date only one partition is read.
    """
    if scope not in ("row", "trip"):
        raise ValueError("scope must be 'row' or 'trip'")
    at = as_instant(as_of)
    stale_before = instant_lit(at - silence)
    seen_after = instant_lit(at - lookback)
    obs = observations.filter(F.col("service_date") == F.lit(at.date()))
    if scope == "row":
        obs = obs.filter(
            (F.col("last_seen_at") < stale_before) & (F.col("first_seen_at") > seen_after)
        )
    grouped = (
        obs.select("trip_id", "route_id", "operator", "spine", "stop_sequence",
                   "first_seen_at", "last_seen_at")
        .join(_usable_totals(totals), "trip_id")
        .groupBy("trip_id", "route_id", "total_stops")
        .agg(*_progress_aggs())
    )
    if scope == "trip":
        grouped = grouped.filter(
            (F.col("last_seen") < stale_before) & (F.col("first_seen") > seen_after)
        )
    qualified = grouped.filter(_qualifies(threshold, max_first_stop))
    return (
        qualified.groupBy("trip_id")
        .agg(F.min_by(_ghost_row(), F.col("route_id")).alias("g"))
        .select("trip_id", "g.*")
        .select(*GHOST_COLUMNS)
    )


def new_ghosts(candidates: DataFrame, stored: DataFrame, per_day: bool = False) -> DataFrame:
    """Candidates whose trip id (and service date, with ``per_day``) was never flagged."""
    key = ["trip_id", "service_date"] if per_day else ["trip_id"]
    return candidates.join(stored.select(*key).distinct(), key, "left_anti")


def _ceil_grid(micros, step_us: int):
    step = F.lit(step_us)
    return F.ceil(micros / step).cast("long") * step


def _floor_grid(micros, step_us: int):
    step = F.lit(step_us)
    return F.floor(micros / step).cast("long") * step


def sweep_states(
    sightings: DataFrame,
    start,
    end,
    every: dt.timedelta = SWEEP_EVERY,
    silence: dt.timedelta = SILENCE,
    lookback: dt.timedelta = LOOKBACK,
) -> DataFrame:
    """Observation rows as each sweep on the ``every`` grid in [start, end] saw them.

    Only the rows that pass the per-row tests of that sweep are produced: the
    key was first seen within ``lookback`` before the sweep, last seen more
    than ``silence`` before it, and its service date is the sweep's UTC date.
    Columns: key, route_id, operator, spine, first_seen_at, last_seen_at
    (as of the sweep) and ``sweep_at``.

    Sightings are shuffled by key and reduced to one row per key and grid
    bucket, then a window per key over the same parts yields the
    running last sighting; each bucket row covers the sweeps up to the next
    bucket, so no key is expanded to more than ``lookback / every`` sweeps.
    """
    step_us = int(every.total_seconds() * 1_000_000)
    s0, s1 = as_instant(start), as_instant(end)
    start_us = int(s0.timestamp() * 1_000_000)
    end_us = int(s1.timestamp() * 1_000_000)
    if start_us % step_us or end_us % step_us:
        raise ValueError("sweep start and end must lie on the sweep grid")
    silence_us = int(silence.total_seconds() * 1_000_000)
    lookback_us = int(lookback.total_seconds() * 1_000_000)
    day_us = 86_400_000_000

    bucket = _ceil_grid(F.unix_micros("collected_at"), step_us)
    per_bucket = (
        sightings.filter(F.col("collected_at") <= instant_lit(s1))
        .select(*OBSERVATION_KEY, "route_id", "operator", "spine", "collected_at", "feed_pos",
                bucket.alias("bucket_us"))
        .repartition(*OBSERVATION_KEY)
        .groupBy(*OBSERVATION_KEY, "bucket_us")
        .agg(
            F.min_by(F.struct("route_id", "operator", "spine"),
                     F.struct("collected_at", "feed_pos")).alias("fv"),
            F.min("collected_at").alias("bmin"),
            F.max("collected_at").alias("bmax"),
        )
    )
    key_w = Window.partitionBy(*OBSERVATION_KEY)
    ordered = key_w.orderBy("bucket_us")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_bucket.select(
        *OBSERVATION_KEY,
        "bucket_us",
        F.min_by("fv", "bucket_us").over(key_w).alias("fv"),
        F.min("bmin").over(key_w).alias("first_seen_at"),
        F.max("bmax").over(running).alias("last_seen_at"),
        F.lead("bucket_us").over(ordered).alias("next_bucket_us"),
    )
    first_us = F.unix_micros("first_seen_at")
    last_us = F.unix_micros("last_seen_at")
    day_start = F.unix_date("service_date").cast("long") * F.lit(day_us)
    lo = F.greatest(
        F.col("bucket_us"),
        F.lit(start_us),
        _ceil_grid(day_start, step_us),
        _floor_grid(last_us + F.lit(silence_us), step_us) + F.lit(step_us),
    )
    hi = F.least(
        F.coalesce(F.col("next_bucket_us") - F.lit(step_us), F.lit(end_us)),
        _ceil_grid(first_us + F.lit(lookback_us), step_us) - F.lit(step_us),
        F.lit(end_us),
        _ceil_grid(day_start + F.lit(day_us), step_us) - F.lit(step_us),
    )
    sweeps = F.when(lo <= hi, F.sequence(lo, hi, F.lit(step_us))).otherwise(
        F.array().cast("array<long>")
    )
    return states.select(
        *OBSERVATION_KEY,
        "fv.route_id",
        "fv.operator",
        "fv.spine",
        "first_seen_at",
        "last_seen_at",
        F.explode(sweeps).alias("sweep_us"),
    ).select(
        *OBSERVATION_KEY, "route_id", "operator", "spine", "first_seen_at", "last_seen_at",
        F.timestamp_micros("sweep_us").alias("sweep_at"),
    )


def sweep_candidates(
    sightings: DataFrame,
    totals: DataFrame,
    start,
    end,
    every: dt.timedelta = SWEEP_EVERY,
    threshold: float = THRESHOLD,
    max_first_stop: int = MAX_FIRST_STOP,
    silence: dt.timedelta = SILENCE,
    lookback: dt.timedelta = LOOKBACK,
) -> DataFrame:
    """The trips and routes that each sweep from ``start`` to ``end`` finds vanished, flagged before or not."""
    states = sweep_states(sightings, start, end, every, silence, lookback)
    return (
        states.join(_usable_totals(totals), "trip_id")
        .groupBy("trip_id", "route_id", "total_stops", "sweep_at")
        .agg(*_progress_aggs())
        .filter(_qualifies(threshold, max_first_stop))
    )


def sweep_log(candidates: DataFrame, flagged: DataFrame, start, end, every: dt.timedelta = SWEEP_EVERY) -> DataFrame:
    """One row per sweep: trips found, trips newly inserted, and trips flagged before.

    ``candidates`` comes from :func:`sweep_candidates`; ``flagged`` holds the
    trips flagged before the first sweep. Sweeps that found nothing are listed.
    """
    known = flagged.select("trip_id", F.lit(True).alias("known")).distinct()
    trips = candidates.select("trip_id", "sweep_at").distinct().join(known, "trip_id", "left")
    first = F.min("sweep_at").over(Window.partitionBy("trip_id"))
    per_sweep = (
        trips.withColumn("new", F.col("known").isNull() & (F.col("sweep_at") == first))
        .groupBy("sweep_at").agg(F.count(F.lit(1)).alias("candidates"), F.count_if("new").alias("inserted"))
    )
    step = int(every.total_seconds())
    first_s, last_s = (int(as_instant(t).timestamp()) for t in (start, end))
    grid = candidates.sparkSession.range(first_s, last_s + 1, step).select(F.timestamp_seconds("id").alias("sweep_at"))
    return grid.join(per_sweep, "sweep_at", "left").fillna(0, ["candidates", "inserted"]).withColumn(
        "already_flagged", F.col("candidates") - F.col("inserted")
    )


def detection_lag(ghosts: DataFrame, sightings: DataFrame) -> DataFrame:
    """Minutes from the last sighting of each ghost to the sweep that flagged it.

    ``last_seen`` covers the stops that had gone stale; ``trip_last_seen`` is
    the last poll up to the sweep that showed the trip at any stop.
    """
    def minutes_since(column: str):
        return (F.unix_micros("detected_at") - F.unix_micros(column)) / 60e6

    return (
        sightings.select("trip_id", "collected_at")
        .join(ghosts.select("trip_id", "last_seen", "detected_at"), "trip_id")
        .filter(F.col("collected_at") <= F.col("detected_at"))
        .groupBy("trip_id", "last_seen", "detected_at")
        .agg(F.max("collected_at").alias("trip_last_seen"))
        .select("trip_id", "last_seen", "detected_at", minutes_since("last_seen").alias("lag_minutes"),
                "trip_last_seen", minutes_since("trip_last_seen").alias("trip_lag_minutes"))
    )


def backfill_ghosts(
    sightings: DataFrame,
    totals: DataFrame,
    start,
    end,
    every: dt.timedelta = SWEEP_EVERY,
    threshold: float = THRESHOLD,
    max_first_stop: int = MAX_FIRST_STOP,
    silence: dt.timedelta = SILENCE,
    lookback: dt.timedelta = LOOKBACK,
    per_day: bool = False,
) -> DataFrame:
    """The ghost table that sweeps every ``every`` from ``start`` to ``end`` accumulate.

    Each sweep runs :func:`detect_ghosts` on the sightings polled at or
    before it. Each trip id (or trip id and sweep date, with ``per_day``)
    appears once, from its earliest qualifying sweep, as ``detected_at``.
    """
    per_sweep = sweep_candidates(sightings, totals, start, end, every, threshold, max_first_stop, silence, lookback)
    keys = ["trip_id"]
    if per_day:
        per_sweep = per_sweep.withColumn("service_date", utc_date("sweep_at"))
        keys.append("service_date")
    columns = [*GHOST_COLUMNS, "detected_at"] + (["service_date"] if per_day else [])
    return (
        per_sweep.groupBy(*keys)
        .agg(
            F.min_by(_ghost_row(F.col("sweep_at").alias("detected_at")),
                     F.struct("sweep_at", "route_id")).alias("g")
        )
        .select(*keys, "g.*")
        .select(*columns)
    )


def trip_progress(observations: DataFrame, totals: DataFrame) -> DataFrame:
    """How far each run (trip, service date, route) got against its scheduled stops."""
    runs = observations.groupBy("trip_id", "service_date", "route_id").agg(
        F.min("first_seen_at").alias("first_seen"),
        F.max("last_seen_at").alias("last_seen"),
        F.min("stop_sequence").alias("min_stop_sequence"),
        F.max("stop_sequence").alias("max_stop_sequence"),
        F.count(F.lit(1)).alias("stops_seen"),
    )
    return runs.join(totals.select("trip_id", "total_stops"), "trip_id", "left").select(
        "trip_id",
        "service_date",
        "route_id",
        "first_seen",
        "last_seen",
        "min_stop_sequence",
        "max_stop_sequence",
        "stops_seen",
        F.col("total_stops").cast("int").alias("total_stops"),
        F.when(
            F.col("total_stops") != 0,
            F.try_divide(F.col("max_stop_sequence").cast("double"),
                         F.col("total_stops").cast("double")),
        ).alias("completion"),
    )
