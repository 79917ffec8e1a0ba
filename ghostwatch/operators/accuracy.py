"""How well what passengers were told matches what was measured.

Two kinds of promise are checked: the delays that stops show some minutes
ahead, and the punctuality and lost kilometres that reports publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghostwatch.functions.columns import month_start
from ghostwatch.operators.kpis import CONTROL, LOST_KM, PHASE_PREFIX, conform
from ghostwatch.operators.silence import MAX_FIRST_STOP

PUNCTUALITY = "punctuality_pct"
LATE_SECONDS = 300


def prediction_accuracy(sightings: DataFrame, sessions: DataFrame, silent: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mean error of the delays shown for a stop, by operator and whole minutes before the last one shown.

    The last delay of a stop within a session counts as what happened; a stop
    whose last sighting has none drops out. Sessions in ``silent`` are left
    out, since a vanished bus never arrived. Where one poll shows a stop
    twice, the later feed position counts.
    """
    arrived = (
        sessions.join(silent.select("trip_id", "session_start"), ["trip_id", "session_start"], "left_anti")
        .join(dimension.select("route_id", "operator"), "route_id")
        .select("trip_id", "session_start", "session_end", "operator")
    )
    shown = sightings.groupBy("trip_id", "stop_id", "stop_sequence", "collected_at").agg(
        F.max_by("reported_delay_seconds", "feed_pos").alias("delay")
    )
    inside = F.col("collected_at").between(F.col("session_start"), F.col("session_end"))
    stop = Window.partitionBy("trip_id", "session_start", "stop_id", "stop_sequence").orderBy(F.desc("collected_at"))
    placed = shown.join(arrived, "trip_id").filter(inside).select(
        "operator", "collected_at", "delay",
        F.first("delay").over(stop).alias("final"),
        F.first("collected_at").over(stop).alias("last_at"),
    )
    ahead = (F.unix_micros("last_at") - F.unix_micros("collected_at")) / 60e6
    error = F.col("final") - F.col("delay")
    return (
        placed.filter((F.col("collected_at") < F.col("last_at")) & error.isNotNull())
        .groupBy("operator", F.floor(ahead + 0.5).cast("int").alias("minutes_ahead"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            (F.avg(error) / 60).alias("avg_error_min"),
            (F.avg(F.abs(error)) / 60).alias("avg_abs_error_min"),
        )
    )


def published_vs_measured(
    kpis: DataFrame, observations: DataFrame, sessions: DataFrame, silent: DataFrame, totals: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Published punctuality and lost kilometres per rollout phase beside what was measured on its routes.

    The latest report counts. A phase is measured on the routes of the spine
    that its label begins with, routes outside the redesign on legacy ones.
    Late stops are more than five minutes behind; ``vanished_pct`` is the share
    of trips first seen near the origin that fell silent. Nothing measured
    gives 0 trips and null shares.
    """
    rows = conform(kpis).withColumn("month", month_start("report_date"))
    latest = rows.agg(F.max("month").alias("month"))
    phase = F.col("nrd_phase")

    def value(metric: str):
        return F.max(F.when(F.col("metric") == metric, F.col("value_current")))

    published = (
        rows.join(F.broadcast(latest), "month", "left_semi")  # one row
        .filter(phase.startswith(PHASE_PREFIX) | (phase == CONTROL))
        .groupBy("nrd_phase", "spine")
        .agg(value(PUNCTUALITY).alias("published_punctuality_pct"), value(LOST_KM).alias("published_lost_km_pct"))
        .withColumn("routes", F.when(phase == CONTROL, "legacy").otherwise(F.substring_index("spine", "-", 1)))
    )
    delay = F.col("reported_delay_seconds")
    late = observations.groupBy(F.col("spine").alias("routes")).agg(
        (100.0 * F.count_if(delay > LATE_SECONDS) / F.nullif(F.count(delay), F.lit(0))).alias("late_pct")
    )
    gone = silent.select("trip_id", "session_start", F.lit(1).alias("gone"))
    vanished = (
        sessions.filter(F.col("min_stop_sequence") <= MAX_FIRST_STOP)
        .join(totals.filter(F.col("total_stops") > 0), "trip_id", "left_semi")
        .join(gone, ["trip_id", "session_start"], "left")
        .join(dimension.select("route_id", F.col("spine").alias("routes")), "route_id")
        .groupBy("routes").agg(F.count(F.lit(1)).alias("trips"), F.count("gone").alias("gone"))
    )
    return published.join(late, "routes", "left").join(vanished, "routes", "left").select(
        "nrd_phase", "spine", "published_punctuality_pct", "published_lost_km_pct", "late_pct",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), (100.0 * F.col("gone") / F.col("trips")).alias("vanished_pct"),
    )
