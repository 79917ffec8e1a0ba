"""Reliability reports over observations and the ghost history.

All reports are aggregates with partial (map-side) aggregation; joins are
between aggregated results or against the bounded route and stop
dimensions, so no report shuffles raw sightings more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghostwatch.functions.columns import (
    DEFAULT_PERIODS,
    DUBLIN,
    as_instant,
    gtfs_clock_seconds,
    instant_lit,
    local_date,
    local_hour,
    local_weekday,
    rush_period,
    utc_date,
)
from ghostwatch.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY

LATE_SECONDS = 300


def _with_delay(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("reported_delay_seconds").isNotNull())


def _delay_min():
    return (F.avg("reported_delay_seconds") / 60.0).alias("avg_delay_min")


def _runs():
    return F.count_distinct("trip_id", "service_date").alias("runs")


def rush_hour_delay(obs: DataFrame, tz: str = DUBLIN, periods=DEFAULT_PERIODS) -> DataFrame:
    """Mean reported delay in minutes per operator and rush period of first sight (local time)."""
    return (
        _with_delay(obs)
        .withColumn("period", rush_period("first_seen_at", tz, periods))
        .filter(F.col("period").isNotNull())
        .groupBy("operator", "period")
        .agg(F.count(F.lit(1)).alias("n"), _delay_min())
    )


def operator_delay_gap(rush: DataFrame, subject: str, base: str) -> DataFrame:
    """How much worse ``subject``'s rush delay is than ``base``'s, per period, in percent."""
    wide = rush.groupBy("period").agg(
        F.max(F.when(F.col("operator") == subject, F.col("avg_delay_min"))).alias("subject_avg_min"),
        F.max(F.when(F.col("operator") == base, F.col("avg_delay_min"))).alias("base_avg_min"),
    )
    return wide.filter(
        F.col("subject_avg_min").isNotNull() & F.col("base_avg_min").isNotNull()
    ).select(
        "period",
        "subject_avg_min",
        "base_avg_min",
        F.when(
            F.col("base_avg_min") != 0,
            100.0 * (F.col("subject_avg_min") / F.col("base_avg_min") - 1.0),
        ).alias("gap_pct"),
    )


def _completion_pct():
    return F.avg(
        100.0 * F.col("last_stop_sequence") / F.nullif(F.col("expected_total_stops"), F.lit(0))
    ).alias("avg_pct")


def ghost_completion(ghosts: DataFrame) -> DataFrame:
    """Mean share of the journey completed at disappearance, per operator and spine."""
    return ghosts.groupBy("operator", "spine").agg(F.count(F.lit(1)).alias("n"), _completion_pct())


def ghost_time_of_day(ghosts: DataFrame, tz: str = DUBLIN) -> DataFrame:
    """Ghosts and mean completion per operator and local hour of first sight."""
    return (
        ghosts.withColumn("hour", local_hour("first_seen", tz).cast("int"))
        .groupBy("operator", "hour")
        .agg(F.count(F.lit(1)).alias("n"), _completion_pct())
    )


def ghosts_per_route(ghosts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Ghost count per listed route, zero where a route has none."""
    counts = ghosts.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"))
    return dimension.select("route_id", "operator", "spine").join(counts, "route_id", "left").select(
        "route_id", "operator", "spine", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def legacy_ghost_ratio(ghosts: DataFrame, dimension: DataFrame, subject: str, base: str) -> DataFrame:
    """Ratio of two operators' ghosts per legacy route (a like-for-like comparison)."""
    per_route = ghosts_per_route(ghosts, dimension.filter(F.col("is_legacy")))
    rates = per_route.groupBy("operator").agg(
        (F.sum("n") / F.count(F.lit(1))).alias("rate")
    )
    one = rates.agg(
        F.max(F.when(F.col("operator") == subject, F.col("rate"))).alias("subject_rate"),
        F.max(F.when(F.col("operator") == base, F.col("rate"))).alias("base_rate"),
    )
    return one.select(
        F.col("subject_rate").cast("double"),
        F.col("base_rate").cast("double"),
        F.when(F.col("base_rate") != 0, F.col("subject_rate") / F.col("base_rate"))
        .cast("double")
        .alias("ratio"),
    )


def ghost_share_of_trips(ghosts: DataFrame, obs: DataFrame) -> DataFrame:
    """Ghosts as a share of distinct trip ids per operator (biased by trip id reuse)."""
    trips = obs.groupBy("operator").agg(F.count_distinct("trip_id").alias("trips"))
    flagged = ghosts.groupBy("operator").agg(F.count(F.lit(1)).alias("ghosts"))
    return trips.join(flagged, "operator", "left").select(
        "operator",
        "trips",
        F.coalesce("ghosts", F.lit(0)).cast("long").alias("ghosts"),
        (100.0 * F.coalesce("ghosts", F.lit(0)) / F.col("trips")).alias("ghost_pct"),
    )


def trip_id_reuse(obs: DataFrame) -> DataFrame:
    """Share of each day's trip ids the same operator also used the day before.

    Null where the operator has no observation on the previous date.
    """
    ids = obs.select("operator", "service_date", "trip_id").distinct()
    previous = ids.select(
        "operator",
        F.date_add("service_date", 1).alias("service_date"),
        "trip_id",
        F.lit(1).alias("seen_before"),
    )
    days_before = ids.select("operator", F.date_add("service_date", 1).alias("service_date")).distinct()
    days_before = days_before.withColumn("has_previous", F.lit(True))
    per_day = (
        ids.join(previous, ["operator", "service_date", "trip_id"], "left")
        .groupBy("operator", "service_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("seen_before").alias("reused"),
        )
    )
    return per_day.join(days_before, ["operator", "service_date"], "left").select(
        "operator",
        "service_date",
        "trips",
        F.when(F.col("has_previous"), F.col("reused")).alias("reused"),
        F.when(F.col("has_previous"), 100.0 * F.col("reused") / F.col("trips")).alias("reuse_pct"),
    )


def field_null_rate(df: DataFrame, columns=None) -> DataFrame:
    """Share of nulls in each column, in one pass over the table."""
    columns = list(columns or OBSERVATION_COLUMNS)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
          for i, c in enumerate(columns)]
    )
    return counts.select("_rows", F.explode(cells).alias("c")).select(
        "c.column_name",
        F.col("_rows").alias("rows"),
        F.col("c.nulls").alias("nulls"),
        F.when(F.col("_rows") > 0, 100.0 * F.col("c.nulls") / F.col("_rows")).alias("null_pct"),
    )


def coverage_summary(obs: DataFrame) -> DataFrame:
    """Observations, routes, trips and the span of dates and sightings per operator."""
    return obs.groupBy("operator").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("trip_id").alias("trips"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
        F.min("first_seen_at").alias("first_seen"),
        F.max("last_seen_at").alias("last_seen"),
    )


def delay_significance(
    obs: DataFrame,
    subject: str,
    base: str,
    min_n: int = 30,
    tz: str = DUBLIN,
    periods=DEFAULT_PERIODS,
) -> DataFrame:
    """Welch's t-test of two operators' rush delays on per-run mean delays.

    Stops of one run are correlated, so the sample unit is the run
    (operator, trip, service date, period). t and dof are null when either
    sample has fewer than ``min_n`` runs or both variances are 0.
    """
    runs = (
        _with_delay(obs)
        .withColumn("period", rush_period("first_seen_at", tz, periods))
        .filter(F.col("period").isNotNull() & F.col("operator").isin(subject, base))
        .groupBy("operator", "trip_id", "service_date", "period")
        .agg((F.avg("reported_delay_seconds") / 60.0).alias("v"))
    )
    stats = runs.groupBy("period").agg(
        *[
            agg(F.when(F.col("operator") == op, F.col("v"))).alias(f"{name}_{tag}")
            for op, tag in ((subject, "s"), (base, "b"))
            for name, agg in (("n", F.count), ("m", F.avg), ("v", F.var_samp))
        ]
    )
    a = F.col("v_s") / F.col("n_s")
    b = F.col("v_b") / F.col("n_b")
    ok = (
        (F.col("n_s") >= min_n)
        & (F.col("n_b") >= min_n)
        & ~((F.col("v_s") == 0) & (F.col("v_b") == 0))
    )
    return stats.filter((F.col("n_s") > 0) & (F.col("n_b") > 0)).select(
        "period",
        F.col("n_s").alias("n_subject"),
        F.col("n_b").alias("n_base"),
        (F.col("m_s") - F.col("m_b")).alias("diff_min"),
        F.when(ok, (F.col("m_s") - F.col("m_b")) / F.sqrt(a + b)).alias("t"),
        F.when(
            ok,
            (a + b) * (a + b)
            / (a * a / (F.col("n_s") - 1) + b * b / (F.col("n_b") - 1)),
        ).alias("dof"),
    )


def study_period_delay(
    obs: DataFrame, start: dt.date, end: dt.date, tz: str = DUBLIN, weekdays_only: bool = True
) -> DataFrame:
    """Legacy routes only, local first-sight date in [start, end], optionally weekdays only."""
    day = local_date("first_seen_at", tz)
    cond = (F.col("spine") == "legacy") & day.between(F.lit(start), F.lit(end))
    if weekdays_only:
        cond = cond & (local_weekday("first_seen_at", tz) < 5)
    return (
        _with_delay(obs)
        .filter(cond)
        .groupBy("operator")
        .agg(F.count(F.lit(1)).alias("n"), _runs(), _delay_min())
    )


def delay_by_stop_sequence(obs: DataFrame) -> DataFrame:
    """Mean reported delay per operator and stop sequence, with the runs behind it."""
    return (
        _with_delay(obs)
        .groupBy("operator", "stop_sequence")
        .agg(F.count(F.lit(1)).alias("n"), _delay_min(), _runs())
    )


def delay_quantiles_approx(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of reported delay per operator and spine.

    Greenwald-Khanna summaries merge map-side, so each group costs a bounded
    sketch instead of a sort of all its values. Rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("reported_delay_seconds", [0.5, 0.9], accuracy)
    return (
        _with_delay(obs)
        .groupBy("operator", "spine")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "operator",
            "spine",
            "n",
            F.col("q")[0].cast("int").alias("p50_delay_s"),
            F.col("q")[1].cast("int").alias("p90_delay_s"),
        )
    )


def split_service_date_trips(obs: DataFrame) -> DataFrame:
    """Trips whose rows fall on two service dates within one UTC poll date."""
    return (
        obs.withColumn("poll_date", utc_date("first_seen_at"))
        .groupBy("trip_id", "poll_date")
        .agg(
            F.count_distinct("service_date").alias("service_dates"),
            F.min("service_date").alias("earliest_date"),
            F.max("service_date").alias("latest_date"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("service_dates") > 1)
    )


def stop_delay_hotspots(obs: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean reported delay per listed stop, with its name and position."""
    per_stop = (
        _with_delay(obs)
        .groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("route_id").alias("routes"),
            _delay_min(),
            F.max("reported_delay_seconds").alias("max_delay_s"),
        )
    )
    listed = stops.select("stop_id", "stop_name", "stop_lat", "stop_lon")
    return per_stop.join(listed, "stop_id").select(
        "stop_id", "stop_name", "stop_lat", "stop_lon", "n", "routes", "avg_delay_min",
        "max_delay_s",
    )


def timetable_delay_check(obs: DataFrame, stop_times: DataFrame, tz: str = DUBLIN) -> DataFrame:
    """Offset of predicted feed times from the static timetable, beside the reported delay.

    The timetable instant is local noon of the service date minus 12 hours
    plus the scheduled arrival ('H:MM:SS', may exceed 24 hours); a pair listed
    more than once takes its smallest arrival.
    """
    planned = stop_times.groupBy("trip_id", "stop_sequence").agg(
        F.min(gtfs_clock_seconds("arrival_time")).alias("arrival_secs")
    )
    d = F.col("service_date")
    noon = F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(12), F.lit(0), F.lit(0), F.lit(tz)
    )
    instant = F.unix_seconds(noon) - F.lit(12 * 3600) + F.col("arrival_secs")
    matched = (
        obs.filter(F.col("scheduled_arrival_secs").isNotNull())
        .join(planned, ["trip_id", "stop_sequence"])
        .withColumn("offset", F.col("scheduled_arrival_secs") - instant)
    )
    return matched.groupBy("operator").agg(
        F.count(F.lit(1)).alias("matched"),
        (F.avg("offset") / 60.0).alias("avg_offset_min"),
        F.count("reported_delay_seconds").alias("with_delay"),
        (F.avg("reported_delay_seconds") / 60.0).alias("avg_reported_min"),
    )


def operator_daily_summary(obs: DataFrame, ghosts_per_day: DataFrame) -> DataFrame:
    """Observations, runs, routes, mean delay and ghosts per operator and service date."""
    daily = obs.groupBy("operator", "service_date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("trip_id").alias("runs"),
        F.count_distinct("route_id").alias("routes"),
        _delay_min(),
    )
    flagged = ghosts_per_day.groupBy("operator", "service_date").agg(
        F.count(F.lit(1)).alias("ghosts")
    )
    return daily.join(flagged, ["operator", "service_date"], "left").select(
        "operator", "service_date", "observations", "runs", "routes", "avg_delay_min",
        F.coalesce("ghosts", F.lit(0)).cast("long").alias("ghosts"),
    )


def route_reliability_scorecard(
    obs: DataFrame, ghosts_per_day: DataFrame, dimension: DataFrame, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """One row per listed route: runs, delay level, share of late stops, ghosts per 100 runs."""
    delay = F.col("reported_delay_seconds")
    per_route = obs.groupBy("route_id").agg(
        _runs(),
        F.count(delay).alias("delay_n"),
        _delay_min(),
        F.count(F.when(delay > late_seconds, 1)).alias("late_n"),
    )
    flagged = ghosts_per_day.groupBy("route_id").agg(F.count(F.lit(1)).alias("ghosts"))
    runs = F.coalesce("runs", F.lit(0))
    ghosts = F.coalesce("ghosts", F.lit(0))
    delay_n = F.coalesce("delay_n", F.lit(0))
    return (
        dimension.select("route_id")
        .join(per_route, "route_id", "left")
        .join(flagged, "route_id", "left")
        .select(
            "route_id",
            runs.cast("long").alias("runs"),
            delay_n.cast("long").alias("delay_n"),
            "avg_delay_min",
            F.when(delay_n > 0, 100.0 * F.col("late_n") / delay_n).alias("late_pct"),
            ghosts.cast("long").alias("ghosts"),
            F.when(runs > 0, 100.0 * ghosts / runs).alias("ghosts_per_100_runs"),
        )
    )


def ghost_recurrence(ghosts_per_day: DataFrame) -> DataFrame:
    """Trip ids flagged on more than one service day."""
    return (
        ghosts_per_day.groupBy("trip_id")
        .agg(
            F.count_distinct("service_date").alias("days"),
            F.count(F.lit(1)).alias("_rows"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            F.min("route_id").alias("route_id"),
            F.max("operator").alias("operator"),
        )
        .filter(F.col("_rows") >= 2)
        .drop("_rows")
    )


def ghost_vehicle_crosscheck(
    ghosts: DataFrame, vehicle_reports: DataFrame, as_of, lookback: dt.timedelta = dt.timedelta(hours=3)
) -> DataFrame:
    """Did the vehicle feed still show each ghost's trip after it vanished from the trip feed?

    Ghosts were first seen within ``lookback`` of ``as_of``, so only vehicle
    reports from that window are scanned (the filter reaches the Parquet
    reader). Exact repeated reports count once.
    """
    at = as_instant(as_of)
    g = ghosts.select("trip_id", "last_seen")
    recent = vehicle_reports.filter(
        (F.col("collected_at") <= instant_lit(at)) & (F.col("collected_at") > instant_lit(at - lookback))
    ).select("trip_id", "collected_at", "feed_pos")
    later = (
        recent.join(g, "trip_id")
        .filter(F.col("collected_at") > F.col("last_seen"))
        .groupBy("trip_id")
        .agg(
            F.count_distinct("collected_at", "feed_pos").alias("positions_after"),
            F.max("collected_at").alias("last_position_at"),
        )
    )
    return g.join(later, "trip_id", "left").select(
        "trip_id",
        "last_seen",
        F.coalesce("positions_after", F.lit(0)).cast("long").alias("positions_after"),
        "last_position_at",
        (F.coalesce("positions_after", F.lit(0)) > 0).alias("still_moving"),
    )


def on_time_correction(sightings: DataFrame) -> DataFrame:
    """Mean delays per operator as collected, and with a delay of 0 read as on time.

    ``sightings`` also carry the raw ``arrival_delay`` and ``departure_delay``.
    Both readings use the latest sighting of each observation.
    """
    order = F.struct("collected_at", "feed_pos")
    latest = F.struct(
        F.col("reported_delay_seconds").alias("collected"),
        F.coalesce("arrival_delay", "departure_delay").alias("corrected"),
    )
    observed = sightings.groupBy(*OBSERVATION_KEY).agg(
        F.min_by("operator", order).alias("operator"), F.max_by(latest, order).alias("delay")
    )
    return observed.groupBy("operator").agg(
        F.count("delay.collected").alias("n"),
        (F.avg("delay.collected") / 60).alias("avg_delay_min"),
        F.count("delay.corrected").alias("corrected_n"),
        (F.avg("delay.corrected") / 60).alias("corrected_avg_delay_min"),
        F.count_if(F.col("delay.corrected") == 0).alias("on_time"),
    )
