"""Vehicle positions: scope, deduplication, incremental insert, retention, quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghostwatch.functions.columns import as_instant, instant_lit, utc_date
from ghostwatch.operators.routes import in_scope
from ghostwatch.schemas import POSITION_COLUMNS, POSITION_KEY

KEEP = dt.timedelta(hours=6)


def enrich_vehicle_reports(reports: DataFrame, dimension: DataFrame) -> DataFrame:
    """In-scope vehicle reports with operator and spine; unset ids read as '', coordinates as 0.0.

    Coordinates are not validated. ``feed_pos`` is kept as the tie-break.
    """
    return in_scope(reports, dimension).select(
        F.coalesce("vehicle_id", F.lit("")).alias("vehicle_id"),
        "collected_at",
        F.coalesce("trip_id", F.lit("")).alias("trip_id"),
        "route_id",
        "operator",
        "spine",
        F.coalesce("latitude", F.lit(0.0)).cast("double").alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).cast("double").alias("longitude"),
        "feed_pos",
    )


def dedup_positions(enriched: DataFrame) -> DataFrame:
    """One row per (vehicle_id, collected_at): the report with the lowest feed_pos wins.

    Vehicles with no id therefore collapse to one row per poll, as the keyed
    store does. Partial aggregation runs before the shuffle.
    """
    values = F.struct(*[c for c in POSITION_COLUMNS if c not in POSITION_KEY])
    return (
        enriched.groupBy(*POSITION_KEY)
        .agg(F.min_by(values, "feed_pos").alias("v"))
        .select(*POSITION_KEY, "v.*")
        .select(*POSITION_COLUMNS)
    )


def insert_new_positions(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose (vehicle_id, collected_at) is not stored yet; stored rows never change."""
    return candidates.join(stored.select(*POSITION_KEY), POSITION_KEY, "left_anti")


def retain_positions(positions: DataFrame, as_of, keep: dt.timedelta = KEEP) -> DataFrame:
    """Positions with ``as_of - keep < collected_at <= as_of``.

    On a table partitioned by poll_date and poll_hour, the matching partition
    filter is added too, so older hourly partitions are not even listed.
    """
    at = as_instant(as_of)
    lower = at - keep
    cond = (F.col("collected_at") > instant_lit(lower)) & (F.col("collected_at") <= instant_lit(at))
    if "poll_date" in positions.columns:
        cond = cond & F.col("poll_date").between(F.lit(lower.date()), F.lit(at.date()))
    return positions.filter(cond)


def position_quality(reports: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily data-quality counts of the raw vehicle feed per operator (null for unlisted routes).

    Rows equal in (collected_at, feed_pos) are exact repeats. A conflicting key
    is a (vehicle_id, collected_at) pair with a non-null vehicle id and two or
    more distinct rows.
    """
    dim = dimension.select("route_id", "operator")
    base = reports.join(dim, "route_id", "left").select(
        "operator",
        utc_date("collected_at").alias("poll_date"),
        "vehicle_id",
        "collected_at",
        "feed_pos",
        (F.col("vehicle_id").isNull() | (F.col("vehicle_id") == "")).cast("long").alias("no_id"),
        (F.col("latitude").isNull() | F.col("longitude").isNull()).cast("long").alias("no_xy"),
        ((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)).cast("long").alias("zero_xy"),
    )
    per_row = base.groupBy("operator", "poll_date", "vehicle_id", "collected_at", "feed_pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("no_id").alias("no_id"),
        F.max("no_xy").alias("no_xy"),
        F.coalesce(F.max("zero_xy"), F.lit(0)).alias("zero_xy"),
    )
    per_key = per_row.groupBy("operator", "poll_date", "vehicle_id", "collected_at").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("n") * F.col("no_id")).alias("no_id"),
        F.sum(F.col("n") * F.col("no_xy")).alias("no_xy"),
        F.sum(F.col("n") * F.col("zero_xy")).alias("zero_xy"),
    )
    return per_key.groupBy("operator", "poll_date").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
        F.sum("no_id").cast("long").alias("missing_vehicle"),
        F.sum("no_xy").cast("long").alias("missing_coords"),
        F.sum("zero_xy").cast("long").alias("zero_coords"),
        F.count(
            F.when(F.col("vehicle_id").isNotNull() & (F.col("distinct_rows") >= 2), 1)
        ).cast("long").alias("conflicting_keys"),
    )


def vehicle_trip_assignment(positions: DataFrame) -> DataFrame:
    """Vehicles serving each trip per UTC day, with ids sorted by code point."""
    pairs = (
        positions.filter((F.col("vehicle_id") != "") & (F.col("trip_id") != ""))
        .withColumn("poll_date", utc_date("collected_at"))
        .groupBy("trip_id", "poll_date", "vehicle_id")
        .agg(
            F.min("collected_at").alias("first_at"),
            F.max("collected_at").alias("last_at"),
            F.count(F.lit(1)).alias("positions"),
        )
    )
    return pairs.groupBy("trip_id", "poll_date").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.array_sort(F.collect_list("vehicle_id")).alias("vehicle_ids"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("positions").cast("long").alias("positions"),
    )


def distinct_vehicles_approx(positions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per operator and UTC day."""
    return (
        positions.filter(F.col("vehicle_id") != "")
        .withColumn("poll_date", utc_date("collected_at"))
        .groupBy("operator", "poll_date")
        .agg(
            F.approx_count_distinct("vehicle_id", rsd).alias("vehicles_approx"),
            F.count(F.lit(1)).alias("positions"),
        )
    )


def position_staleness(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Polls per vehicle and UTC day at which its position had not changed, to spot frozen vehicles.

    Only reports with a vehicle id and real coordinates on listed routes
    count, the first in feed order for each poll.
    """
    usable = reports.filter(
        (F.col("vehicle_id") != "") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    ).join(routes.select("route_id"), "route_id", "left_semi")
    day = ["vehicle_id", "poll_date"]
    places = usable.groupBy("vehicle_id", utc_date("collected_at").alias("poll_date"), "collected_at").agg(
        F.min_by(F.struct("latitude", "longitude"), "feed_pos").alias("place")
    )
    in_order = Window.partitionBy(*day).orderBy("collected_at")
    moved = places.withColumn("moved", F.coalesce(F.col("place") != F.lag("place").over(in_order), F.lit(True)))
    stops = moved.withColumn("stop", F.count_if("moved").over(in_order)).groupBy(*day, "stop").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.unix_micros(F.max("collected_at")) - F.unix_micros(F.min("collected_at"))) / 60e6).alias("minutes"),
    )
    return stops.groupBy(*day).agg(
        F.sum("n").alias("polls"),
        F.sum(F.col("n") - 1).alias("unchanged_polls"),
        (100.0 * F.sum(F.col("n") - 1) / F.sum("n")).alias("unchanged_pct"),
        F.max("minutes").alias("longest_still_minutes"),
    )
