"""Feed health: what each poll delivered, polling gaps, scope gaps, heavy routes.

Every report here aggregates to a bounded key (a poll instant, a route id)
with map-side partial aggregation, so the shuffle is tiny however large the
feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghostwatch.functions.columns import utc_date, zero_as_null
from ghostwatch.operators.routes import out_of_scope

TRIP_FEED = "trip_updates"
VEHICLE_FEED = "vehicle_positions"
POLL_SECONDS = 60
GAP_SECONDS = 90


def _listed(df: DataFrame, routes: DataFrame) -> DataFrame:
    return df.join(routes.select("route_id"), "route_id", "left_semi")


def _distinct_rows(df: DataFrame) -> DataFrame:
    # Rows equal in (collected_at, feed_pos) are copies of one poll landed twice.
    return df.dropDuplicates(["collected_at", "feed_pos"])


def run_counts(stop_updates: DataFrame, vehicle_reports: DataFrame, routes: DataFrame) -> DataFrame:
    """In-scope rows submitted per feed and poll, before key conflicts; repeats once."""
    def per_poll(df, feed):
        return (
            _listed(df.select("collected_at", "feed_pos", "route_id"), routes)
            .groupBy("collected_at")
            .agg(F.count_distinct("feed_pos").alias("rows"))
            .select(F.lit(feed).alias("feed"), "collected_at", "rows")
        )

    return per_poll(stop_updates, TRIP_FEED).unionByName(per_poll(vehicle_reports, VEHICLE_FEED))


def outage_gaps(
    stop_updates: DataFrame,
    vehicle_reports: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Consecutive poll instants more than ``gap_seconds`` apart, per feed.

    The window runs over distinct poll instants only (one per minute per
    feed), never over feed rows.
    """
    polls = (
        stop_updates.select(F.lit(TRIP_FEED).alias("feed"), "collected_at")
        .unionByName(vehicle_reports.select(F.lit(VEHICLE_FEED).alias("feed"), "collected_at"))
        .distinct()
    )
    w = Window.partitionBy("feed").orderBy("collected_at")
    pairs = polls.select(
        "feed",
        F.col("collected_at").alias("gap_start"),
        F.lead("collected_at").over(w).alias("gap_end"),
    ).filter(F.col("gap_end").isNotNull())
    secs = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1e6
    return pairs.select(
        "feed", "gap_start", "gap_end", secs.alias("gap_seconds")
    ).filter(F.col("gap_seconds") > gap_seconds).withColumn(
        "missing_polls", (F.round(F.col("gap_seconds") / poll_seconds) - 1).cast("int")
    )


def content_age(headers: DataFrame) -> DataFrame:
    """How old each feed's content was when polled, and how often it had not been refreshed, per UTC day.

    A header time of null or 0 is unset. A poll is unrefreshed if its header
    time equals that of the feed's previous poll with a set one. The window
    runs over one row per feed and poll, never over feed rows.
    """
    polls = headers.select("feed", "collected_at", zero_as_null("header_timestamp").alias("built")).distinct()
    earlier = Window.partitionBy("feed").orderBy("collected_at").rowsBetween(Window.unboundedPreceding, -1)
    age = F.unix_micros("collected_at") / 1e6 - F.col("built")
    return (
        polls.withColumn("before", F.last("built", ignorenulls=True).over(earlier))
        .groupBy("feed", utc_date("collected_at").alias("poll_date"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(F.col("built").isNull()).alias("unset_headers"),
            F.avg(age).alias("avg_age_seconds"),
            F.max(age).alias("max_age_seconds"),
            F.count_if(F.col("built") == F.col("before")).alias("unrefreshed_polls"),
        )
    )


def unlisted_routes(stop_updates: DataFrame, vehicle_reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Route ids outside the route list, per feed, with volumes and a near match.

    ``trimmed_match`` is the listed route equal to the id after trimming white
    space and ignoring case, so malformed ids can be told from unknown routes.
    """
    def per_route(df, feed):
        rows = _distinct_rows(out_of_scope(df.select("collected_at", "feed_pos", "route_id", "trip_id"),
                                           routes))
        return rows.groupBy("route_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("trip_id").alias("trips"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
        ).withColumn("feed", F.lit(feed))

    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    near = routes.groupBy(norm(F.col("route_id")).alias("_norm")).agg(
        F.min("route_id").alias("trimmed_match")
    )
    found = per_route(stop_updates, TRIP_FEED).unionByName(per_route(vehicle_reports, VEHICLE_FEED))
    return found.join(near, norm(found["route_id"]) == near["_norm"], "left").select(
        "feed", "route_id", "rows", "trips", "first_seen", "last_seen", "trimmed_match"
    )


def route_volumes(stop_updates: DataFrame, routes: DataFrame, distinct_rows: bool) -> DataFrame:
    """Stop-update rows per listed route (exact repeats once if ``distinct_rows``)."""
    df = _listed(stop_updates.select("collected_at", "feed_pos", "route_id"), routes)
    if distinct_rows:
        df = _distinct_rows(df)
    return df.groupBy("route_id").agg(F.count(F.lit(1)).alias("rows"))


def busiest_routes(stop_updates: DataFrame, routes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listed routes with the most distinct stop updates, with their share."""
    counts = route_volumes(stop_updates, routes, distinct_rows=True)
    total = F.sum("rows").over(Window.partitionBy())
    ranked = counts.select(
        "route_id",
        "rows",
        (100.0 * F.col("rows") / total).alias("share_pct"),
        F.row_number().over(Window.orderBy(F.desc("rows"), "route_id")).cast("int").alias("rank"),
    )
    return ranked.filter(F.col("rank") <= k).select("rank", "route_id", "rows", "share_pct")


def heavy_hitter_routes(stop_updates: DataFrame, routes: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Routes carrying at least ``min_share`` of the listed-route stop updates, repeats included.

    Route ids form a bounded key, so a grouped count with map-side combining
    is a single pass whose shuffle holds one row per route and task; its
    counts are exact.
    """
    counts = route_volumes(stop_updates, routes, distinct_rows=False)
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "route_id",
        F.col("rows").alias("rows_approx"),
        (100.0 * F.col("rows") / total).alias("share_pct"),
        (F.col("rows") >= F.lit(min_share) * total).alias("_heavy"),
    ).filter("_heavy").drop("_heavy")


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot files landed more than once with identical bytes.

    Files are grouped by length and SHA-256 of their content, so only the
    digest is shuffled, never the payload. Empty files are never grouped.
    """
    from ghostwatch.functions.columns import snapshot_feed, snapshot_instant

    digests = snapshots.filter(F.octet_length("content") > 0).select(
        "path", "length", F.sha2("content", 256).alias("digest")
    )
    groups = digests.groupBy("length", "digest").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") >= 2)
    return groups.select(
        "first_path",
        "copies",
        snapshot_feed("first_path").alias("feed"),
        snapshot_instant("first_path").alias("collected_at"),
    )
