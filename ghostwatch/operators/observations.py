"""Trip observations: the net effect of upserting stop sightings.

A *sighting* is one stop-time update in one poll. The observation table keeps
one row per ``(trip_id, stop_id, stop_sequence, service_date)``:

* first-sight columns (route_id, operator, spine, direction_id,
  scheduled_arrival_secs) from the earliest sighting by ``(collected_at, feed_pos)``;
* last-sight columns (actual_arrival_secs, actual_departure_secs,
  reported_delay_seconds) from the latest, nulls included;
* first_seen_at / last_seen_at as the min / max poll instant.

This is an aggregate, so it is order-free: loading polls one by one, in
batches, late or repeated, gives the same table. Rows are first reduced to
*partial states* that carry their ordering keys; merging partial states with
the same aggregate is associative and idempotent, which is what the streaming
and incremental upserts rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghostwatch.functions.columns import first_present, instant_lit, service_date, zero_as_null
from ghostwatch.operators.routes import in_scope
from ghostwatch.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY

FIRST_COLUMNS = ["route_id", "operator", "spine", "direction_id", "scheduled_arrival_secs"]
LAST_COLUMNS = ["actual_arrival_secs", "actual_departure_secs", "reported_delay_seconds"]

SIGHTING_COLUMNS = [
    "collected_at",
    "feed_pos",
    "trip_id",
    "route_id",
    "operator",
    "spine",
    "direction_id",
    "stop_id",
    "stop_sequence",
    "service_date",
    "scheduled_arrival_secs",
    "actual_arrival_secs",
    "actual_departure_secs",
    "reported_delay_seconds",
]


def enrich_stop_updates(updates: DataFrame, dimension: DataFrame, keep=()) -> DataFrame:
    """Sightings: in-scope stop updates with the derived observation columns.

    * scope: route_id exactly a listed route (broadcast join, which also adds
      operator and spine); ``keep`` names extra input columns to carry along;
    * unset trip_id / stop_id read as '', unset stop_sequence as 0;
    * direction 0 means unset;
    * event time: arrival time unless missing or 0, else departure time;
    * delay: the same rule on the two delays, negatives kept;
    * service date: UTC date of the event time minus 4 hours, else of the poll.
    """
    scoped = in_scope(updates, dimension)
    event_time = first_present("arrival_time", "departure_time")
    return scoped.select(
        *keep,
        "collected_at",
        "feed_pos",
        F.coalesce("trip_id", F.lit("")).alias("trip_id"),
        "route_id",
        "operator",
        "spine",
        zero_as_null("direction_id").cast("int").alias("direction_id"),
        F.coalesce("stop_id", F.lit("")).alias("stop_id"),
        F.coalesce("stop_sequence", F.lit(0)).cast("int").alias("stop_sequence"),
        service_date(event_time, "collected_at").alias("service_date"),
        event_time.cast("long").alias("scheduled_arrival_secs"),
        zero_as_null("arrival_time").cast("long").alias("actual_arrival_secs"),
        zero_as_null("departure_time").cast("long").alias("actual_departure_secs"),
        first_present("arrival_delay", "departure_delay").cast("int").alias(
            "reported_delay_seconds"
        ),
    )


def sighting_partials(sightings: DataFrame) -> DataFrame:
    """Turn sightings into partial states ordered by ``(collected_at, 1, feed_pos)``."""
    order = F.struct(
        F.col("collected_at").alias("t"), F.lit(1).alias("src"), F.col("feed_pos").alias("pos")
    )
    return sightings.select(
        *OBSERVATION_KEY,
        order.alias("first_ord"),
        F.struct(*FIRST_COLUMNS).alias("first_vals"),
        order.alias("last_ord"),
        F.struct(*LAST_COLUMNS).alias("last_vals"),
        F.col("collected_at").alias("first_seen_at"),
        F.col("collected_at").alias("last_seen_at"),
    )


def stored_partials(observations: DataFrame) -> DataFrame:
    """Stored observation rows as partial states.

    A stored row acts as a sighting seen first at its first_seen_at and last at
    its last_seen_at. On a tie it wins the first-sight columns and loses the
    last-sight ones to a real sighting (source rank 0 against 1).
    """
    return observations.select(
        *OBSERVATION_KEY,
        F.struct(
            F.col("first_seen_at").alias("t"), F.lit(0).alias("src"), F.lit(0).cast("long").alias("pos")
        ).alias("first_ord"),
        F.struct(*FIRST_COLUMNS).alias("first_vals"),
        F.struct(
            F.col("last_seen_at").alias("t"), F.lit(0).alias("src"), F.lit(0).cast("long").alias("pos")
        ).alias("last_ord"),
        F.struct(*LAST_COLUMNS).alias("last_vals"),
        "first_seen_at",
        "last_seen_at",
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial states per key. Associative, commutative and idempotent.

    Spark runs this as a partial aggregate before the shuffle, so repeated
    polls of one stop collapse map-side.
    """
    return partials.groupBy(*OBSERVATION_KEY).agg(
        F.min("first_ord").alias("first_ord"),
        F.min_by("first_vals", "first_ord").alias("first_vals"),
        F.max("last_ord").alias("last_ord"),
        F.max_by("last_vals", "last_ord").alias("last_vals"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def finish_partials(merged: DataFrame) -> DataFrame:
    """Flatten merged partial states into the 14 observation columns."""
    return merged.select(
        *OBSERVATION_KEY,
        "first_vals.route_id",
        "first_vals.operator",
        "first_vals.direction_id",
        "first_vals.scheduled_arrival_secs",
        "last_vals.actual_arrival_secs",
        "last_vals.actual_departure_secs",
        "last_vals.reported_delay_seconds",
        "first_vals.spine",
        "first_seen_at",
        "last_seen_at",
    ).select(*OBSERVATION_COLUMNS)


def reduce_sightings(sightings: DataFrame) -> DataFrame:
    """One partial state per key: ``merge_partials(sighting_partials(sightings))`` on narrow rows.

    The aggregate sorts its input, so the states are only put together inside
    it; rows that carried them would need three times the memory per task. It
    also runs after the shuffle only: a task that reads a file takes whole row
    groups, often a day of polls each, and would have to sort all of that.
    """
    order = F.struct(F.col("collected_at").alias("t"), F.lit(1).alias("src"), F.col("feed_pos").alias("pos"))
    return sightings.repartition(*OBSERVATION_KEY).groupBy(*OBSERVATION_KEY).agg(
        F.min(order).alias("first_ord"),
        F.min_by(F.struct(*FIRST_COLUMNS), order).alias("first_vals"),
        F.max(order).alias("last_ord"),
        F.max_by(F.struct(*LAST_COLUMNS), order).alias("last_vals"),
        F.min("collected_at").alias("first_seen_at"),
        F.max("collected_at").alias("last_seen_at"),
    )


def build_observations(sightings: DataFrame) -> DataFrame:
    """The observation table from sightings alone (an upsert into an empty table)."""
    return finish_partials(reduce_sightings(sightings))


def upsert_observations(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Merge sightings into a stored observation table.

    New keys are inserted; on a known key the first-sight columns stay and the
    last-sight columns are overwritten by a later sighting, even with nulls.
    Stored keys without sightings pass unchanged. Re-running with the same
    sightings changes nothing.
    """
    return finish_partials(
        merge_partials(stored_partials(stored).unionByName(sighting_partials(sightings)))
    )


def observation_versions(sightings: DataFrame) -> DataFrame:
    """Every state an observed stop went through, with the polls between which it held.

    A version starts with the first sighting and whenever a last-sight column
    differs from the poll before; values that come back later make a new one.
    ``valid_to`` is when the next version starts, null for the latest. Where
    one poll shows a stop twice, the later feed position counts. The versions
    valid at an instant are the observation table as it stood then.
    """
    # Partitioned by key once; every later step keeps that partitioning.
    polls = sightings.repartition(*OBSERVATION_KEY).groupBy(*OBSERVATION_KEY, "collected_at").agg(
        F.max_by(F.struct(*LAST_COLUMNS), "feed_pos").alias("state")
    )
    line = Window.partitionBy(*OBSERVATION_KEY).orderBy("collected_at")
    changed = F.lag("state").over(line).isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(line))
    numbered = polls.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(line))
    versions = numbered.groupBy(*OBSERVATION_KEY, "version").agg(
        F.min("collected_at").alias("valid_from"),
        F.max("collected_at").alias("last_confirmed_at"),
        F.first("state").alias("state"),
        F.count(F.lit(1)).alias("polls"),
    )
    following = F.lead("valid_from").over(Window.partitionBy(*OBSERVATION_KEY).orderBy("valid_from"))
    return versions.select(
        *OBSERVATION_KEY, "valid_from", following.alias("valid_to"), "last_confirmed_at", "state.*", "polls"
    )


def observations_as_of(sightings: DataFrame, as_of) -> DataFrame:
    """The observation table as it stood at ``as_of``: polls after it are cut first."""
    return build_observations(sightings.filter(F.col("collected_at") <= instant_lit(as_of)))
