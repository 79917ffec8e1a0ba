"""Fixed schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

STOP_UPDATES = T.StructType(
    [
        T.StructField("collected_at", T.TimestampType(), False),
        T.StructField("feed_pos", T.LongType(), False),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction_id", T.IntegerType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
        T.StructField("arrival_time", T.LongType()),
        T.StructField("departure_time", T.LongType()),
        T.StructField("arrival_delay", T.IntegerType()),
        T.StructField("departure_delay", T.IntegerType()),
    ]
)

VEHICLE_REPORTS = T.StructType(
    [
        T.StructField("collected_at", T.TimestampType(), False),
        T.StructField("feed_pos", T.LongType(), False),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Listing of landed snapshot files, as Spark's binaryFile source gives it.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType()),
    ]
)

OBSERVATION_KEY = ["trip_id", "stop_id", "stop_sequence", "service_date"]

TRIP_OBSERVATIONS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("direction_id", T.IntegerType()),
        T.StructField("scheduled_arrival_secs", T.LongType()),
        T.StructField("actual_arrival_secs", T.LongType()),
        T.StructField("actual_departure_secs", T.LongType()),
        T.StructField("reported_delay_seconds", T.IntegerType()),
        T.StructField("spine", T.StringType()),
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("last_seen_at", T.TimestampType()),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in TRIP_OBSERVATIONS.fields]

POSITION_KEY = ["vehicle_id", "collected_at"]
VEHICLE_POSITIONS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("spine", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
POSITION_COLUMNS = [f.name for f in VEHICLE_POSITIONS.fields]

GHOST_CANDIDATES = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("spine", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("last_stop_sequence", T.IntegerType()),
        T.StructField("expected_total_stops", T.IntegerType()),
        T.StructField("confirmed_ghost", T.BooleanType()),
    ]
)
GHOST_COLUMNS = [f.name for f in GHOST_CANDIDATES.fields]

KPI_REPORTS = T.StructType(
    [
        T.StructField("report_date", T.StringType()),
        T.StructField("comparison_period", T.StringType()),
        T.StructField("nrd_phase", T.StringType()),
        T.StructField("spine", T.StringType()),
        T.StructField("launch_date", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value_2019_baseline", T.DecimalType(10, 2)),
        T.StructField("value_current", T.DecimalType(10, 2)),
    ]
)
KPI_KEY = ["report_date", "nrd_phase", "metric"]
