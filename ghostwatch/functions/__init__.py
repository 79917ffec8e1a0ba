"""Column expressions built from Spark's own functions (no Python UDFs)."""

from ghostwatch.functions.columns import (
    ceil_to_grid_micros,
    first_present,
    gtfs_clock_seconds,
    local_date,
    local_hour,
    local_weekday,
    month_start,
    pct_change,
    pct_of,
    rush_period,
    service_date,
    snapshot_feed,
    snapshot_instant,
    utc_date,
    zero_as_null,
)

__all__ = [
    "ceil_to_grid_micros",
    "first_present",
    "gtfs_clock_seconds",
    "local_date",
    "local_hour",
    "local_weekday",
    "month_start",
    "pct_change",
    "pct_of",
    "rush_period",
    "service_date",
    "snapshot_feed",
    "snapshot_instant",
    "utc_date",
    "zero_as_null",
]
