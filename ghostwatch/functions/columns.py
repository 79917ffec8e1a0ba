"""Scalar column expressions.

All of them compile to JVM expressions inside whole-stage codegen. Dates of
instants are computed from epoch arithmetic, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
DUBLIN = "Europe/Dublin"

# Rush periods as [start hour, end hour) of local time.
DEFAULT_PERIODS = (("morning", 7, 10), ("evening", 16, 19))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_as_null(c) -> Column:
    """The feed writes 0 for an unset number; treat it as missing."""
    return F.nullif(_col(c), F.lit(0))


def first_present(first, second) -> Column:
    """The first value unless missing or 0, else the second unless missing or 0."""
    return F.coalesce(zero_as_null(first), zero_as_null(second))


def epoch_date(seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return epoch_date(F.unix_seconds(_col(ts)))


def service_date(event_seconds, collected_at, rollover_hours: int = 4) -> Column:
    """Service day of a stop event.

    With an event time, the UTC date of that time minus ``rollover_hours``
    (trips running past midnight stay on the day they started). Without one,
    the UTC date of the poll, with no rollover.
    """
    shifted = _col(event_seconds) - F.lit(rollover_hours * 3600)
    return F.coalesce(epoch_date(shifted), utc_date(collected_at))


def local_time(ts, tz: str = DUBLIN) -> Column:
    """Wall-clock time of an instant in ``tz`` as a zone-less timestamp.

    The instant is read in the session zone and converted from there, so the
    result does not depend on which zone the session uses.
    """
    return F.convert_timezone(None, F.lit(tz), _col(ts))


def local_hour(ts, tz: str = DUBLIN) -> Column:
    return F.hour(local_time(ts, tz))


def local_date(ts, tz: str = DUBLIN) -> Column:
    return F.to_date(local_time(ts, tz))


def local_weekday(ts, tz: str = DUBLIN) -> Column:
    """Day of week of the local date, 0 = Monday ... 6 = Sunday."""
    return F.weekday(local_date(ts, tz))


def rush_period(ts, tz: str = DUBLIN, periods=DEFAULT_PERIODS) -> Column:
    """Name of the rush period holding the local time of ``ts``, else null."""
    hour = local_hour(ts, tz)
    expr = None
    for name, start, end in periods:
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def ceil_to_grid_micros(ts, step_seconds: int) -> Column:
    """Smallest multiple of ``step_seconds`` since the epoch at or after ``ts``, in microseconds."""
    step = F.lit(step_seconds * 1_000_000)
    micros = F.unix_micros(_col(ts))
    return F.ceil(micros / step).cast("long") * step


def pct_change(base, current) -> Column:
    """``100 * (current - base) / base`` rounded half to even to one decimal.

    Decimal division keeps 13 decimals for ``decimal(10,2)`` inputs, which is
    close enough to the exact quotient that the half-even rounding cannot flip.
    Null if either value is null or the base is 0.
    """
    b, c = _col(base), _col(current)
    return F.bround(F.try_divide((c - b) * F.lit(100), b), 1).cast("decimal(10,1)")


def pct_of(base, current) -> Column:
    """``100 * current / base``, rounded half to even to one decimal; for targets."""
    b, c = _col(base), _col(current)
    return F.bround(F.try_divide(c * F.lit(100), b), 1).cast("decimal(10,1)")


def month_start(label) -> Column:
    """First day of the month named by a 'MMM-yyyy' label, null if it does not parse."""
    return F.try_to_timestamp(_col(label), F.lit("MMM-yyyy")).cast("date")


def gtfs_clock_seconds(hms) -> Column:
    """Seconds from service-day noon minus 12 h for 'H:MM:SS' (may exceed 24 hours)."""
    parts = F.split(F.trim(_col(hms)), ":")
    ok = _col(hms).rlike(r"^\s*\d+:\d{1,2}:\d{1,2}\s*$")
    secs = (
        parts.getItem(0).cast("long") * 3600
        + parts.getItem(1).cast("long") * 60
        + parts.getItem(2).cast("long")
    )
    return F.when(ok, secs)


SNAPSHOT_INSTANT = r"(\d{8}T\d{6}\.\d{6})Z"


def snapshot_instant(path) -> Column:
    """UTC poll instant in a snapshot file name (yyyyMMdd'T'HHmmss.SSSSSS'Z'), null if absent."""
    text = F.regexp_extract(_col(path), SNAPSHOT_INSTANT, 1)
    return F.when(
        text != "",
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmss.SSSSSSX")),
    )


def snapshot_feed(path) -> Column:
    """The feed folder after the collector: 'trip_updates' or 'vehicle_positions'."""
    text = F.regexp_extract(_col(path), r"(?:^|/)archive/[^/]+/([^/]+)/", 1)
    return F.when(text != "", text)


def as_instant(value):
    """A timezone-aware ``datetime`` from a datetime or ISO-8601 text; naive means UTC."""
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def instant_lit(value) -> Column:
    """A timestamp literal for an instant given as datetime or ISO-8601 text."""
    return F.lit(as_instant(value)).cast("timestamp")
