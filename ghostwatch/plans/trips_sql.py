"""Reference SQL (DuckDB dialect) for the trip-feed jobs.

Each statement restates what a job returns in plain SQL over the same tables,
registered as views under their names. The tests compare the Spark jobs with
them. Dates of instants use epoch arithmetic so the session zone is irrelevant.
"""

from __future__ import annotations

ROUTE_DIMENSION_SQL = """
SELECT r.route_id, r.agency_id, r.spine,
       coalesce(a.operator, 'Unknown') AS operator,
       r.spine = 'legacy' AS is_legacy
FROM bus_routes r LEFT JOIN bus_agencies a ON a.agency_id = r.agency_id
"""

# Sightings with their derived columns; {cut} restricts the polls used.
_SIGHTINGS_CTE = """
dim AS (
  SELECT r.route_id, r.spine, coalesce(a.operator, 'Unknown') AS operator
  FROM bus_routes r LEFT JOIN bus_agencies a ON a.agency_id = r.agency_id
),
sightings AS (
  SELECT u.collected_at, u.feed_pos,
         coalesce(u.trip_id, '') AS trip_id, u.route_id, d.operator, d.spine,
         CAST(nullif(u.direction_id, 0) AS INTEGER) AS direction_id,
         coalesce(u.stop_id, '') AS stop_id,
         CAST(coalesce(u.stop_sequence, 0) AS INTEGER) AS stop_sequence,
         CASE WHEN coalesce(nullif(u.arrival_time, 0), nullif(u.departure_time, 0)) IS NULL
              THEN DATE '1970-01-01' + CAST(floor(epoch(u.collected_at) / 86400) AS INTEGER)
              ELSE DATE '1970-01-01' + CAST(floor((coalesce(nullif(u.arrival_time, 0),
                   nullif(u.departure_time, 0)) - 14400) / 86400) AS INTEGER)
         END AS service_date,
         CAST(coalesce(nullif(u.arrival_time, 0), nullif(u.departure_time, 0)) AS BIGINT)
           AS scheduled_arrival_secs,
         CAST(nullif(u.arrival_time, 0) AS BIGINT) AS actual_arrival_secs,
         CAST(nullif(u.departure_time, 0) AS BIGINT) AS actual_departure_secs,
         CAST(coalesce(nullif(u.arrival_delay, 0), nullif(u.departure_delay, 0)) AS INTEGER)
           AS reported_delay_seconds
  FROM stop_updates u JOIN dim d ON u.route_id = d.route_id
  WHERE {cut}
)"""

_OBSERVATIONS_CTE = _SIGHTINGS_CTE + """,
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date
                       ORDER BY collected_at, feed_pos) AS rf,
    row_number() OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date
                       ORDER BY collected_at DESC, feed_pos DESC) AS rl
  FROM sightings
),
observations AS (
  SELECT trip_id, stop_id, stop_sequence, service_date,
    max(CASE WHEN rf = 1 THEN route_id END) AS route_id,
    max(CASE WHEN rf = 1 THEN operator END) AS operator,
    max(CASE WHEN rf = 1 THEN direction_id END) AS direction_id,
    max(CASE WHEN rf = 1 THEN scheduled_arrival_secs END) AS scheduled_arrival_secs,
    max(CASE WHEN rl = 1 THEN actual_arrival_secs END) AS actual_arrival_secs,
    max(CASE WHEN rl = 1 THEN actual_departure_secs END) AS actual_departure_secs,
    max(CASE WHEN rl = 1 THEN reported_delay_seconds END) AS reported_delay_seconds,
    max(CASE WHEN rf = 1 THEN spine END) AS spine,
    min(collected_at) AS first_seen_at,
    max(collected_at) AS last_seen_at
  FROM ranked
  GROUP BY trip_id, stop_id, stop_sequence, service_date
)"""

# The observation table over every poll, as a WITH prefix other statements extend.
OBSERVATIONS_WITH = "WITH " + _OBSERVATIONS_CTE.format(cut="TRUE")

OBSERVATION_BUILD_SQL = OBSERVATIONS_WITH + "\nSELECT * FROM observations"

OBSERVATION_HISTORY_SQL = "WITH " + _SIGHTINGS_CTE.format(cut="TRUE") + """,
polls AS (
  SELECT * FROM sightings QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_id, stop_sequence, service_date, collected_at ORDER BY feed_pos DESC) = 1
),
starts AS (
  SELECT *, (lag(collected_at) OVER w IS NULL
    OR lag(actual_arrival_secs) OVER w IS DISTINCT FROM actual_arrival_secs
    OR lag(actual_departure_secs) OVER w IS DISTINCT FROM actual_departure_secs
    OR lag(reported_delay_seconds) OVER w IS DISTINCT FROM reported_delay_seconds)::INTEGER AS fresh
  FROM polls WINDOW w AS (PARTITION BY trip_id, stop_id, stop_sequence, service_date ORDER BY collected_at)
),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date ORDER BY collected_at) AS version
  FROM starts
)
SELECT trip_id, stop_id, stop_sequence, service_date, min(collected_at) AS valid_from,
  lead(min(collected_at)) OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date ORDER BY version) AS valid_to,
  max(collected_at) AS last_confirmed_at, any_value(actual_arrival_secs) AS actual_arrival_secs,
  any_value(actual_departure_secs) AS actual_departure_secs, any_value(reported_delay_seconds) AS reported_delay_seconds,
  count(*) AS polls
FROM numbered GROUP BY trip_id, stop_id, stop_sequence, service_date, version
"""

TRIP_TOTAL_STOPS_SQL = """
SELECT trip_id, CAST(max(total_stops) AS INTEGER) AS total_stops
FROM trip_stop_counts GROUP BY trip_id
"""

SCHEDULE_STOP_COUNTS_SQL = """
SELECT trip_id, CAST(count(DISTINCT stop_sequence) AS INTEGER) AS total_stops
FROM timetable_stops GROUP BY trip_id
"""

TRIP_PROGRESS_SQL = OBSERVATIONS_WITH + """,
totals AS (SELECT trip_id, max(total_stops) AS total_stops FROM trip_stop_counts GROUP BY trip_id)
SELECT o.trip_id, o.service_date, o.route_id,
       min(o.first_seen_at) AS first_seen, max(o.last_seen_at) AS last_seen,
       min(o.stop_sequence) AS min_stop_sequence, max(o.stop_sequence) AS max_stop_sequence,
       count(*) AS stops_seen, CAST(t.total_stops AS INTEGER) AS total_stops,
       CASE WHEN t.total_stops <> 0 THEN max(o.stop_sequence)::DOUBLE / t.total_stops END
         AS completion
FROM observations o LEFT JOIN totals t ON o.trip_id = t.trip_id
GROUP BY o.trip_id, o.service_date, o.route_id, t.total_stops
"""

_AS_OF = "TIMESTAMPTZ '2026-03-04 18:00:00+00'"

_GHOSTS_AT_AS_OF = "WITH " + _OBSERVATIONS_CTE.format(cut="u.collected_at <= " + _AS_OF) + """,
totals AS (
  SELECT trip_id, max(total_stops) AS total_stops FROM trip_stop_counts
  GROUP BY trip_id HAVING max(total_stops) IS NOT NULL
),
grouped AS (
  SELECT o.trip_id, o.route_id, t.total_stops,
         max(o.stop_sequence) AS last_seq, min(o.stop_sequence) AS first_seq,
         min(o.first_seen_at) AS first_seen, max(o.last_seen_at) AS last_seen,
         max(o.operator) AS operator, max(o.spine) AS spine
  FROM observations o JOIN totals t ON o.trip_id = t.trip_id
  WHERE o.service_date = DATE '2026-03-04' {row_tests}
  GROUP BY o.trip_id, o.route_id, t.total_stops
  HAVING t.total_stops > 0
     AND max(o.stop_sequence)::DOUBLE / CASE WHEN t.total_stops = 0 THEN NULL ELSE t.total_stops END < 0.8
     AND min(o.stop_sequence) <= 5 {trip_tests}
),
best AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY route_id) AS rn FROM grouped)
SELECT trip_id, route_id, operator, spine, first_seen, last_seen,
       CAST(last_seq AS INTEGER) AS last_stop_sequence,
       CAST(total_stops AS INTEGER) AS expected_total_stops, TRUE AS confirmed_ghost
FROM best WHERE rn = 1
"""

GHOST_DETECTION_SQL = _GHOSTS_AT_AS_OF.format(
    row_tests=f"AND o.last_seen_at < {_AS_OF} - INTERVAL 15 MINUTE "
    f"AND o.first_seen_at > {_AS_OF} - INTERVAL 3 HOUR",
    trip_tests="",
)

GHOST_DETECTION_TRIP_SCOPE_SQL = _GHOSTS_AT_AS_OF.format(
    row_tests="",
    trip_tests=f"AND max(o.last_seen_at) < {_AS_OF} - INTERVAL 15 MINUTE "
    f"AND min(o.first_seen_at) > {_AS_OF} - INTERVAL 3 HOUR",
)

GHOST_SWEEP_SQL = (
    "SELECT * FROM (" + GHOST_DETECTION_SQL + ") c "
    "WHERE NOT EXISTS (SELECT 1 FROM flagged_ghosts f WHERE f.trip_id = c.trip_id)"
)

# Ghost history of half-hourly sweeps, written as a brute force: every
# sighting joins every sweep that can see it, and the state of each key is
# recomputed per sweep.
_SWEEP_HISTORY = "WITH " + _SIGHTINGS_CTE.format(cut="TRUE") + """,
keyed AS (
  SELECT *,
    min(collected_at) OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date)
      AS key_first_seen,
    row_number() OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date
                       ORDER BY collected_at, feed_pos) AS rf
  FROM sightings
),
first_vals AS (
  SELECT trip_id, stop_id, stop_sequence, service_date, route_id, operator, spine, key_first_seen
  FROM keyed WHERE rf = 1
),
sweeps AS (
  SELECT generate_series AS sweep_at FROM generate_series(
    TIMESTAMPTZ '2026-03-02 00:30:00+00', TIMESTAMPTZ '2026-03-10 23:30:00+00', INTERVAL 30 MINUTE)
),
seen AS (
  SELECT k.trip_id, k.stop_id, k.stop_sequence, k.service_date, s.sweep_at,
         max(k.collected_at) AS last_seen_at
  FROM keyed k JOIN sweeps s
    ON k.collected_at <= s.sweep_at AND k.key_first_seen > s.sweep_at - INTERVAL 3 HOUR
  GROUP BY k.trip_id, k.stop_id, k.stop_sequence, k.service_date, s.sweep_at
),
state AS (
  SELECT f.*, s.sweep_at, s.last_seen_at, f.key_first_seen AS first_seen_at
  FROM seen s JOIN first_vals f USING (trip_id, stop_id, stop_sequence, service_date)
  WHERE s.last_seen_at < s.sweep_at - INTERVAL 15 MINUTE
    AND f.service_date = DATE '1970-01-01' + CAST(floor(epoch(s.sweep_at) / 86400) AS INTEGER)
),
totals AS (
  SELECT trip_id, max(total_stops) AS total_stops FROM trip_stop_counts
  GROUP BY trip_id HAVING max(total_stops) IS NOT NULL
),
per_sweep AS (
  SELECT o.trip_id, o.route_id, t.total_stops, o.sweep_at,
         max(o.stop_sequence) AS last_seq, min(o.stop_sequence) AS first_seq,
         min(o.first_seen_at) AS first_seen, max(o.last_seen_at) AS last_seen,
         max(o.operator) AS operator, max(o.spine) AS spine
  FROM state o JOIN totals t ON o.trip_id = t.trip_id
  GROUP BY o.trip_id, o.route_id, t.total_stops, o.sweep_at
  HAVING t.total_stops > 0
     AND max(o.stop_sequence)::DOUBLE / CASE WHEN t.total_stops = 0 THEN NULL ELSE t.total_stops END < 0.8
     AND min(o.stop_sequence) <= 5
),
best AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(epoch(sweep_at) / 86400) AS INTEGER) AS sweep_date,
    row_number() OVER (PARTITION BY trip_id {per_day} ORDER BY sweep_at, route_id) AS rn
  FROM per_sweep
)
SELECT trip_id, route_id, operator, spine, first_seen, last_seen,
       CAST(last_seq AS INTEGER) AS last_stop_sequence,
       CAST(total_stops AS INTEGER) AS expected_total_stops, TRUE AS confirmed_ghost,
       sweep_at AS detected_at {extra}
FROM best WHERE rn = 1
"""

GHOST_BACKFILL_SQL = _SWEEP_HISTORY.format(per_day="", extra="")
GHOST_BACKFILL_PER_DAY_SQL = _SWEEP_HISTORY.format(
    per_day=", sweep_date", extra=", sweep_date AS service_date"
)

# Stored rows act as sightings first seen at first_seen_at (winning ties) and
# last seen at last_seen_at (losing ties to a real sighting).
OBSERVATION_UPSERT_SQL = "WITH " + _SIGHTINGS_CTE.format(cut="TRUE") + """,
parts AS (
  SELECT trip_id, stop_id, stop_sequence, service_date, route_id, operator, spine, direction_id,
         scheduled_arrival_secs, actual_arrival_secs, actual_departure_secs, reported_delay_seconds,
         collected_at AS ft, 1 AS fsrc, feed_pos AS fpos, collected_at AS lt, 1 AS lsrc, feed_pos AS lpos
  FROM sightings
  UNION ALL
  SELECT trip_id, stop_id, stop_sequence, service_date, route_id, operator, spine, direction_id,
         scheduled_arrival_secs, actual_arrival_secs, actual_departure_secs, reported_delay_seconds,
         first_seen_at, 0, 0, last_seen_at, 0, 0
  FROM observation_state
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date
                       ORDER BY ft, fsrc, fpos) AS rf,
    row_number() OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date
                       ORDER BY lt DESC, lsrc DESC, lpos DESC) AS rl
  FROM parts
)
SELECT trip_id, stop_id, stop_sequence, service_date,
  max(CASE WHEN rf = 1 THEN route_id END) AS route_id,
  max(CASE WHEN rf = 1 THEN operator END) AS operator,
  max(CASE WHEN rf = 1 THEN direction_id END) AS direction_id,
  max(CASE WHEN rf = 1 THEN scheduled_arrival_secs END) AS scheduled_arrival_secs,
  max(CASE WHEN rl = 1 THEN actual_arrival_secs END) AS actual_arrival_secs,
  max(CASE WHEN rl = 1 THEN actual_departure_secs END) AS actual_departure_secs,
  max(CASE WHEN rl = 1 THEN reported_delay_seconds END) AS reported_delay_seconds,
  max(CASE WHEN rf = 1 THEN spine END) AS spine,
  min(ft) AS first_seen_at, max(lt) AS last_seen_at
FROM ranked GROUP BY trip_id, stop_id, stop_sequence, service_date
"""

GHOST_DETECTION_LAG_SQL = f"""
WITH ghosts AS ({GHOST_BACKFILL_SQL})
SELECT g.trip_id, g.last_seen, g.detected_at, (epoch_us(g.detected_at) - epoch_us(g.last_seen)) / 60e6 AS lag_minutes,
  max(u.collected_at) AS trip_last_seen, (epoch_us(g.detected_at) - epoch_us(max(u.collected_at))) / 60e6 AS trip_lag_minutes
FROM ghosts g JOIN stop_updates u ON coalesce(u.trip_id, '') = g.trip_id AND u.collected_at <= g.detected_at
WHERE u.route_id IN (SELECT route_id FROM bus_routes)
GROUP BY g.trip_id, g.last_seen, g.detected_at
"""
