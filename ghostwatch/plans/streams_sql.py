"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

A drained stream must end with the same table as the batch job over the
whole input, so the stream statements are restated over whole tables.
"""

from __future__ import annotations

from ghostwatch.plans.feeds_sql import POSITION_DEDUP_SQL
from ghostwatch.plans.trips_sql import GHOST_BACKFILL_SQL, OBSERVATION_BUILD_SQL

STREAM_OBSERVATION_STATE_SQL = OBSERVATION_BUILD_SQL
STREAM_POSITION_DEDUP_SQL = POSITION_DEDUP_SQL

STREAM_GHOST_SWEEP_SQL = (
    "SELECT * FROM (" + GHOST_BACKFILL_SQL + ") g "
    "WHERE NOT EXISTS (SELECT 1 FROM flagged_ghosts f WHERE f.trip_id = g.trip_id)"
)

STREAM_OPERATOR_DELAY_WINDOWS_SQL = """
WITH dim AS (
  SELECT r.route_id, coalesce(a.operator, 'Unknown') AS operator
  FROM bus_routes r LEFT JOIN bus_agencies a ON a.agency_id = r.agency_id
),
s AS (
  SELECT DISTINCT u.collected_at, u.feed_pos, d.operator,
         coalesce(nullif(u.arrival_delay, 0), nullif(u.departure_delay, 0)) AS delay
  FROM stop_updates u JOIN dim d ON d.route_id = u.route_id
)
SELECT operator, to_timestamp(floor(epoch(collected_at) / 900) * 900) AS window_start,
       to_timestamp(floor(epoch(collected_at) / 900) * 900 + 900) AS window_end,
       count(*) AS n, avg(delay) / 60.0 AS avg_delay_min
FROM s WHERE delay IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_FEED_HEALTH_SQL = """
WITH r AS (
  SELECT DISTINCT 'trip_updates' AS feed, collected_at, feed_pos, trip_id FROM stop_updates
  UNION ALL
  SELECT DISTINCT 'vehicle_positions', collected_at, feed_pos, trip_id FROM vehicle_reports
)
SELECT feed, to_timestamp(floor(epoch(collected_at) / 600) * 600) AS window_start,
       to_timestamp(floor(epoch(collected_at) / 600) * 600 + 600) AS window_end,
       count(DISTINCT collected_at) AS polls, count(*) AS rows, count(DISTINCT trip_id) AS trips
FROM r GROUP BY 1, 2, 3
"""

STREAM_TRIP_SILENCE_SQL = """
WITH s AS (
  SELECT coalesce(u.trip_id, '') AS trip_id, u.route_id, coalesce(u.stop_sequence, 0) AS seq,
         u.collected_at
  FROM stop_updates u JOIN bus_routes b ON b.route_id = u.route_id
),
p AS (SELECT DISTINCT trip_id, collected_at FROM s),
g AS (
  SELECT trip_id, collected_at,
         CASE WHEN lag(collected_at) OVER w IS NULL
                OR collected_at - lag(collected_at) OVER w > INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS brk
  FROM p WINDOW w AS (PARTITION BY trip_id ORDER BY collected_at)
),
sess AS (
  SELECT trip_id, collected_at,
         sum(brk) OVER (PARTITION BY trip_id ORDER BY collected_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
),
agg AS (
  SELECT s.trip_id, sess.sid, min(s.collected_at) AS session_start, max(s.collected_at) AS session_end,
         min(s.route_id) AS route_id, min(s.seq) AS min_stop_sequence, max(s.seq) AS max_stop_sequence
  FROM s JOIN sess ON sess.trip_id = s.trip_id AND sess.collected_at = s.collected_at
  GROUP BY s.trip_id, sess.sid
),
tot AS (SELECT trip_id, max(total_stops) AS total_stops FROM trip_stop_counts GROUP BY trip_id),
last AS (SELECT max(collected_at) AS m FROM stop_updates)
SELECT a.trip_id, a.session_start, a.session_end, a.route_id, a.min_stop_sequence, a.max_stop_sequence,
       CAST(t.total_stops AS INTEGER) AS total_stops,
       a.max_stop_sequence::DOUBLE / t.total_stops AS completion
FROM agg a JOIN tot t ON t.trip_id = a.trip_id, last
WHERE t.total_stops > 0 AND last.m > a.session_end + INTERVAL 15 MINUTE
  AND a.max_stop_sequence::DOUBLE / t.total_stops < 0.8 AND a.min_stop_sequence <= 5
"""
