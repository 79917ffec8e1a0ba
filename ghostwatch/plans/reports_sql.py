"""Reference SQL (DuckDB dialect) for the reliability report jobs."""

from __future__ import annotations

from ghostwatch.plans.streams_sql import STREAM_TRIP_SILENCE_SQL
from ghostwatch.plans.trips_sql import (
    GHOST_BACKFILL_PER_DAY_SQL,
    GHOST_BACKFILL_SQL,
    GHOST_DETECTION_SQL,
    OBSERVATIONS_WITH,
)

_DIM = """dimension AS (
  SELECT r.route_id, r.spine, coalesce(a.operator, 'Unknown') AS operator, r.spine = 'legacy' AS is_legacy
  FROM bus_routes r LEFT JOIN bus_agencies a ON a.agency_id = r.agency_id
)"""

_PERIOD = """CASE
  WHEN hour(timezone('Europe/Dublin', first_seen_at)) >= 7 AND hour(timezone('Europe/Dublin', first_seen_at)) < 10 THEN 'morning'
  WHEN hour(timezone('Europe/Dublin', first_seen_at)) >= 16 AND hour(timezone('Europe/Dublin', first_seen_at)) < 19 THEN 'evening'
END"""

RUSH_HOUR_DELAY_SQL = OBSERVATIONS_WITH + f""",
p AS (SELECT *, {_PERIOD} AS period FROM observations WHERE reported_delay_seconds IS NOT NULL)
SELECT operator, period, count(*) AS n, avg(reported_delay_seconds) / 60.0 AS avg_delay_min
FROM p WHERE period IS NOT NULL GROUP BY operator, period
"""

OPERATOR_DELAY_GAP_SQL = f"""
WITH rush AS ({RUSH_HOUR_DELAY_SQL}),
s AS (SELECT period, avg_delay_min AS subject_avg_min FROM rush WHERE operator = 'Réseau Lynfield'),
b AS (SELECT period, avg_delay_min AS base_avg_min FROM rush WHERE operator = 'Northgate Buses')
SELECT period, subject_avg_min, base_avg_min,
       CASE WHEN base_avg_min <> 0 THEN 100.0 * (subject_avg_min / base_avg_min - 1) END AS gap_pct
FROM s JOIN b USING (period)
"""

_GHOSTS = f"ghosts AS ({GHOST_BACKFILL_SQL})"
_GHOSTS_DAY = f"ghosts_day AS ({GHOST_BACKFILL_PER_DAY_SQL})"

GHOST_COMPLETION_SQL = f"""
WITH {_GHOSTS}
SELECT operator, spine, count(*) AS n,
       avg(100.0 * last_stop_sequence / nullif(expected_total_stops, 0)) AS avg_pct
FROM ghosts GROUP BY operator, spine
"""

GHOST_TIME_OF_DAY_SQL = f"""
WITH {_GHOSTS}
SELECT operator, CAST(hour(timezone('Europe/Dublin', first_seen)) AS INTEGER) AS hour, count(*) AS n,
       avg(100.0 * last_stop_sequence / nullif(expected_total_stops, 0)) AS avg_pct
FROM ghosts GROUP BY 1, 2
"""

GHOSTS_PER_ROUTE_SQL = f"""
WITH {_DIM}, {_GHOSTS},
c AS (SELECT route_id, count(*) AS n FROM ghosts GROUP BY route_id)
SELECT d.route_id, d.operator, d.spine, coalesce(c.n, 0) AS n
FROM dimension d LEFT JOIN c ON c.route_id = d.route_id
"""

LEGACY_GHOST_RATIO_SQL = f"""
WITH {_DIM}, {_GHOSTS},
c AS (SELECT route_id, count(*) AS n FROM ghosts GROUP BY route_id),
rates AS (
  SELECT d.operator, sum(coalesce(c.n, 0))::DOUBLE / count(*) AS rate
  FROM dimension d LEFT JOIN c ON c.route_id = d.route_id
  WHERE d.is_legacy GROUP BY d.operator
),
one AS (
  SELECT max(CASE WHEN operator = 'Réseau Lynfield' THEN rate END) AS subject_rate,
         max(CASE WHEN operator = 'Northgate Buses' THEN rate END) AS base_rate
  FROM rates
)
SELECT subject_rate, base_rate, CASE WHEN base_rate <> 0 THEN subject_rate / base_rate END AS ratio
FROM one
"""

GHOST_SHARE_OF_TRIPS_SQL = OBSERVATIONS_WITH + f""",
{_GHOSTS},
t AS (SELECT operator, count(DISTINCT trip_id) AS trips FROM observations GROUP BY operator),
g AS (SELECT operator, count(*) AS ghosts FROM ghosts GROUP BY operator)
SELECT t.operator, t.trips, coalesce(g.ghosts, 0) AS ghosts,
       100.0 * coalesce(g.ghosts, 0) / t.trips AS ghost_pct
FROM t LEFT JOIN g ON g.operator = t.operator
"""

TRIP_ID_REUSE_SQL = OBSERVATIONS_WITH + """,
ids AS (SELECT DISTINCT operator, service_date, trip_id FROM observations),
days AS (SELECT DISTINCT operator, service_date FROM ids),
per_day AS (
  SELECT i.operator, i.service_date, count(*) AS trips,
         count(p.trip_id) AS reused
  FROM ids i LEFT JOIN ids p
    ON p.operator = i.operator AND p.trip_id = i.trip_id AND p.service_date = i.service_date - 1
  GROUP BY i.operator, i.service_date
)
SELECT d.operator, d.service_date, d.trips,
       CASE WHEN y.operator IS NOT NULL THEN d.reused END AS reused,
       CASE WHEN y.operator IS NOT NULL THEN 100.0 * d.reused / d.trips END AS reuse_pct
FROM per_day d LEFT JOIN days y ON y.operator = d.operator AND y.service_date = d.service_date - 1
"""

_COLS = [
    "trip_id", "stop_id", "stop_sequence", "service_date", "route_id", "operator",
    "direction_id", "scheduled_arrival_secs", "actual_arrival_secs", "actual_departure_secs",
    "reported_delay_seconds", "spine", "first_seen_at", "last_seen_at",
]

FIELD_NULL_RATE_SQL = OBSERVATIONS_WITH + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"100.0 * (count(*) - count({c})) / count(*) AS null_pct FROM observations"
    for c in _COLS
)

COVERAGE_SUMMARY_SQL = OBSERVATIONS_WITH + """
SELECT operator, count(*) AS observations, count(DISTINCT route_id) AS routes,
       count(DISTINCT trip_id) AS trips, min(service_date) AS first_date,
       max(service_date) AS last_date, min(first_seen_at) AS first_seen, max(last_seen_at) AS last_seen
FROM observations GROUP BY operator
"""

DELAY_SIGNIFICANCE_SQL = OBSERVATIONS_WITH + f""",
p AS (SELECT *, {_PERIOD} AS period FROM observations WHERE reported_delay_seconds IS NOT NULL),
runs AS (
  SELECT operator, trip_id, service_date, period, avg(reported_delay_seconds) / 60.0 AS v
  FROM p WHERE period IS NOT NULL GROUP BY ALL
),
s AS (SELECT period, count(*) AS n, avg(v) AS m, var_samp(v) AS va FROM runs
      WHERE operator = 'Réseau Lynfield' GROUP BY period),
b AS (SELECT period, count(*) AS n, avg(v) AS m, var_samp(v) AS va FROM runs
      WHERE operator = 'Northgate Buses' GROUP BY period),
j AS (
  SELECT s.period, s.n AS n_subject, b.n AS n_base, s.m - b.m AS diff_min,
         s.va / s.n AS a, b.va / b.n AS c,
         s.n >= 30 AND b.n >= 30 AND NOT (s.va = 0 AND b.va = 0) AS ok
  FROM s JOIN b USING (period)
)
SELECT period, n_subject, n_base, diff_min,
       CASE WHEN ok THEN diff_min / sqrt(a + c) END AS t,
       CASE WHEN ok THEN (a + c) * (a + c) / (a * a / (n_subject - 1) + c * c / (n_base - 1)) END AS dof
FROM j
"""

STUDY_PERIOD_DELAY_SQL = OBSERVATIONS_WITH + """
SELECT operator, count(*) AS n, count(DISTINCT (trip_id, service_date)) AS runs,
       avg(reported_delay_seconds) / 60.0 AS avg_delay_min
FROM observations
WHERE spine = 'legacy' AND reported_delay_seconds IS NOT NULL
  AND CAST(timezone('Europe/Dublin', first_seen_at) AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-03-06'
  AND isodow(CAST(timezone('Europe/Dublin', first_seen_at) AS DATE)) <= 5
GROUP BY operator
"""

DELAY_BY_STOP_SEQUENCE_SQL = OBSERVATIONS_WITH + """
SELECT operator, stop_sequence, count(*) AS n, avg(reported_delay_seconds) / 60.0 AS avg_delay_min,
       count(DISTINCT (trip_id, service_date)) AS runs
FROM observations WHERE reported_delay_seconds IS NOT NULL GROUP BY operator, stop_sequence
"""

SPLIT_SERVICE_DATE_TRIPS_SQL = OBSERVATIONS_WITH + """
SELECT trip_id, DATE '1970-01-01' + CAST(floor(epoch(first_seen_at) / 86400) AS INTEGER) AS poll_date,
       count(DISTINCT service_date) AS service_dates, min(service_date) AS earliest_date,
       max(service_date) AS latest_date, count(*) AS rows
FROM observations GROUP BY 1, 2 HAVING count(DISTINCT service_date) > 1
"""

STOP_DELAY_HOTSPOTS_SQL = OBSERVATIONS_WITH + """
SELECT o.stop_id, s.stop_name, s.stop_lat, s.stop_lon, count(*) AS n,
       count(DISTINCT o.route_id) AS routes, avg(o.reported_delay_seconds) / 60.0 AS avg_delay_min,
       max(o.reported_delay_seconds) AS max_delay_s
FROM observations o JOIN bus_stops s ON s.stop_id = o.stop_id
WHERE o.reported_delay_seconds IS NOT NULL
GROUP BY o.stop_id, s.stop_name, s.stop_lat, s.stop_lon
"""

TIMETABLE_DELAY_CHECK_SQL = OBSERVATIONS_WITH + """,
planned AS (
  SELECT trip_id, stop_sequence,
         min(CASE WHEN regexp_matches(arrival_time, '^\\s*\\d+:\\d{1,2}:\\d{1,2}\\s*$') THEN
               CAST(split_part(trim(arrival_time), ':', 1) AS BIGINT) * 3600
             + CAST(split_part(trim(arrival_time), ':', 2) AS BIGINT) * 60
             + CAST(split_part(trim(arrival_time), ':', 3) AS BIGINT) END) AS arrival_secs
  FROM timetable_stops GROUP BY trip_id, stop_sequence
),
m AS (
  SELECT o.operator, o.reported_delay_seconds,
         o.scheduled_arrival_secs - (epoch(timezone('Europe/Dublin', CAST(o.service_date AS TIMESTAMP) + INTERVAL 12 HOUR)) - 43200 + p.arrival_secs) AS off
  FROM observations o JOIN planned p ON p.trip_id = o.trip_id AND p.stop_sequence = o.stop_sequence
  WHERE o.scheduled_arrival_secs IS NOT NULL
)
SELECT operator, count(*) AS matched, avg(off) / 60.0 AS avg_offset_min,
       count(reported_delay_seconds) AS with_delay, avg(reported_delay_seconds) / 60.0 AS avg_reported_min
FROM m GROUP BY operator
"""

OPERATOR_DAILY_SUMMARY_SQL = OBSERVATIONS_WITH + f""",
{_GHOSTS_DAY},
d AS (
  SELECT operator, service_date, count(*) AS observations, count(DISTINCT trip_id) AS runs,
         count(DISTINCT route_id) AS routes, avg(reported_delay_seconds) / 60.0 AS avg_delay_min
  FROM observations GROUP BY operator, service_date
),
g AS (SELECT operator, service_date, count(*) AS ghosts FROM ghosts_day GROUP BY ALL)
SELECT d.*, coalesce(g.ghosts, 0) AS ghosts
FROM d LEFT JOIN g ON g.operator = d.operator AND g.service_date = d.service_date
"""

ROUTE_RELIABILITY_SCORECARD_SQL = OBSERVATIONS_WITH + f""",
{_GHOSTS_DAY},
r AS (
  SELECT route_id, count(DISTINCT (trip_id, service_date)) AS runs,
         count(reported_delay_seconds) AS delay_n, avg(reported_delay_seconds) / 60.0 AS avg_delay_min,
         count(CASE WHEN reported_delay_seconds > 300 THEN 1 END) AS late_n
  FROM observations GROUP BY route_id
),
g AS (SELECT route_id, count(*) AS ghosts FROM ghosts_day GROUP BY route_id)
SELECT b.route_id, coalesce(r.runs, 0) AS runs, coalesce(r.delay_n, 0) AS delay_n, r.avg_delay_min,
       CASE WHEN coalesce(r.delay_n, 0) > 0 THEN 100.0 * r.late_n / r.delay_n END AS late_pct,
       coalesce(g.ghosts, 0) AS ghosts,
       CASE WHEN coalesce(r.runs, 0) > 0 THEN 100.0 * coalesce(g.ghosts, 0) / r.runs END AS ghosts_per_100_runs
FROM bus_routes b LEFT JOIN r ON r.route_id = b.route_id LEFT JOIN g ON g.route_id = b.route_id
"""

GHOST_RECURRENCE_SQL = f"""
WITH {_GHOSTS_DAY}
SELECT trip_id, count(DISTINCT service_date) AS days, min(service_date) AS first_date,
       max(service_date) AS last_date, min(route_id) AS route_id, max(operator) AS operator
FROM ghosts_day GROUP BY trip_id HAVING count(*) >= 2
"""

GHOST_VEHICLE_CROSSCHECK_SQL = f"""
WITH g AS ({GHOST_DETECTION_SQL}),
v AS (SELECT DISTINCT collected_at, feed_pos, trip_id FROM vehicle_reports
      WHERE collected_at <= TIMESTAMPTZ '2026-03-04 18:00:00+00'),
later AS (
  SELECT g.trip_id, count(v.trip_id) AS positions_after, max(v.collected_at) AS last_position_at
  FROM g LEFT JOIN v ON v.trip_id = g.trip_id AND v.collected_at > g.last_seen
  GROUP BY g.trip_id
)
SELECT g.trip_id, g.last_seen, later.positions_after, later.last_position_at,
       later.positions_after > 0 AS still_moving
FROM g JOIN later ON later.trip_id = g.trip_id
"""

GHOST_CANCELLATION_CHECK_SQL = f"""
WITH silent AS ({STREAM_TRIP_SILENCE_SQL})
SELECT s.trip_id, s.session_start, s.session_end, s.route_id, count(n.trip_id) > 0 AS cancelled,
  min(n.collected_at) AS cancelled_at, (epoch_us(min(n.collected_at)) - epoch_us(s.session_end)) / 60e6 AS notice_minutes
FROM silent s LEFT JOIN trip_notices n ON n.trip_id = s.trip_id AND n.schedule_relationship = 3
  AND n.collected_at >= s.session_start AND n.collected_at < s.session_end + INTERVAL 3 HOUR
GROUP BY s.trip_id, s.session_start, s.session_end, s.route_id
"""

# Runs of polls that saw a trip without a break of more than 15 minutes.
_SESSIONS = """s AS (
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
)"""

DEPARTURE_VANISH_RATE_SQL = f"""
WITH {_SESSIONS},
tot AS (SELECT trip_id, max(total_stops) AS total_stops FROM trip_stop_counts GROUP BY trip_id HAVING max(total_stops) > 0),
runs AS (
  SELECT a.trip_id, a.session_start::DATE AS day,
         (SELECT max(collected_at) FROM stop_updates) > a.session_end + INTERVAL 15 MINUTE
           AND a.max_stop_sequence::DOUBLE / t.total_stops < 0.8 AS gone
  FROM agg a JOIN tot t ON t.trip_id = a.trip_id WHERE a.min_stop_sequence <= 5
),
calls AS (
  SELECT trip_id, stop_id, arrival_time,
         row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence, arrival_time, stop_id) AS up,
         row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence DESC, arrival_time DESC, stop_id DESC) AS down
  FROM timetable_stops WHERE arrival_time IS NOT NULL
)
SELECT o.stop_id AS origin_stop_id, l.stop_id AS last_stop_id, o.arrival_time AS departure_time,
       count(DISTINCT day) AS days, count(DISTINCT day) FILTER (WHERE gone) AS vanished_days,
       100.0::DOUBLE * count(DISTINCT day) FILTER (WHERE gone) / count(DISTINCT day) AS vanished_pct,
       count(DISTINCT r.trip_id) AS trip_ids
FROM runs r JOIN calls o ON o.trip_id = r.trip_id AND o.up = 1 JOIN calls l ON l.trip_id = r.trip_id AND l.down = 1
GROUP BY ALL
"""

PREDICTION_ACCURACY_SQL = OBSERVATIONS_WITH + f""",
{_SESSIONS},
silent AS ({STREAM_TRIP_SILENCE_SQL}),
arrived AS (
  SELECT a.*, d.operator AS run_operator FROM agg a JOIN dim d ON d.route_id = a.route_id
  WHERE NOT EXISTS (SELECT 1 FROM silent x WHERE x.trip_id = a.trip_id AND x.session_start = a.session_start)
),
shown AS (
  SELECT DISTINCT trip_id, stop_id, stop_sequence, collected_at, feed_pos, reported_delay_seconds AS delay FROM sightings
  QUALIFY rank() OVER (PARTITION BY trip_id, stop_id, stop_sequence, collected_at ORDER BY feed_pos DESC) = 1
),
stops AS (
  SELECT h.*, a.session_start, a.run_operator FROM shown h
  JOIN arrived a ON a.trip_id = h.trip_id AND h.collected_at >= a.session_start AND h.collected_at <= a.session_end
),
finals AS (
  SELECT * FROM stops QUALIFY row_number() OVER (
    PARTITION BY trip_id, session_start, stop_id, stop_sequence ORDER BY collected_at DESC) = 1
)
SELECT p.run_operator AS operator,
  CAST((epoch_us(f.collected_at) - epoch_us(p.collected_at) + 30000000) // 60000000 AS INTEGER) AS minutes_ahead,
  count(*) AS predictions, avg(f.delay - p.delay) / 60 AS avg_error_min, avg(abs(f.delay - p.delay)) / 60 AS avg_abs_error_min
FROM stops p JOIN finals f USING (trip_id, session_start, stop_id, stop_sequence)
WHERE p.collected_at < f.collected_at AND p.delay IS NOT NULL AND f.delay IS NOT NULL GROUP BY 1, 2
"""

PUBLISHED_VS_MEASURED_SQL = OBSERVATIONS_WITH + f""",
{_SESSIONS},
silent AS ({STREAM_TRIP_SILENCE_SQL}),
published AS (
  SELECT nrd_phase, spine, max(value_current) FILTER (WHERE metric = 'punctuality_pct') AS punctuality,
         max(value_current) FILTER (WHERE metric = 'lost_km_pct') AS lost_km
  FROM kpi_reports
  WHERE strptime(report_date, '%b-%Y') = (SELECT max(strptime(report_date, '%b-%Y')) FROM kpi_reports)
    AND (nrd_phase LIKE 'Phase %' OR nrd_phase = 'No Phase')
  GROUP BY nrd_phase, spine
),
late AS (
  SELECT b.spine, 100.0::DOUBLE * count(*) FILTER (WHERE o.reported_delay_seconds > 300) / count(o.reported_delay_seconds) AS pct
  FROM observations o JOIN bus_routes b ON b.route_id = o.route_id GROUP BY b.spine
),
runs AS (
  SELECT b.spine, count(*) AS trips, count(x.trip_id) AS gone
  FROM agg a JOIN bus_routes b ON b.route_id = a.route_id
  LEFT JOIN silent x ON x.trip_id = a.trip_id AND x.session_start = a.session_start
  WHERE a.min_stop_sequence <= 5 AND a.trip_id IN (SELECT trip_id FROM trip_stop_counts WHERE total_stops > 0)
  GROUP BY b.spine
)
SELECT p.nrd_phase, p.spine, p.punctuality AS published_punctuality_pct, p.lost_km AS published_lost_km_pct,
       l.pct AS late_pct, coalesce(r.trips, 0) AS trips, 100.0::DOUBLE * r.gone / r.trips AS vanished_pct
FROM published p
LEFT JOIN late l ON l.spine = CASE WHEN p.nrd_phase = 'No Phase' THEN 'legacy' ELSE split_part(p.spine, '-', 1) END
LEFT JOIN runs r ON r.spine = CASE WHEN p.nrd_phase = 'No Phase' THEN 'legacy' ELSE split_part(p.spine, '-', 1) END
"""
