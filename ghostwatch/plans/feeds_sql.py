"""Reference SQL (DuckDB dialect) for the vehicle-feed and feed-health jobs."""

from __future__ import annotations

_DIM = """dimension AS (
  SELECT r.route_id, r.spine, coalesce(a.operator, 'Unknown') AS operator
  FROM bus_routes r LEFT JOIN bus_agencies a ON a.agency_id = r.agency_id
)"""

_POSITIONS = f"""{_DIM},
scoped AS (
  SELECT coalesce(v.vehicle_id, '') AS vehicle_id, v.collected_at, coalesce(v.trip_id, '') AS trip_id,
         v.route_id, d.operator, d.spine, coalesce(v.latitude, 0.0) AS latitude,
         coalesce(v.longitude, 0.0) AS longitude, v.feed_pos
  FROM vehicle_reports v JOIN dimension d ON d.route_id = v.route_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, collected_at ORDER BY feed_pos) AS rn FROM scoped
),
positions AS (
  SELECT vehicle_id, collected_at, trip_id, route_id, operator, spine, latitude, longitude
  FROM ranked WHERE rn = 1
)"""

POSITION_DEDUP_SQL = f"WITH {_POSITIONS}\nSELECT * FROM positions"

POSITION_INSERT_NEW_SQL = f"""WITH {_POSITIONS}
SELECT * FROM positions p
WHERE NOT EXISTS (SELECT 1 FROM stored_positions s
                  WHERE s.vehicle_id = p.vehicle_id AND s.collected_at = p.collected_at)
"""

POSITION_RETENTION_SQL = f"""WITH {_POSITIONS}
SELECT * FROM positions
WHERE collected_at > TIMESTAMPTZ '2026-03-10 06:00:00+00' AND collected_at <= TIMESTAMPTZ '2026-03-10 12:00:00+00'
"""

_UTC_DATE = "DATE '1970-01-01' + CAST(floor(epoch({c}) / 86400) AS INTEGER)"

VEHICLE_TRIP_ASSIGNMENT_SQL = f"""WITH {_POSITIONS},
p AS (SELECT *, {_UTC_DATE.format(c='collected_at')} AS poll_date FROM positions
      WHERE vehicle_id <> '' AND trip_id <> '')
SELECT trip_id, poll_date, count(DISTINCT vehicle_id) AS vehicles,
       list_sort(list(DISTINCT vehicle_id)) AS vehicle_ids,
       min(collected_at) AS first_at, max(collected_at) AS last_at, count(*) AS positions
FROM p GROUP BY trip_id, poll_date
"""

POSITION_QUALITY_REPORT_SQL = f"""WITH {_DIM},
r AS (
  SELECT d.operator, {_UTC_DATE.format(c='v.collected_at')} AS poll_date, v.*
  FROM vehicle_reports v LEFT JOIN dimension d ON d.route_id = v.route_id
),
keys AS (
  SELECT operator, poll_date, vehicle_id, collected_at
  FROM (SELECT DISTINCT operator, poll_date, vehicle_id, collected_at, feed_pos FROM r
        WHERE vehicle_id IS NOT NULL)
  GROUP BY ALL HAVING count(*) >= 2
),
c AS (SELECT operator, poll_date, count(*) AS conflicting_keys FROM keys GROUP BY ALL),
base AS (
  SELECT operator, poll_date, count(*) AS rows,
         count(*) - count(DISTINCT (collected_at, feed_pos)) AS exact_repeats,
         count(CASE WHEN vehicle_id IS NULL OR vehicle_id = '' THEN 1 END) AS missing_vehicle,
         count(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 END) AS missing_coords,
         count(CASE WHEN latitude = 0 AND longitude = 0 THEN 1 END) AS zero_coords
  FROM r GROUP BY ALL
)
SELECT b.*, coalesce(c.conflicting_keys, 0) AS conflicting_keys
FROM base b LEFT JOIN c ON c.operator IS NOT DISTINCT FROM b.operator AND c.poll_date = b.poll_date
"""

RUN_COUNTS_SQL = """
SELECT 'trip_updates' AS feed, collected_at, count(DISTINCT feed_pos) AS rows
FROM stop_updates WHERE route_id IN (SELECT route_id FROM bus_routes) GROUP BY collected_at
UNION ALL
SELECT 'vehicle_positions', collected_at, count(DISTINCT feed_pos)
FROM vehicle_reports WHERE route_id IN (SELECT route_id FROM bus_routes) GROUP BY collected_at
"""

FEED_OUTAGE_GAPS_SQL = """
WITH polls AS (
  SELECT DISTINCT 'trip_updates' AS feed, collected_at FROM stop_updates
  UNION SELECT DISTINCT 'vehicle_positions', collected_at FROM vehicle_reports
),
pairs AS (
  SELECT feed, collected_at AS gap_start,
         lead(collected_at) OVER (PARTITION BY feed ORDER BY collected_at) AS gap_end
  FROM polls
)
SELECT feed, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       CAST(round((epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 / 60) - 1 AS INTEGER) AS missing_polls
FROM pairs
WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 90
"""

UNLISTED_ROUTE_REPORT_SQL = """
WITH rows AS (
  SELECT DISTINCT 'trip_updates' AS feed, collected_at, feed_pos, route_id, trip_id FROM stop_updates
  UNION ALL
  SELECT DISTINCT 'vehicle_positions', collected_at, feed_pos, route_id, trip_id FROM vehicle_reports
),
outside AS (
  SELECT * FROM rows r WHERE NOT EXISTS (SELECT 1 FROM bus_routes b WHERE b.route_id = r.route_id)
),
near AS (
  SELECT lower(regexp_replace(route_id, '^\\s+|\\s+$', '', 'g')) AS k, min(route_id) AS trimmed_match
  FROM bus_routes GROUP BY 1
)
SELECT o.feed, o.route_id, count(*) AS rows, count(DISTINCT o.trip_id) AS trips,
       min(o.collected_at) AS first_seen, max(o.collected_at) AS last_seen, n.trimmed_match
FROM outside o LEFT JOIN near n ON n.k = lower(regexp_replace(o.route_id, '^\\s+|\\s+$', '', 'g'))
GROUP BY o.feed, o.route_id, n.trimmed_match
"""

BUSIEST_ROUTES_TOPK_SQL = """
WITH c AS (
  SELECT route_id, count(*) AS rows
  FROM (SELECT DISTINCT collected_at, feed_pos, route_id FROM stop_updates) u
  WHERE route_id IN (SELECT route_id FROM bus_routes) GROUP BY route_id
),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY rows DESC, route_id) AS INTEGER) AS rank, route_id, rows,
         100.0 * rows / sum(rows) OVER () AS share_pct
  FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

DUPLICATE_SNAPSHOT_REPORT_SQL = """
WITH g AS (
  SELECT min(path) AS first_path, count(*) AS copies
  FROM feed_snapshots WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) >= 2
)
SELECT first_path, copies,
       nullif(regexp_extract(first_path, '(?:^|/)archive/[^/]+/([^/]+)/', 1), '') AS feed,
       timezone('UTC', strptime(regexp_extract(first_path, '(\\d{8}T\\d{6}\\.\\d{6})Z', 1),
                                '%Y%m%dT%H%M%S.%f')) AS collected_at
FROM g
"""

FEED_STALENESS_REPORT_SQL = f"""WITH polls AS (
  SELECT DISTINCT feed, collected_at, nullif(header_timestamp, 0) AS built FROM poll_headers
),
dated AS (SELECT *, {_UTC_DATE.format(c="collected_at")} AS poll_date, epoch(collected_at) - built AS age FROM polls),
refreshed AS (
  SELECT feed, collected_at, built = lag(built) OVER (PARTITION BY feed ORDER BY collected_at) AS same
  FROM polls WHERE built IS NOT NULL
)
SELECT d.feed, d.poll_date, count(*) AS polls, count(*) - count(d.built) AS unset_headers,
  avg(d.age) AS avg_age_seconds, max(d.age) AS max_age_seconds, count(*) FILTER (r.same) AS unrefreshed_polls
FROM dated d LEFT JOIN refreshed r ON r.feed = d.feed AND r.collected_at = d.collected_at
GROUP BY d.feed, d.poll_date
"""

POSITION_STALENESS_REPORT_SQL = f"""WITH usable AS (
  SELECT v.*, {_UTC_DATE.format(c="v.collected_at")} AS poll_date,
         row_number() OVER (PARTITION BY vehicle_id, collected_at ORDER BY feed_pos) AS rn
  FROM vehicle_tracks v
  WHERE route_id IN (SELECT route_id FROM bus_routes) AND vehicle_id <> ''
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
),
steps AS (
  SELECT vehicle_id, poll_date, collected_at,
         coalesce(latitude = lag(latitude) OVER w AND longitude = lag(longitude) OVER w, FALSE) AS same
  FROM usable WHERE rn = 1 WINDOW w AS (PARTITION BY vehicle_id, poll_date ORDER BY collected_at)
),
stays AS (
  SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY vehicle_id, poll_date ORDER BY collected_at) AS stay
  FROM steps
),
lengths AS (
  SELECT *, epoch_us(collected_at) - min(epoch_us(collected_at)) OVER (PARTITION BY vehicle_id, poll_date, stay) AS still
  FROM stays
)
SELECT vehicle_id, poll_date, count(*) AS polls, count(*) FILTER (same) AS unchanged_polls,
  100.0 * count(*) FILTER (same) / count(*) AS unchanged_pct, max(still) / 60e6 AS longest_still_minutes
FROM lengths GROUP BY vehicle_id, poll_date
"""
