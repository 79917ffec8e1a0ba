"""Reference SQL (DuckDB dialect) for the KPI audit jobs.

DuckDB divides decimals as doubles, so the half-even rounding to one decimal
is restated in integer arithmetic on hundredths: ``n / d`` in tenths is
rounded by comparing twice the remainder with the divisor.
"""

from __future__ import annotations


def _round_tenths(num: str, den: str) -> str:
    """SQL for round-half-even(num / den, 1) with num, den integers; null if den is 0."""
    n = f"({num})"
    d = f"({den})"
    q = f"(CASE WHEN {d} = 0 THEN NULL ELSE floor({n}::HUGEINT * sign({d}) / abs({d})) END)"
    r = f"({n}::HUGEINT * sign({d}) - {q} * abs({d}))"
    return (
        f"CAST((CASE WHEN 2 * {r} < abs({d}) THEN {q} WHEN 2 * {r} > abs({d}) THEN {q} + 1 "
        f"WHEN {q} % 2 = 0 THEN {q} ELSE {q} + 1 END) / 10.0 AS DECIMAL(10,1))"
    )


_C = "CAST(round(value_current * 100) AS BIGINT)"
_B = "CAST(round(value_2019_baseline * 100) AS BIGINT)"
# 100 * (c - b) / b in tenths is 1000 * (c - b) / b, with c, b in hundredths.
_CHANGE = _round_tenths(f"1000 * ({_C} - {_B})", _B)
_OF = _round_tenths(f"1000 * {_C}", _B)

_ROWS = "rows AS (SELECT DISTINCT * FROM kpi_reports)"

KPI_PCT_CHANGE_SQL = f"""
WITH {_ROWS}
SELECT report_date, nrd_phase, metric, value_2019_baseline, value_current, {_CHANGE} AS pct_change
FROM rows WHERE nrd_phase <> 'Programme Total'
"""

KPI_TARGET_ATTAINMENT_SQL = f"""
WITH {_ROWS}
SELECT report_date, metric, value_2019_baseline, value_current, {_OF} AS attainment_pct
FROM rows WHERE nrd_phase = 'Programme Total'
"""

KPI_AUDIT_LOAD_SQL = f"""
WITH {_ROWS},
keys AS (SELECT report_date, nrd_phase, metric FROM rows GROUP BY ALL HAVING count(*) = 1)
SELECT r.*,
       CASE WHEN nrd_phase = 'Programme Total' THEN {_OF} ELSE {_CHANGE} END AS pct_change,
       CAST(strptime(report_date, '%b-%Y') AS DATE) AS report_month
FROM rows r JOIN keys USING (report_date, nrd_phase, metric)
"""

KPI_COMBINED_PHASES_SQL = f"""
WITH {_ROWS}
SELECT report_date,
       count(CASE WHEN starts_with(nrd_phase, 'Phase ') THEN 1 END) AS phases,
       CAST(sum(CASE WHEN starts_with(nrd_phase, 'Phase ') THEN value_2019_baseline END) AS DECIMAL(12,2)) AS summed_baseline,
       CAST(sum(CASE WHEN starts_with(nrd_phase, 'Phase ') THEN value_current END) AS DECIMAL(12,2)) AS summed_current,
       max(CASE WHEN nrd_phase = 'Combined Phases' THEN value_2019_baseline END) AS published_baseline,
       max(CASE WHEN nrd_phase = 'Combined Phases' THEN value_current END) AS published_current,
       CAST(max(CASE WHEN nrd_phase = 'Combined Phases' THEN value_2019_baseline END)
          - sum(CASE WHEN starts_with(nrd_phase, 'Phase ') THEN value_2019_baseline END) AS DECIMAL(12,2)) AS diff_baseline,
       CAST(max(CASE WHEN nrd_phase = 'Combined Phases' THEN value_current END)
          - sum(CASE WHEN starts_with(nrd_phase, 'Phase ') THEN value_current END) AS DECIMAL(12,2)) AS diff_current
FROM rows WHERE metric = 'pax_boardings_million' GROUP BY report_date
"""

KPI_REFORM_VS_CONTROL_SQL = f"""
WITH {_ROWS},
p AS (SELECT report_date, nrd_phase, {_CHANGE} AS pct FROM rows WHERE metric = 'pax_boardings_million')
SELECT report_date,
       max(CASE WHEN nrd_phase = 'Combined Phases' THEN pct END) AS reformed_pct,
       max(CASE WHEN nrd_phase = 'No Phase' THEN pct END) AS control_pct
FROM p GROUP BY report_date
"""

KPI_DETERIORATION_SQL = f"""
WITH {_ROWS}
SELECT report_date, nrd_phase, spine, value_2019_baseline, value_current, {_CHANGE} AS change_pct,
       CASE WHEN value_current > value_2019_baseline THEN 'worse'
            WHEN value_current < value_2019_baseline THEN 'improved'
            WHEN value_current = value_2019_baseline THEN 'unchanged' END AS verdict
FROM rows WHERE metric = 'lost_km_pct' AND starts_with(nrd_phase, 'Phase ')
"""

_METRICS = [
    "scheduled_km_million", "pax_boardings_million", "punctuality_pct", "ewt_minutes",
    "lost_km_pct", "csat_net_satisfied_pct", "cost_per_km_eur",
]

KPI_BY_SPINE_SQL = f"""
WITH {_ROWS}
SELECT report_date, nrd_phase, spine,
""" + ",\n".join(
    f"  max(CASE WHEN metric = '{m}' THEN value_2019_baseline END) AS {m}_baseline,\n"
    f"  max(CASE WHEN metric = '{m}' THEN value_current END) AS {m}_current"
    for m in _METRICS
) + """
FROM rows WHERE nrd_phase <> 'Programme Total' GROUP BY report_date, nrd_phase, spine
"""

KPI_REPORT_PERIODS_SQL = """
WITH pairs AS (SELECT DISTINCT report_date, comparison_period FROM kpi_reports),
p AS (
  SELECT report_date, comparison_period,
         CAST(try_strptime(report_date, '%b-%Y') AS DATE) AS report_month,
         regexp_extract(comparison_period, '^\\s*Q(\\d)-(\\d{4})\\s+vs\\s+Q(\\d)-(\\d{4})\\s*$', 1) AS a,
         regexp_extract(comparison_period, '^\\s*Q(\\d)-(\\d{4})\\s+vs\\s+Q(\\d)-(\\d{4})\\s*$', 2) AS b,
         regexp_extract(comparison_period, '^\\s*Q(\\d)-(\\d{4})\\s+vs\\s+Q(\\d)-(\\d{4})\\s*$', 3) AS c,
         regexp_extract(comparison_period, '^\\s*Q(\\d)-(\\d{4})\\s+vs\\s+Q(\\d)-(\\d{4})\\s*$', 4) AS d
  FROM pairs
),
m AS (SELECT report_month, CAST(row_number() OVER (ORDER BY report_month) AS INTEGER) AS report_order
      FROM (SELECT DISTINCT report_month FROM p WHERE report_month IS NOT NULL))
SELECT report_date, comparison_period, p.report_month,
       CAST(nullif(a, '') AS INTEGER) AS base_quarter, CAST(nullif(b, '') AS INTEGER) AS base_year,
       CAST(nullif(c, '') AS INTEGER) AS current_quarter, CAST(nullif(d, '') AS INTEGER) AS current_year,
       m.report_order
FROM p LEFT JOIN m ON m.report_month = p.report_month
"""
