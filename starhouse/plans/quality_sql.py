"""Reference SQL (DuckDB) for the data-quality jobs, over views named like the
raw tables."""

from __future__ import annotations

from starhouse.plans.warehouse_sql import WAREHOUSE_CTES, warehouse_query
from starhouse.schemas import RAW_COUNT_COLUMNS, VEHICLE_COLUMNS

_POSITIVE = " + ".join(f"CASE WHEN {c} > 0 THEN {c} ELSE 0 END" for c in VEHICLE_COLUMNS)

DAILY_AUTHORITY_TOTALS_SQL = f"""
SELECT local_authoirty_ons_code AS local_authority_ons_code, count_date, count(*) AS rows,
       CAST(sum({_POSITIVE}) AS BIGINT) AS vehicles,
       CAST(sum(CASE WHEN pedal_cycles > 0 THEN pedal_cycles ELSE 0 END) AS BIGINT) AS cycles
FROM traffic_counts
WHERE local_authoirty_ons_code IS NOT NULL AND count_date IS NOT NULL
GROUP BY 1, 2
"""

CONDITION_FREQUENCY_BY_AUTHORITY_SQL = warehouse_query(
    """
SELECT local_authority_ons_code, condition, count(*) AS observations
FROM parsed_log WHERE local_authority_ons_code IS NOT NULL GROUP BY 1, 2
"""
)

OBSERVATION_GAP_STATISTICS_SQL = warehouse_query(
    """
SELECT local_authority_ons_code, count(*) AS gaps, min(unix_timestamp - prev_timestamp) AS min_gap,
       max(unix_timestamp - prev_timestamp) AS max_gap, avg(unix_timestamp - prev_timestamp) AS mean_gap
FROM intervals
WHERE local_authority_ons_code IS NOT NULL AND unix_timestamp IS NOT NULL AND prev_timestamp IS NOT NULL
GROUP BY 1
"""
)

_NEGATIVE = " OR ".join(f"{c} < 0" for c in VEHICLE_COLUMNS)

VALIDATE_COUNT_ROWS_SQL = f"""
WITH t AS (SELECT * FROM traffic_counts)
SELECT count_point_id, count_date, hour, 'null_authority' AS rule FROM t WHERE local_authoirty_ons_code IS NULL
UNION ALL
SELECT count_point_id, count_date, hour, 'unlisted_authority' FROM t
WHERE local_authoirty_ons_code IS NOT NULL
  AND local_authoirty_ons_code NOT IN (SELECT local_authority_ons_code FROM authorities
                                      WHERE local_authority_ons_code IS NOT NULL)
UNION ALL
SELECT count_point_id, count_date, hour, 'null_date' FROM t WHERE count_date IS NULL
UNION ALL
SELECT count_point_id, count_date, hour, 'bad_hour' FROM t WHERE hour IS NULL OR hour < 0 OR hour > 23
UNION ALL
SELECT count_point_id, count_date, hour, 'null_road' FROM t
WHERE road_name IS NULL OR road_type IS NULL OR road_category IS NULL
UNION ALL
SELECT count_point_id, count_date, hour, 'negative_count' FROM t WHERE coalesce({_NEGATIVE}, false)
"""

QUARANTINE_WEATHER_LINES_SQL = warehouse_query(
    """
SELECT line_id, 'no_authority' AS reason FROM parsed_log
WHERE local_authority_ons_code IS NULL OR local_authority_ons_code = ''
UNION ALL
SELECT line_id, 'bad_time' FROM parsed_log WHERE unix_timestamp IS NULL
UNION ALL
SELECT line_id, 'no_condition' FROM parsed_log WHERE condition IS NULL
"""
)

_ALL = ", ".join(RAW_COUNT_COLUMNS)

DUPLICATE_COUNT_ROWS_SQL = f"""
SELECT count_point_id, count_date, hour, local_authoirty_ons_code, cars_and_taxis, count(*) AS copies
FROM traffic_counts GROUP BY {_ALL} HAVING count(*) >= 2
"""

LATEST_COUNT_REVISIONS_SQL = f"""
SELECT {_ALL} FROM (
    SELECT *, row_number() OVER (PARTITION BY count_point_id, count_date, hour ORDER BY pos DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM traffic_counts)
    WHERE count_date IS NOT NULL AND hour IS NOT NULL
) WHERE rn = 1
"""

UNMATCHED_COUNTS_BY_AUTHORITY_SQL = warehouse_query(
    """
, pts AS (
    SELECT row_number() OVER () AS pos, local_authority_ons_code, unix_timestamp FROM counts
    WHERE local_authority_ons_code IS NOT NULL AND unix_timestamp IS NOT NULL
),
hit AS (
    SELECT DISTINCT p.pos FROM pts p JOIN known_intervals k
      ON k.local_authority_ons_code = p.local_authority_ons_code
     AND p.unix_timestamp BETWEEN k.valid_from AND k.valid_to
)
SELECT local_authority_ons_code, count(*) AS count_rows,
       count(*) FILTER (WHERE pos NOT IN (SELECT pos FROM hit)) AS unmatched_rows
FROM pts GROUP BY 1
"""
)

TIED_WEATHER_OBSERVATIONS_SQL = warehouse_query(
    """
SELECT local_authority_ons_code, unix_timestamp, count(*) AS observations,
       count(DISTINCT condition) AS distinct_conditions
FROM parsed_log WHERE local_authority_ons_code IS NOT NULL AND unix_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""
)

LOCATION_CONFLICTS_SQL = """
SELECT DISTINCT 'two_names' AS issue, local_authority_ons_code FROM authorities
WHERE local_authority_name IS NOT NULL
GROUP BY local_authority_ons_code HAVING count(DISTINCT local_authority_name) >= 2
UNION
SELECT DISTINCT 'region_in_other_shard', a.local_authority_ons_code FROM authorities a
WHERE a.region_ons_code IN (SELECT region_ons_code FROM regions)
  AND NOT EXISTS (SELECT 1 FROM regions r WHERE r.region_ons_code = a.region_ons_code AND r.shard = a.shard)
UNION
SELECT DISTINCT 'region_missing', a.local_authority_ons_code FROM authorities a
WHERE a.region_ons_code IS NULL OR a.region_ons_code NOT IN (SELECT region_ons_code FROM regions)
"""

WEATHER_CONDITION_HOLES_SQL = warehouse_query(
    """
, flagged AS (
    SELECT i.*, i.line_id NOT IN (SELECT line_id FROM known_intervals) AS hole FROM intervals i
    WHERE i.local_authority_ons_code IS NOT NULL
)
SELECT local_authority_ons_code, count(*) AS observations, count(*) FILTER (WHERE hole) AS hole_observations,
       coalesce(sum(valid_to - valid_from) FILTER (WHERE hole AND valid_from IS NOT NULL AND valid_to IS NOT NULL), 0.0)
           AS hole_seconds
FROM flagged GROUP BY 1
"""
)

DISTINCT_COUNT_ROWS_SQL = f"SELECT DISTINCT {_ALL} FROM traffic_counts"

HOURLY_VEHICLE_TOTALS_SQL = f"""
SELECT local_authoirty_ons_code AS local_authority_ons_code, count_date, hour, count(*) AS rows,
       CAST(sum({_POSITIVE}) AS BIGINT) AS vehicles
FROM traffic_counts
WHERE local_authoirty_ons_code IS NOT NULL AND count_date IS NOT NULL AND hour IS NOT NULL
GROUP BY 1, 2, 3
"""

LATE_COUNT_REPORT_SQL = """
SELECT CAST(days_late AS INT) AS days_late, count(*) AS rows FROM (
    SELECT date_diff('day', CAST(count_date AS DATE),
                     CAST(max(count_date) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DATE))
           AS days_late, count_date
    FROM (SELECT *, row_number() OVER () AS pos FROM traffic_counts)
) WHERE count_date IS NOT NULL AND days_late > 0
GROUP BY 1
"""

WEATHER_MATCH_RATE_BY_MONTH_SQL = warehouse_query(
    """
, pts AS (
    SELECT row_number() OVER () AS pos, local_authority_ons_code, unix_timestamp, count_date FROM counts
    WHERE local_authority_ons_code IS NOT NULL AND unix_timestamp IS NOT NULL
),
hit AS (
    SELECT DISTINCT p.pos FROM pts p JOIN known_intervals k
      ON k.local_authority_ons_code = p.local_authority_ons_code
     AND p.unix_timestamp BETWEEN k.valid_from AND k.valid_to
)
SELECT CAST(year(count_date) AS INT) AS year, CAST(month(count_date) AS INT) AS month, count(*) AS count_rows,
       count(*) FILTER (WHERE pos IN (SELECT pos FROM hit)) AS matched_rows,
       CAST(count(*) FILTER (WHERE pos IN (SELECT pos FROM hit)) AS DOUBLE) / count(*) AS match_rate
FROM pts GROUP BY 1, 2
"""
)

COUNT_POINT_COVERAGE_SQL = """
WITH d AS (
    SELECT count_point_id, count_date, count(DISTINCT hour) AS h, min(hour) AS f, max(hour) AS l
    FROM traffic_counts WHERE count_date IS NOT NULL AND hour BETWEEN 0 AND 23
    GROUP BY 1, 2
)
SELECT count_point_id, CAST(year(count_date) AS INT) AS year, count(*) AS days, CAST(sum(h) AS BIGINT) AS counted_hours,
       CAST(sum(l - f + 1) AS BIGINT) AS expected_hours, CAST(sum(h) AS DOUBLE) / sum(l - f + 1) AS coverage
FROM d GROUP BY 1, 2
"""

REGIONAL_WEATHER_FOR_LOST_COUNTS_SQL = f"""{WAREHOUSE_CTES},
lost AS (
    SELECT count_point_id, local_authority_ons_code, unix_timestamp
    FROM counts c
    WHERE local_authority_ons_code IS NOT NULL AND unix_timestamp IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM known_intervals k
        WHERE k.local_authority_ons_code = c.local_authority_ons_code AND c.unix_timestamp BETWEEN k.valid_from AND k.valid_to
    )
),
votes AS (
    SELECT m.local_authority_ons_code, m.unix_timestamp,
           count(DISTINCT k.local_authority_ons_code) FILTER (k.weather_category = 'favorable') AS favorable,
           count(DISTINCT k.local_authority_ons_code) FILTER (k.weather_category = 'unfavorable') AS unfavorable
    FROM (SELECT DISTINCT local_authority_ons_code, unix_timestamp FROM lost) m
    JOIN w_location own ON own.local_authority_ons_code = m.local_authority_ons_code
    JOIN w_location other ON other.region_name = own.region_name AND other.local_authority_ons_code <> m.local_authority_ons_code
    JOIN known_intervals k ON k.local_authority_ons_code = other.local_authority_ons_code
         AND m.unix_timestamp BETWEEN k.valid_from AND k.valid_to
    GROUP BY ALL
)
SELECT count_point_id, local_authority_ons_code, unix_timestamp,
       coalesce(favorable, 0) AS favorable_authorities, coalesce(unfavorable, 0) AS unfavorable_authorities,
       CASE WHEN favorable > unfavorable THEN 'favorable' WHEN favorable < unfavorable THEN 'unfavorable' END AS weather_category
FROM lost LEFT JOIN votes USING (local_authority_ons_code, unix_timestamp)
"""
