"""Reference SQL (DuckDB) for the analyses, written the plain way: slices joined
back together where the Spark plans use conditional sums and windows."""

from __future__ import annotations

from starhouse.plans.warehouse_sql import REVISED_CTES, warehouse_query
from starhouse.schemas import VEHICLE_COLUMNS


def _slice(key: str, weather: str, category: str, location: bool = False) -> str:
    loc = "JOIN w_location l USING (local_authority_ons_code)" if location else ""
    region = "l.region_name, " if location else ""
    group = "l.region_name, " if location else ""
    return f"""(SELECT {region}d.{key} AS k, sum(f.count) AS s
        FROM facts f JOIN w_weather w USING (weather_id) JOIN w_date d USING (date_id)
             JOIN w_vehicle_type v USING (vehicle_type_id) {loc}
        WHERE w.weather_category = '{weather}' AND v.vehicle_type_category = '{category}'
        GROUP BY {group}d.{key})"""


def _ratio_sql(key: str) -> str:
    return warehouse_query(
        f"""
SELECT CAST(ul.k AS INT) AS {key},
       (CAST(ul.s AS DOUBLE) / um.s) / (CAST(fl.s AS DOUBLE) / fm.s) AS ratio
FROM {_slice(key, "unfavorable", "L")} ul
JOIN {_slice(key, "unfavorable", "M")} um ON ul.k = um.k
JOIN {_slice(key, "favorable", "L")} fl ON ul.k = fl.k
JOIN {_slice(key, "favorable", "M")} fm ON ul.k = fm.k
ORDER BY 1
"""
    )


WEATHER_EFFECT_BY_MONTH_SQL = _ratio_sql("month")
WEATHER_EFFECT_BY_HOUR_SQL = _ratio_sql("hour")

WEATHER_EFFECT_BY_REGION_MONTH_SQL = warehouse_query(
    f"""
SELECT ul.region_name, CAST(ul.k AS INT) AS month,
       (CAST(ul.s AS DOUBLE) / um.s) / (CAST(fl.s AS DOUBLE) / fm.s) AS ratio
FROM {_slice("month", "unfavorable", "L", True)} ul
JOIN {_slice("month", "unfavorable", "M", True)} um ON ul.k = um.k AND ul.region_name = um.region_name
JOIN {_slice("month", "favorable", "L", True)} fl ON ul.k = fl.k AND ul.region_name = fl.region_name
JOIN {_slice("month", "favorable", "M", True)} fm ON ul.k = fm.k AND ul.region_name = fm.region_name
"""
)

_CYCLING = """
cycling AS (
    SELECT l.region_name, f.local_authority_ons_code, d.year, f.count
    FROM facts f JOIN w_date d USING (date_id) JOIN w_vehicle_type v USING (vehicle_type_id)
         LEFT JOIN w_location l USING (local_authority_ons_code)
    WHERE v.vehicle_type_genre = 'human_powered'
)
"""


def _with_cycling(select: str) -> str:
    return warehouse_query(f", {_CYCLING}\n{select}")


REGIONAL_YEARLY_CYCLING_MEAN_SQL = _with_cycling(
    """
SELECT l.region_name, CAST(d.year AS INT) AS year, avg(f.count) AS mean_count, count(*) AS fact_rows
FROM facts f JOIN w_date d USING (date_id) JOIN w_vehicle_type v USING (vehicle_type_id)
     JOIN w_location l USING (local_authority_ons_code)
WHERE v.vehicle_type_genre = 'human_powered'
GROUP BY 1, 2
"""
)

REGIONAL_CYCLING_GROWTH_SQL = warehouse_query(
    """
, means AS (
    SELECT l.region_name, d.year, avg(f.count) AS m
    FROM facts f JOIN w_date d USING (date_id) JOIN w_vehicle_type v USING (vehicle_type_id)
         JOIN w_location l USING (local_authority_ons_code)
    WHERE v.vehicle_type_genre = 'human_powered' AND l.region_name IS NOT NULL
    GROUP BY 1, 2
),
growth AS (
    SELECT a.region_name, a.year, a.m / b.m - 1 AS inc
    FROM means a JOIN means b ON a.region_name = b.region_name AND b.year = 2010
    WHERE a.year > 2010
)
SELECT region_name,
"""
    + ",\n".join(f'       max(CASE WHEN year = {y} THEN inc END) AS "{y}"' for y in range(2011, 2016))
    + "\nFROM growth GROUP BY region_name\n"
)

CYCLING_GROWTH_BY_AUTHORITY_SQL = _with_cycling(
    """
, means AS (SELECT local_authority_ons_code, year, avg(count) AS m FROM (
    SELECT f.local_authority_ons_code, d.year, f.count
    FROM facts f JOIN w_date d USING (date_id) JOIN w_vehicle_type v USING (vehicle_type_id)
    WHERE v.vehicle_type_genre = 'human_powered') GROUP BY 1, 2)
SELECT a.local_authority_ons_code, CAST(a.year AS INT) AS year, a.m / b.m - 1 AS increase
FROM means a JOIN means b ON a.local_authority_ons_code = b.local_authority_ons_code AND b.year = 2010
WHERE a.year > 2010
"""
)

REGIONAL_CYCLING_TREND_SLOPE_SQL = warehouse_query(
    """
, pts AS (
    SELECT l.region_name, d.year, avg(f.count) AS m
    FROM facts f JOIN w_date d USING (date_id) JOIN w_vehicle_type v USING (vehicle_type_id)
         JOIN w_location l USING (local_authority_ons_code)
    WHERE v.vehicle_type_genre = 'human_powered' AND l.region_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT region_name, count(*) AS years, regr_slope(m, year) AS slope, regr_intercept(m, year) AS intercept
FROM pts GROUP BY region_name HAVING count(*) >= 2
"""
)

MONTHLY_WEATHER_VEHICLE_SUMS_SQL = warehouse_query(
    """
SELECT CAST(d.month AS INT) AS month, w.weather_category, v.vehicle_type_category, CAST(sum(f.count) AS BIGINT) AS sum_count
FROM facts f JOIN w_weather w USING (weather_id) JOIN w_date d USING (date_id) JOIN w_vehicle_type v USING (vehicle_type_id)
GROUP BY 1, 2, 3
"""
)

VEHICLE_SHARE_BY_WEATHER_SQL = warehouse_query(
    """
, t AS (
    SELECT w.weather_category, v.vehicle_type_name, sum(f.count) AS total_count
    FROM facts f JOIN w_weather w USING (weather_id) JOIN w_vehicle_type v USING (vehicle_type_id)
    GROUP BY 1, 2
),
c AS (SELECT weather_category, sum(total_count) AS s FROM t GROUP BY 1)
SELECT t.weather_category, t.vehicle_type_name, CAST(t.total_count AS BIGINT) AS total_count,
       CAST(t.total_count AS DOUBLE) / c.s AS share
FROM t JOIN c USING (weather_category)
"""
)

CYCLING_SHARE_BY_REGION_YEAR_SQL = warehouse_query(
    """
SELECT l.region_name, CAST(d.year AS INT) AS year,
       CAST(sum(CASE WHEN v.vehicle_type_genre = 'human_powered' THEN f.count ELSE 0 END) AS BIGINT) AS cycles,
       CAST(sum(f.count) AS BIGINT) AS all_vehicles,
       CAST(sum(CASE WHEN v.vehicle_type_genre = 'human_powered' THEN f.count ELSE 0 END) AS DOUBLE) / sum(f.count) AS share
FROM facts f JOIN w_location l USING (local_authority_ons_code) JOIN w_date d USING (date_id)
     JOIN w_vehicle_type v USING (vehicle_type_id)
GROUP BY 1, 2
"""
)

HOURLY_PROFILE_BY_VEHICLE_TYPE_SQL = warehouse_query(
    """
SELECT v.vehicle_type_name, d.hour, avg(f.count) AS mean_count, CAST(sum(f.count) AS BIGINT) AS total_count
FROM facts f JOIN w_date d USING (date_id) JOIN w_vehicle_type v USING (vehicle_type_id)
GROUP BY 1, 2
"""
)

TOP_ROADS_BY_GOODS_VEHICLES_SQL = warehouse_query(
    """
, g AS (
    SELECT l.region_name, r.road_name, sum(f.count) AS goods
    FROM facts f JOIN w_location l USING (local_authority_ons_code) JOIN w_road_name r USING (road_name_id)
         JOIN w_vehicle_type v USING (vehicle_type_id)
    WHERE v.vehicle_type_category = 'N' AND l.region_name IS NOT NULL AND r.road_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.region_name, a.road_name, CAST(a.goods AS BIGINT) AS goods,
       CAST(1 + (SELECT count(*) FROM g b WHERE b.region_name = a.region_name AND b.goods > a.goods) AS INT) AS rank
FROM g a
WHERE 1 + (SELECT count(*) FROM g b WHERE b.region_name = a.region_name AND b.goods > a.goods) <= 10
"""
)

VEHICLE_MIX_BY_ROAD_CATEGORY_SQL = warehouse_query(
    """
, t AS (
    SELECT rc.road_type, rc.road_category, v.vehicle_type_category, sum(f.count) AS total_count
    FROM facts f JOIN w_road_category rc USING (road_category_id) JOIN w_vehicle_type v USING (vehicle_type_id)
    GROUP BY 1, 2, 3
)
SELECT road_type, road_category, vehicle_type_category, CAST(total_count AS BIGINT) AS total_count,
       CAST(total_count AS DOUBLE) / sum(total_count) OVER (PARTITION BY road_type, road_category) AS share
FROM t
"""
)

WEEKLY_TOTALS_BY_ISO_WEEK_SQL = warehouse_query(
    """
SELECT d.year, d.week_count, CAST(sum(f.count) AS BIGINT) AS total_count, count(*) AS fact_rows
FROM facts f JOIN w_date d USING (date_id) GROUP BY 1, 2
"""
)

MONTHLY_TOTALS_BY_VEHICLE_CATEGORY_SQL = warehouse_query(
    """
SELECT d.year, d.month,
       CAST(sum(CASE WHEN v.vehicle_type_category = 'L' THEN f.count END) AS BIGINT) AS "L",
       CAST(sum(CASE WHEN v.vehicle_type_category = 'M' THEN f.count END) AS BIGINT) AS "M",
       CAST(sum(CASE WHEN v.vehicle_type_category = 'N' THEN f.count END) AS BIGINT) AS "N"
FROM facts f JOIN w_date d USING (date_id) JOIN w_vehicle_type v USING (vehicle_type_id)
GROUP BY 1, 2
"""
)

COUNTS_BY_WEATHER_CONDITION_SQL = warehouse_query(
    """
SELECT w.weather_conditions, w.weather_category, v.vehicle_type_category,
       CAST(sum(f.count) AS BIGINT) AS total_count, count(*) AS fact_rows
FROM facts f JOIN w_weather w USING (weather_id) JOIN w_vehicle_type v USING (vehicle_type_id)
GROUP BY 1, 2, 3
"""
)

FACTS_WIDE_BY_VEHICLE_SQL = warehouse_query(
    "\nSELECT f.local_authority_ons_code, f.date_id, f.weather_id, f.road_category_id, f.road_name_id,\n"
    + ",\n".join(
        f"       CAST(sum(CASE WHEN v.vehicle_type_name = '{c}' THEN f.count END) AS BIGINT) AS {c}"
        for c in VEHICLE_COLUMNS
    )
    + "\nFROM facts f JOIN w_vehicle_type v USING (vehicle_type_id)\nGROUP BY 1, 2, 3, 4, 5\n"
)

REGION_AUTHORITY_ROLLUP_SQL = warehouse_query(
    """
, r AS (
    SELECT l.region_name, f.local_authority_ons_code, d.year, f.count
    FROM facts f JOIN w_location l USING (local_authority_ons_code) JOIN w_date d USING (date_id)
)
SELECT 'authority' AS level, region_name, local_authority_ons_code, year, CAST(sum(count) AS BIGINT) AS total_count
FROM r GROUP BY region_name, local_authority_ons_code, year
UNION ALL
SELECT 'region', region_name, NULL, year, CAST(sum(count) AS BIGINT) FROM r GROUP BY region_name, year
UNION ALL
SELECT 'all', NULL, NULL, year, CAST(sum(count) AS BIGINT) FROM r GROUP BY year
"""
)

STAR_JOIN_FACTS_SQL = warehouse_query(
    """
SELECT f.local_authority_ons_code, l.local_authority_name, l.region_name, d.year, d.month, d.day, d.hour,
       w.weather_conditions, w.weather_category, rc.road_type, rc.road_category, r.road_name,
       v.vehicle_type_name, v.vehicle_type_category, v.vehicle_type_genre, f.count
FROM facts f JOIN w_date d USING (date_id) JOIN w_weather w USING (weather_id)
     JOIN w_road_category rc USING (road_category_id) JOIN w_road_name r USING (road_name_id)
     JOIN w_vehicle_type v USING (vehicle_type_id) JOIN w_location l USING (local_authority_ons_code)
"""
)

UNLISTED_AUTHORITY_FACTS_SQL = warehouse_query(
    """
SELECT local_authority_ons_code, count(*) AS fact_rows, CAST(sum(count) AS BIGINT) AS total_count
FROM facts WHERE local_authority_ons_code NOT IN (SELECT local_authority_ons_code FROM w_location)
GROUP BY 1
"""
)

PUBLISHED_VIEW_COUNTS_SQL = (
    f"SELECT 'analiza1' AS view_name, (SELECT count(*) FROM ({WEATHER_EFFECT_BY_MONTH_SQL})) AS row_count\n"
    f"UNION ALL\nSELECT 'analiza2', (SELECT count(*) FROM ({REGIONAL_CYCLING_GROWTH_SQL}))"
)

HEAVY_ROADS_SQL = warehouse_query(
    """
, r AS (SELECT n.road_name, sum(f.count) AS s FROM facts f JOIN w_road_name n USING (road_name_id) GROUP BY 1)
SELECT road_name, CAST(s AS BIGINT) AS estimated_count FROM r WHERE s >= 0.01 * (SELECT sum(s) FROM r)
"""
)

WEATHER_EFFECT_BY_ROAD_CATEGORY_SQL = warehouse_query(
    """
, s AS (
    SELECT rc.road_type, rc.road_category, w.weather_category, v.vehicle_type_category, sum(f.count) AS s
    FROM facts f JOIN w_weather w USING (weather_id) JOIN w_vehicle_type v USING (vehicle_type_id)
         JOIN w_road_category rc USING (road_category_id)
    WHERE v.vehicle_type_category IN ('L', 'M')
    GROUP BY 1, 2, 3, 4
)
SELECT ul.road_type, ul.road_category, (CAST(ul.s AS DOUBLE) / um.s) / (CAST(fl.s AS DOUBLE) / fm.s) AS ratio
FROM s ul
JOIN s um ON um.road_type IS NOT DISTINCT FROM ul.road_type AND um.road_category IS NOT DISTINCT FROM ul.road_category
     AND um.weather_category = 'unfavorable' AND um.vehicle_type_category = 'M'
JOIN s fl ON fl.road_type IS NOT DISTINCT FROM ul.road_type AND fl.road_category IS NOT DISTINCT FROM ul.road_category
     AND fl.weather_category = 'favorable' AND fl.vehicle_type_category = 'L'
JOIN s fm ON fm.road_type IS NOT DISTINCT FROM ul.road_type AND fm.road_category IS NOT DISTINCT FROM ul.road_category
     AND fm.weather_category = 'favorable' AND fm.vehicle_type_category = 'M'
WHERE ul.weather_category = 'unfavorable' AND ul.vehicle_type_category = 'L'
"""
)

WEATHER_EFFECT_BY_YEAR_SQL = warehouse_query(
    """
, s AS (
    SELECT d.year, d.month, w.weather_category, v.vehicle_type_category, sum(f.count) AS s
    FROM facts f JOIN w_weather w USING (weather_id) JOIN w_vehicle_type v USING (vehicle_type_id)
         JOIN w_date d USING (date_id)
    WHERE v.vehicle_type_category IN ('L', 'M')
    GROUP BY 1, 2, 3, 4
)
SELECT CAST(ul.year AS INT) AS year, CAST(ul.month AS INT) AS month,
       (CAST(ul.s AS DOUBLE) / um.s) / (CAST(fl.s AS DOUBLE) / fm.s) AS ratio
FROM s ul
JOIN s um ON um.year = ul.year AND um.month = ul.month AND um.weather_category = 'unfavorable' AND um.vehicle_type_category = 'M'
JOIN s fl ON fl.year = ul.year AND fl.month = ul.month AND fl.weather_category = 'favorable' AND fl.vehicle_type_category = 'L'
JOIN s fm ON fm.year = ul.year AND fm.month = ul.month AND fm.weather_category = 'favorable' AND fm.vehicle_type_category = 'M'
WHERE ul.weather_category = 'unfavorable' AND ul.vehicle_type_category = 'L'
ORDER BY 1, 2
"""
)

# Sums behind the published analyses, without the facts of one shard's counts of one year.
REMAINING_SUMS_SQL = warehouse_query(
    ", parts AS ("
    + " UNION ALL ".join(
        f"SELECT local_authority_ons_code, date_id, weather_id, '{v}' AS vehicle_type_name, {v} AS count FROM matched "
        f"WHERE {v} > 0 AND NOT (shard = 'scotland' AND year(count_date) = 2011)"
        for v in VEHICLE_COLUMNS
    )
    + """)
SELECT local_authority_ons_code, year, month, weather_category, vehicle_type_name,
       count(*) AS fact_rows, CAST(sum(count) AS BIGINT) AS total_count
FROM parts JOIN w_date USING (date_id) JOIN w_weather USING (weather_id)
GROUP BY ALL
"""
)

_SITE_HOURS = "\n    UNION ALL\n".join(
    f"""    SELECT l.region_name, c.count_point_id, c.hour, CAST(year(CAST(c.count_date AS DATE)) AS INT) AS year,
           '{v}' AS vehicle_type_name, avg(c.{v}) AS mean
    FROM latest_counts c
    JOIN (SELECT DISTINCT local_authority_ons_code, region_name FROM w_location WHERE region_name IS NOT NULL) l
      USING (local_authority_ons_code)
    WHERE c.{v} >= 0 AND c.hour IS NOT NULL AND c.count_date IS NOT NULL
    GROUP BY ALL"""
    for v in VEHICLE_COLUMNS
)

SAME_SITE_TRAFFIC_INDEX_SQL = f"""{REVISED_CTES},
site_hours AS (
{_SITE_HOURS}
),
ratios AS (
    SELECT region_name, vehicle_type_name, a.year, sum(a.mean) / sum(b.mean) AS year_ratio, count(*) AS site_hours
    FROM site_hours a JOIN site_hours b USING (region_name, vehicle_type_name, count_point_id, hour)
    WHERE a.year = b.year + 1 AND a.year > 2010
    GROUP BY ALL
    HAVING sum(b.mean) > 0
)
SELECT region_name, vehicle_type_name, r.year, r.year_ratio, product(e.year_ratio) AS traffic_index, r.site_hours
FROM ratios r JOIN ratios e USING (region_name, vehicle_type_name)
WHERE e.year <= r.year
GROUP BY ALL
HAVING count(*) = r.year - 2010
"""
