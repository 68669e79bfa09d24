"""The warehouse written as plain SQL for DuckDB, over views named like the raw
tables (``traffic_counts``, ``weather_log``, ``regions``, ``authorities``).

It is the straightforward formulation (a window per authority, a ``BETWEEN``
join, eleven ``UNION ALL`` branches), kept as an independent check of the Spark
plans, which are partitioned and bucketed differently. ``WAREHOUSE_CTES`` defines
one common table expression per warehouse table; the analyses' reference queries
append their ``SELECT`` to it.
"""

from __future__ import annotations

from starhouse.functions.keys import stable_id_sql
from starhouse.schemas import VEHICLE_COLUMNS, VEHICLE_TYPES

_VEHICLE_ROWS = ",\n        ".join(f"('{name}', '{cat}', '{genre}')" for name, cat, genre in VEHICLE_TYPES)

_UNPIVOT = "\n    UNION ALL\n".join(
    f"    SELECT local_authority_ons_code, date_id, weather_id, road_category_id, road_name_id, shard, "
    f"'{v}' AS vehicle_type_name, {v} AS count FROM matched WHERE {v} > 0"
    for v in VEHICLE_COLUMNS
)

_DATE_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})"

_COUNT_ROWS_TEMPLATE = f"""
SELECT count_point_id, shard, count_date, hour,
       CAST(floor(epoch(count_date)) AS BIGINT) + 3600 * CAST(hour AS BIGINT) AS unix_timestamp,
       local_authoirty_ons_code AS local_authority_ons_code, road_name, road_type, road_category,
       {", ".join(VEHICLE_COLUMNS)}
FROM {{source}}
"""
COUNT_ROWS_SQL = _COUNT_ROWS_TEMPLATE.format(source="traffic_counts")

# The row of each count point, date and hour stored last.
LATEST_RAW_SQL = """
SELECT * EXCLUDE (pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY count_point_id, count_date, hour ORDER BY pos DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM traffic_counts)
    WHERE count_date IS NOT NULL AND hour IS NOT NULL
) WHERE rn = 1
"""

PARSED_LOG_SQL = f"""
SELECT line_id,
       string_split(regexp_replace(line, ' +$', ''), ' ')[5] AS local_authority_ons_code,
       CAST(epoch(TRY(make_timestamp(
           TRY_CAST(regexp_extract(stamp, '{_DATE_RE}', 3) AS INT),
           TRY_CAST(regexp_extract(stamp, '{_DATE_RE}', 2) AS INT),
           TRY_CAST(regexp_extract(stamp, '{_DATE_RE}', 1) AS INT),
           TRY_CAST(regexp_extract(stamp, '{_DATE_RE}', 4) AS INT),
           TRY_CAST(regexp_extract(stamp, '{_DATE_RE}', 5) AS INT),
           0))) AS BIGINT) AS unix_timestamp,
       trim(string_split(regexp_replace(line, ':+$', ''), ':')[3], ' ') AS condition
FROM (
    SELECT line_id, line,
           string_split(regexp_replace(line, ' +$', ''), ' ')[7] || ' ' ||
           string_split(regexp_replace(line, ' +$', ''), ' ')[9] AS stamp
    FROM weather_log
)
"""

INTERVALS_SQL = """
SELECT line_id, local_authority_ons_code, unix_timestamp, condition, prev_timestamp, next_timestamp,
       unix_timestamp - (unix_timestamp - prev_timestamp) / 2.0 AS valid_from,
       unix_timestamp + (next_timestamp - unix_timestamp) / 2.0 AS valid_to
FROM (
    SELECT *,
           lag(unix_timestamp) OVER w AS prev_timestamp,
           lead(unix_timestamp) OVER w AS next_timestamp
    FROM parsed_log
    WINDOW w AS (PARTITION BY local_authority_ons_code
                 ORDER BY unix_timestamp ASC NULLS FIRST, condition ASC NULLS FIRST, line_id)
)
"""

_CTES_TEMPLATE = f"""
WITH counts AS ({COUNT_ROWS_SQL}),
latest_raw AS ({LATEST_RAW_SQL}),
latest_counts AS ({_COUNT_ROWS_TEMPLATE.format(source="latest_raw")}),
parsed_log AS ({PARSED_LOG_SQL}),
intervals AS ({INTERVALS_SQL}),
w_date AS (
    SELECT *, {stable_id_sql("year", "month", "day", "week_count", "hour", "unix_timestamp")} AS date_id
    FROM (
        SELECT DISTINCT CAST(year(CAST(count_date AS DATE)) AS INT) AS year,
               CAST(month(CAST(count_date AS DATE)) AS INT) AS month,
               CAST(day(CAST(count_date AS DATE)) AS INT) AS day,
               CAST(week(CAST(count_date AS DATE)) AS INT) AS week_count,
               hour, unix_timestamp
        FROM counts
    )
),
w_location AS (
    SELECT DISTINCT a.local_authority_ons_code, a.local_authority_name, r.region_name
    FROM authorities a JOIN regions r ON a.region_ons_code = r.region_ons_code AND a.shard = r.shard
),
w_road_category AS (
    SELECT *, {stable_id_sql("road_type", "road_category")} AS road_category_id
    FROM (SELECT DISTINCT road_type, road_category FROM counts)
),
w_road_name AS (
    SELECT *, {stable_id_sql("road_name")} AS road_name_id
    FROM (SELECT DISTINCT road_name FROM counts)
),
w_vehicle_type AS (
    SELECT *, {stable_id_sql("vehicle_type_name")} AS vehicle_type_id
    FROM (VALUES
        {_VEHICLE_ROWS}
    ) AS v(vehicle_type_name, vehicle_type_category, vehicle_type_genre)
),
w_weather AS (
    SELECT weather_conditions,
           CASE WHEN contains(weather_conditions, 'Fine') THEN 'favorable' ELSE 'unfavorable' END
               AS weather_category,
           {stable_id_sql("weather_conditions")} AS weather_id
    FROM (
        SELECT DISTINCT trim(string_split(line, ':')[3], ' ') AS weather_conditions FROM weather_log
    )
    WHERE weather_conditions IS NOT NULL AND weather_conditions NOT IN ('null', 'Unknown')
),
known_intervals AS (
    SELECT i.line_id, i.local_authority_ons_code, i.valid_from, i.valid_to, w.weather_id, w.weather_category
    FROM intervals i JOIN w_weather w ON i.condition = w.weather_conditions
),
matched AS (
    SELECT c.*, d.date_id, k.weather_id, rc.road_category_id, rn.road_name_id
    FROM {{fact_counts}} c
    JOIN w_date d ON d.unix_timestamp = c.unix_timestamp
    JOIN known_intervals k ON k.local_authority_ons_code = c.local_authority_ons_code
         AND c.unix_timestamp BETWEEN k.valid_from AND k.valid_to
    JOIN w_road_category rc ON rc.road_type = c.road_type AND rc.road_category = c.road_category
    JOIN w_road_name rn ON rn.road_name = c.road_name
),
facts_with_shard AS (
    SELECT u.local_authority_ons_code, u.date_id, u.weather_id, u.road_category_id, u.road_name_id,
           v.vehicle_type_id, CAST(u.count AS INT) AS count, u.shard
    FROM (
{_UNPIVOT}
    ) u JOIN w_vehicle_type v USING (vehicle_type_name)
),
facts AS (
    SELECT local_authority_ons_code, date_id, weather_id, road_category_id, road_name_id, vehicle_type_id, count
    FROM facts_with_shard
)
"""


WAREHOUSE_CTES = _CTES_TEMPLATE.replace("{fact_counts}", "counts")
# As WAREHOUSE_CTES, but the facts come from the newest revision of each count.
REVISED_CTES = _CTES_TEMPLATE.replace("{fact_counts}", "latest_counts")


def warehouse_query(select: str) -> str:
    """A reference query: the warehouse CTEs followed by ``select``."""
    return WAREHOUSE_CTES + select


# Reference queries of the warehouse tables themselves.
FACTS_SQL = warehouse_query("SELECT * FROM facts")
REVISED_FACTS_SQL = REVISED_CTES + "SELECT * FROM facts"
W_DATE_SQL = warehouse_query("SELECT * FROM w_date")
W_LOCATION_SQL = warehouse_query("SELECT * FROM w_location")
W_ROAD_CATEGORY_SQL = warehouse_query("SELECT * FROM w_road_category")
W_ROAD_NAME_SQL = warehouse_query("SELECT * FROM w_road_name")
W_VEHICLE_TYPE_SQL = warehouse_query("SELECT * FROM w_vehicle_type")
W_WEATHER_SQL = warehouse_query("SELECT * FROM w_weather")
FACT_ROW_COUNT_SQL = warehouse_query("SELECT count(*) AS fact_rows FROM facts")
COUNT_ROWS_REFERENCE_SQL = warehouse_query("SELECT * FROM counts")
PARSED_LOG_REFERENCE_SQL = warehouse_query("SELECT * FROM parsed_log")
INTERVALS_REFERENCE_SQL = warehouse_query("SELECT * FROM intervals")
KNOWN_INTERVALS_SQL = warehouse_query("SELECT * FROM known_intervals")
MATCHED_COUNTS_SQL = warehouse_query(
    "SELECT c.count_point_id, c.local_authority_ons_code, c.unix_timestamp, k.line_id, k.weather_id "
    "FROM counts c JOIN known_intervals k ON k.local_authority_ons_code = c.local_authority_ons_code "
    "AND c.unix_timestamp BETWEEN k.valid_from AND k.valid_to"
)
UNPIVOTED_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT count_point_id, count_date, hour, '{v}' AS vehicle_type_name, {v} AS count "
    f"FROM traffic_counts WHERE {v} > 0"
    for v in VEHICLE_COLUMNS
)

_TABLES = ["facts", "w_date", "w_location", "w_road_category", "w_road_name", "w_vehicle_type", "w_weather"]

# Row count of each warehouse table after a build (or a resumed build, or a restore).
TABLE_ROW_COUNTS_SQL = warehouse_query(
    "\n" + "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _TABLES)
)

# Two correct builds: equal counts and no differing rows.
REBUILD_COMPARISON_SQL = warehouse_query(
    "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows_first, count(*) AS rows_second, 0 AS differing_rows FROM {t}"
        for t in _TABLES
    )
)

# Dimensions after the upsert: the whole table's members, no id changed.
UPSERTED_DIMENSIONS_SQL = warehouse_query(
    "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows, 0 AS changed_ids FROM {t}"
        for t in ["w_date", "w_road_category", "w_road_name"]
    )
)

# Rows per export file: one per dimension and one per shard of origin of the facts.
EXPORT_ROW_COUNTS_SQL = warehouse_query(
    "\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'e_{t}.csv' AS file_name, count(*) AS row_count FROM {t}" for t in _TABLES if t != "facts"
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'e_facts_{s}.csv', count(*) FROM facts_with_shard WHERE shard = '{s}'"
        for s in ["north_england", "south_england", "scotland"]
    )
)

# Ids unique and every fact key resolving.
DIMENSION_KEY_AUDIT_SQL = warehouse_query(
    "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {i}) AS distinct_ids, "
        f"(SELECT count(*) FROM facts WHERE {i} NOT IN (SELECT {i} FROM {t})) AS orphan_facts FROM {t}"
        for t, i in [
            ("w_date", "date_id"),
            ("w_road_category", "road_category_id"),
            ("w_road_name", "road_name_id"),
            ("w_vehicle_type", "vehicle_type_id"),
            ("w_weather", "weather_id"),
        ]
    )
)

# The facts with each id replaced by its dimension row's values.
_READABLE = """
SELECT f.local_authority_ons_code, d.unix_timestamp, w.weather_conditions, rc.road_type, rc.road_category,
       rn.road_name, v.vehicle_type_name, f.count
FROM facts f JOIN w_date d USING (date_id) JOIN w_weather w USING (weather_id)
     JOIN w_road_category rc USING (road_category_id) JOIN w_road_name rn USING (road_name_id)
     JOIN w_vehicle_type v USING (vehicle_type_id)
"""
READABLE_FACTS_SQL = warehouse_query(_READABLE)
READABLE_REVISED_FACTS_SQL = REVISED_CTES + _READABLE

# Every count row with its outcome and the number of facts made from each of its values.
_OUTCOMES = """,
numbered AS (SELECT *, row_number() OVER () AS row_id FROM counts),
hits AS (
    SELECT row_id, count(*) AS intervals
    FROM numbered c JOIN known_intervals k ON k.local_authority_ons_code = c.local_authority_ons_code
         AND c.unix_timestamp BETWEEN k.valid_from AND k.valid_to
    GROUP BY row_id
),
outcomes AS (
    SELECT c.*, CASE WHEN c.unix_timestamp IS NULL THEN 'no_time'
                     WHEN local_authority_ons_code IS NULL THEN 'no_authority'
                     WHEN intervals IS NULL THEN 'no_weather'
                     WHEN road_name IS NULL OR road_type IS NULL OR road_category IS NULL THEN 'no_road'
                     WHEN intervals * dates = 1 THEN 'stored_once' ELSE 'stored_repeatedly' END AS outcome,
           CASE WHEN road_name IS NULL OR road_type IS NULL OR road_category IS NULL OR intervals IS NULL
                THEN 0 ELSE intervals * dates END AS copies
    FROM numbered c LEFT JOIN hits USING (row_id)
         LEFT JOIN (SELECT unix_timestamp, count(*) AS dates FROM w_date GROUP BY 1) d ON d.unix_timestamp = c.unix_timestamp
)
"""
RECONCILED_COUNTS_SQL = warehouse_query(
    _OUTCOMES
    + "\nUNION ALL\n".join(
        f"SELECT outcome, '{v}' AS vehicle_type_name, count(*) AS count_rows, CAST(sum({v}) AS BIGINT) AS vehicles, "
        f"CAST(sum(copies) AS BIGINT) AS fact_rows, CAST(sum(copies * {v}) AS BIGINT) AS fact_vehicles "
        f"FROM outcomes WHERE {v} > 0 GROUP BY outcome"
        for v in VEHICLE_COLUMNS
    )
)
