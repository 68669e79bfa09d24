"""Column lists and table schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven vehicle types counted at each count point, in the order of the raw
# count columns: (column name, vehicle category, genre). Category L is two- and
# three-wheelers, M passenger vehicles and N goods vehicles.
VEHICLE_TYPES: list[tuple[str, str, str]] = [
    ("pedal_cycles", "L", "human_powered"),
    ("two_wheeled_motor_vehicles", "L", "motor_powered"),
    ("cars_and_taxis", "M", "not_more_than_eight_seats"),
    ("buses_and_coaches", "M", "more_than_eight_seats"),
    ("lgvs", "N", "rigid_axle"),
    ("hgvs_2_rigid_axle", "N", "rigid_axle"),
    ("hgvs_3_rigid_axle", "N", "rigid_axle"),
    ("hgvs_4_or_more_rigid_axle", "N", "rigid_axle"),
    ("hgvs_3_or_4_articulated_axle", "N", "articulated_axle"),
    ("hgvs_5_articulated_axle", "N", "articulated_axle"),
    ("hgvs_6_articulated_axle", "N", "articulated_axle"),
]

VEHICLE_COLUMNS: list[str] = [name for name, _, _ in VEHICLE_TYPES]

# The raw count files spell the authority header this way.
RAW_AUTHORITY_COLUMN = "local_authoirty_ons_code"
AUTHORITY = "local_authority_ons_code"

# Shards of the raw count delivery, as named in the `shard` column.
SHARDS: list[str] = ["north_england", "south_england", "scotland"]

# Raw count columns and their types, as delivered.
RAW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("count_point_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("count_date", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField(RAW_AUTHORITY_COLUMN, T.StringType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("road_category", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in VEHICLE_COLUMNS]
)

RAW_COUNT_COLUMNS: list[str] = RAW_COUNT_SCHEMA.fieldNames()


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType()}


def _schema(spec: str) -> T.StructType:
    """A schema from ``name type, ...`` text (string, bigint and int only)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# Stored column order of the seven warehouse tables.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "facts": _schema(
        "local_authority_ons_code string, date_id bigint, weather_id bigint, "
        "road_category_id bigint, road_name_id bigint, vehicle_type_id bigint, count int"
    ),
    "w_date": _schema(
        "year int, month int, day int, week_count int, hour int, unix_timestamp bigint, date_id bigint"
    ),
    "w_location": _schema(
        "local_authority_ons_code string, local_authority_name string, region_name string"
    ),
    "w_road_category": _schema("road_type string, road_category string, road_category_id bigint"),
    "w_road_name": _schema("road_name string, road_name_id bigint"),
    "w_vehicle_type": _schema(
        "vehicle_type_name string, vehicle_type_category string, vehicle_type_genre string, "
        "vehicle_type_id bigint"
    ),
    "w_weather": _schema("weather_conditions string, weather_category string, weather_id bigint"),
}

DIMENSIONS: list[str] = [
    "w_date",
    "w_location",
    "w_road_category",
    "w_road_name",
    "w_vehicle_type",
    "w_weather",
]

# Build order: dimensions first, facts last (facts look their keys up).
WAREHOUSE_TABLES: list[str] = DIMENSIONS + ["facts"]

# Surrogate id column of each dimension that has one.
DIMENSION_IDS: dict[str, str] = {
    "w_date": "date_id",
    "w_road_category": "road_category_id",
    "w_road_name": "road_name_id",
    "w_vehicle_type": "vehicle_type_id",
    "w_weather": "weather_id",
}

# Natural key of each dimension.
DIMENSION_KEYS: dict[str, list[str]] = {
    "w_date": ["year", "month", "day", "week_count", "hour", "unix_timestamp"],
    "w_location": ["local_authority_ons_code", "local_authority_name", "region_name"],
    "w_road_category": ["road_type", "road_category"],
    "w_road_name": ["road_name"],
    "w_vehicle_type": ["vehicle_type_name"],
    "w_weather": ["weather_conditions"],
}
