"""The dimensions derived from counts, the location lists and the vehicle list.

Every dimension is a distinct projection (map-side combined, so only distinct
members cross the shuffle) followed by a stable id computed from the member's
natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.keys import stable_id
from starhouse.functions.time import utc_date
from starhouse.schemas import AUTHORITY, DIMENSION_IDS, DIMENSION_KEYS, TABLE_SCHEMAS, VEHICLE_TYPES


def date_members(counts: DataFrame, *carry: str) -> DataFrame:
    """Calendar parts of each count row (``counts`` as read by ``count_rows``), followed
    by the columns named in ``carry``."""
    # The UTC calendar date of count_date, independent of the session time zone.
    day = utc_date(F.unix_seconds(F.col("count_date")))
    return counts.select(
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week_count"),
        F.col("hour"),
        F.col("unix_timestamp"),
        *carry,
    )


def date_dimension(counts: DataFrame) -> DataFrame:
    """w_date: one row per distinct (year, month, day, ISO week, hour, epoch).

    ``year`` is the calendar year while ``week_count`` is the ISO week, so
    2010-01-01 is year 2010, week 53. Hour 24 is kept as given."""
    members = date_members(counts).distinct()
    return members.withColumn("date_id", stable_id(*DIMENSION_KEYS["w_date"]))


def count_dimensions(counts: DataFrame) -> DataFrame:
    """The distinct members of w_date, w_road_category and w_road_name, from one pass over
    the counts: ``dimension`` names the table, and its columns are filled. ``members_of``
    takes one table's rows."""
    parts = {"w_date": DIMENSION_KEYS["w_date"], "w_road_category": ["road_type", "road_category"], "w_road_name": ["road_name"]}
    fields = {f: t for name, cols in parts.items() for f, t in ((c, TABLE_SCHEMAS[name][c].dataType) for c in cols)}
    rows = date_members(counts, "road_type", "road_category", "road_name")
    members = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), *[(F.col(f) if f in cols else F.lit(None)).cast(t).alias(f) for f, t in fields.items()])
            for name, cols in parts.items()
        ]
    )
    return rows.select(F.inline(members)).distinct()


def members_of(members: DataFrame, table: str) -> DataFrame:
    """One dimension with its ids, from the rows of ``count_dimensions``."""
    key = DIMENSION_KEYS[table]
    id_col = DIMENSION_IDS[table]
    return members.where(F.col("dimension") == table).select(*key, stable_id(*key).alias(id_col))


def location_dimension(regions: DataFrame, authorities: DataFrame) -> DataFrame:
    """w_location: authorities joined to regions of the same shard, distinct
    (code, name, region name). Text is kept exactly; nulls never join."""
    joined = authorities.alias("a").join(
        regions.alias("r"),
        (F.col("a.region_ons_code") == F.col("r.region_ons_code")) & (F.col("a.shard") == F.col("r.shard")),
    )
    return joined.select(
        F.col(f"a.{AUTHORITY}").alias(AUTHORITY),
        F.col("a.local_authority_name").alias("local_authority_name"),
        F.col("r.region_name").alias("region_name"),
    ).distinct()


def road_category_dimension(counts: DataFrame) -> DataFrame:
    """w_road_category: distinct (road_type, road_category), nulls kept as members."""
    members = counts.select("road_type", "road_category").distinct()
    return members.withColumn("road_category_id", stable_id("road_type", "road_category"))


def road_name_dimension(counts: DataFrame) -> DataFrame:
    """w_road_name: distinct road names exactly as delivered, a null name included."""
    members = counts.select("road_name").distinct()
    return members.withColumn("road_name_id", stable_id("road_name"))


def vehicle_type_dimension(spark: SparkSession) -> DataFrame:
    """w_vehicle_type: the fixed list of vehicle types with category and genre."""
    schema = TABLE_SCHEMAS["w_vehicle_type"]
    rows = [(name, cat, genre, None) for name, cat, genre in VEHICLE_TYPES]
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("vehicle_type_id", stable_id("vehicle_type_name"))
