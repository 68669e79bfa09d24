"""The fact table: each count row with its date, weather, road and vehicle keys.

Plan, in the order rows flow:

1. Count rows with a time and authority look up their date and road keys. These
   dimensions are bounded (by the calendar span and the road network), so Spark
   broadcasts them when their files are small, and the lookups then run inside the
   scan's stage. Doing them before the interval join replaces long road-name text
   with two 64-bit keys before the only large shuffle.
2. The interval join against the known weather intervals, partitioned by
   (authority, day): the one large shuffle of the build.
3. A narrow unpivot of the eleven vehicle columns, keeping positive counts, and a
   lookup of the vehicle key in the fixed eleven-row vehicle dimension.

Nulls never match in any lookup, so a count with a null authority, time, road
type, category or name yields nothing. Repeated count rows each yield their own
facts: the table is a bag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.intervals import DAY_SECONDS, interval_join
from starhouse.operators.reshape import unpivot_positive
from starhouse.schemas import AUTHORITY, TABLE_SCHEMAS, VEHICLE_COLUMNS

FACT_COLUMNS = TABLE_SCHEMAS["facts"].fieldNames()


def match_counts_to_weather(
    counts: DataFrame, known_intervals: DataFrame, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Pairs each count row with every known interval of its authority containing its
    time, both ends inclusive (a count on a midpoint matches both neighbours)."""
    points = counts.select("count_point_id", AUTHORITY, "unix_timestamp").where(
        F.col(AUTHORITY).isNotNull() & F.col("unix_timestamp").isNotNull()
    )
    pairs = interval_join(
        points,
        known_intervals.select(AUTHORITY, "valid_from", "valid_to", "line_id", "weather_id"),
        key=AUTHORITY,
        time="unix_timestamp",
        low="valid_from",
        high="valid_to",
        bucket_seconds=bucket_seconds,
    )
    return pairs.select("count_point_id", AUTHORITY, "unix_timestamp", "line_id", "weather_id")


def keyed_counts(
    counts: DataFrame, w_date: DataFrame, w_road_category: DataFrame, w_road_name: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The counts (as read by ``count_rows``) that have an authority, a time and a road,
    with their date and road keys and the columns named in ``carry``."""
    return (
        counts.select(
            AUTHORITY, "unix_timestamp", "road_type", "road_category", "road_name", *VEHICLE_COLUMNS, *carry
        )
        .where(F.col(AUTHORITY).isNotNull() & F.col("unix_timestamp").isNotNull())
        .join(w_date.select("unix_timestamp", "date_id"), "unix_timestamp")
        .join(
            w_road_category.select("road_type", "road_category", "road_category_id"),
            ["road_type", "road_category"],
        )
        .join(w_road_name.select("road_name", "road_name_id"), "road_name")
        .select(
            AUTHORITY, "unix_timestamp", "date_id", "road_category_id", "road_name_id", *VEHICLE_COLUMNS, *carry
        )
    )


def build_facts(
    counts: DataFrame,
    known_intervals: DataFrame,
    w_date: DataFrame,
    w_road_category: DataFrame,
    w_road_name: DataFrame,
    w_vehicle_type: DataFrame,
    bucket_seconds: int = DAY_SECONDS,
    carry: tuple[str, ...] = (),
    span: tuple[int, int] | None = None,
) -> DataFrame:
    """The facts of ``counts`` (as read by ``count_rows``) in stored column order,
    followed by the count columns named in ``carry`` (such as the shard of origin).
    ``span`` holds the times of all counts, where known."""
    keyed = keyed_counts(counts, w_date, w_road_category, w_road_name, carry)
    return facts_of_keyed(keyed, known_intervals, w_vehicle_type, bucket_seconds, carry, span)


def facts_of_keyed(
    keyed: DataFrame,
    known_intervals: DataFrame,
    w_vehicle_type: DataFrame,
    bucket_seconds: int = DAY_SECONDS,
    carry: tuple[str, ...] = (),
    span: tuple[int, int] | None = None,
) -> DataFrame:
    """The facts of counts that have their date and road keys (see ``build_facts``)."""
    matched = interval_join(
        keyed,
        known_intervals.select(AUTHORITY, "valid_from", "valid_to", "weather_id"),
        key=AUTHORITY,
        time="unix_timestamp",
        low="valid_from",
        high="valid_to",
        bucket_seconds=bucket_seconds,
        span=span,
    )
    ids = [AUTHORITY, "date_id", "weather_id", "road_category_id", "road_name_id", *carry]
    long = unpivot_positive(matched.select(*ids, *VEHICLE_COLUMNS), ids, VEHICLE_COLUMNS, "vehicle_type_name", "count")
    facts = long.join(w_vehicle_type.select("vehicle_type_name", "vehicle_type_id"), "vehicle_type_name")
    typed = [F.col(c).cast(TABLE_SCHEMAS["facts"][c].dataType).alias(c) for c in FACT_COLUMNS]
    return facts.select(*typed, *carry)


def unpivot_vehicle_counts(counts: DataFrame) -> DataFrame:
    """One row per count row and vehicle type with a positive count:
    count_point_id, count_date, hour, vehicle_type_name, count."""
    ids = ["count_point_id", "count_date", "hour"]
    return unpivot_positive(counts.select(*ids, *VEHICLE_COLUMNS), ids, VEHICLE_COLUMNS, "vehicle_type_name", "count")
