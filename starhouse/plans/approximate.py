"""Cheap estimates at scale: sketches and sampling.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary,
both built into Spark as mergeable partial aggregates: each task builds a small
sketch and only sketches cross the shuffle, however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.measures import ratio_of_ratios
from starhouse.operators.reshape import unpivot_positive
from starhouse.plans.analyses import CATEGORY_PAIR, WEATHER_PAIR, weather_mix
from starhouse.schemas import AUTHORITY, RAW_AUTHORITY_COLUMN, VEHICLE_COLUMNS

# Relative standard deviation of the distinct-count sketches (about 0.5% error;
# 64 KB per group, and the groups are regions or authorities).
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_roads_by_region(counts: DataFrame, w_location: DataFrame) -> DataFrame:
    """Estimated distinct road names counted per region (exact authority match)."""
    # w_location is as small as the authority list, which has a fixed size.
    loc = F.broadcast(w_location.where(F.col("region_name").isNotNull()).select(AUTHORITY, "region_name"))
    rows = counts.select(F.col(RAW_AUTHORITY_COLUMN).alias(AUTHORITY), "road_name").join(loc, AUTHORITY)
    return rows.groupBy("region_name").agg(
        F.approx_count_distinct("road_name", DISTINCT_RSD).cast("bigint").alias("distinct_roads")
    )


def approx_distinct_sites_by_authority(counts: DataFrame) -> DataFrame:
    """Estimated distinct count points per authority code (exact text)."""
    rows = counts.where(F.col(RAW_AUTHORITY_COLUMN).isNotNull())
    return rows.groupBy(F.col(RAW_AUTHORITY_COLUMN).alias(AUTHORITY)).agg(
        F.approx_count_distinct("count_point_id", DISTINCT_RSD).cast("bigint").alias("sites")
    )


def approx_count_quantiles_by_vehicle(counts: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the positive hourly counts of
    each vehicle type."""
    long = unpivot_positive(counts.select(*VEHICLE_COLUMNS), [], VEHICLE_COLUMNS, "vehicle_type_name", "count")
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = long.groupBy("vehicle_type_name").agg(q.alias("_q"))
    return out.select(
        "vehicle_type_name",
        F.col("_q")[0].cast("int").alias("q50"),
        F.col("_q")[1].cast("int").alias("q90"),
        F.col("_q")[2].cast("int").alias("q99"),
    )


def heavy_roads(wh, min_share: float = 0.01) -> DataFrame:
    """Road names carrying at least ``min_share`` of all counted traffic.

    One pass over the facts: per-road sums are combined in each task before the
    shuffle, so the shuffle carries one partial sum per road and task; the total is
    the sum of those road sums. The estimate is the exact sum."""
    per_road = wh.table("facts").groupBy("road_name_id").agg(F.sum("count").alias("_s"))
    named = per_road.join(wh.table("w_road_name"), "road_name_id")
    # Named roads only; a single row, so every task compares its roads with the total.
    total = named.agg(F.sum("_s").alias("_total"))
    return (
        named.select("road_name", F.col("_s").cast("bigint").alias("estimated_count"))
        .crossJoin(F.broadcast(total))
        .where(F.col("estimated_count") >= F.lit(min_share) * F.col("_total"))
        .select("road_name", "estimated_count")
    )


def sampled_weather_effect_by_month(wh, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """The monthly weather ratio of ratios estimated from a Bernoulli sample of the
    facts (each fact kept with probability ``fraction``)."""
    mix = weather_mix(wh, "month", sample=(fraction, seed))
    out = ratio_of_ratios(
        mix, ["month"], "weather_category", WEATHER_PAIR, "vehicle_type_category", CATEGORY_PAIR, "count"
    )
    return out.orderBy("month")
