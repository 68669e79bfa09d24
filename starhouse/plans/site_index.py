"""Growth of traffic at the same sites, free of changes in where was counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.time import utc_date
from starhouse.schemas import AUTHORITY, RAW_AUTHORITY_COLUMN, VEHICLE_COLUMNS

BASE_YEAR = 2010


def same_site_traffic_index(latest: DataFrame, w_location: DataFrame) -> DataFrame:
    """Per region, vehicle type and year after ``BASE_YEAR``: ``year_ratio`` (traffic
    against the year before at the ``site_hours`` counted in both), and
    ``traffic_index``, the product of the ratios since the base year.

    ``latest`` holds raw count rows, one per count point, date and hour. A site-hour is
    a count point and hour of a region; its traffic in a year is the mean of its counts
    of 0 or more. A missing hour belongs to no site-hour. A year is left out if its ratio
    or one before it can't be formed: no common site-hour, or no vehicle at them before."""
    regions = w_location.where("region_name IS NOT NULL").select(F.col(AUTHORITY).alias(RAW_AUTHORITY_COLUMN), "region_name").distinct()
    year = F.year(utc_date(F.unix_seconds("count_date"))).alias("year")
    # Sent to the counts, which stay where they are: counts that lie together by count point
    # are then grouped in place.
    counted = latest.where("hour IS NOT NULL AND count_date IS NOT NULL").join(F.broadcast(regions), RAW_AUTHORITY_COLUMN)
    site = ["region_name", "count_point_id", "hour"]
    yearly = counted.groupBy(*site, year).agg(*[F.avg(F.when(F.col(v) >= 0, F.col(v))).alias(v) for v in VEHICLE_COLUMNS])
    # A group of this window holds one row per year.
    before = F.lag(F.struct("year", *VEHICLE_COLUMNS)).over(Window.partitionBy(*site).orderBy("year"))
    pairs = yearly.withColumn("before", before).where("before.year = year - 1")

    def of_vehicle(v: str):
        both = F.col(v).isNotNull() & F.col(f"before.{v}").isNotNull()
        return F.struct(
            F.lit(v).alias("vehicle_type_name"),
            F.sum(F.when(both, F.col(v))).alias("now"),
            F.sum(F.when(both, F.col(f"before.{v}"))).alias("then"),
            F.count(F.when(both, 1)).alias("site_hours"),
        )

    sums = pairs.groupBy("region_name", "year").agg(F.array(*[of_vehicle(v) for v in VEHICLE_COLUMNS]).alias("sums"))
    ratios = (
        sums.select("region_name", "year", F.inline("sums"))
        .where((F.col("then") > 0) & (F.col("year") > BASE_YEAR))
        .withColumn("year_ratio", F.col("now") / F.col("then"))
    )
    since_base = Window.partitionBy("region_name", "vehicle_type_name").orderBy("year")
    chained = ratios.withColumn("ratios", F.collect_list("year_ratio").over(since_base)).where(F.size("ratios") == F.col("year") - BASE_YEAR)
    return chained.select(
        "region_name",
        "vehicle_type_name",
        "year",
        "year_ratio",
        F.aggregate("ratios", F.lit(1.0), lambda product, ratio: product * ratio).alias("traffic_index"),
        "site_hours",
    )
