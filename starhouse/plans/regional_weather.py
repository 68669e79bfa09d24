"""Weather for the counts that have none of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.intervals import interval_join
from starhouse.schemas import AUTHORITY


def regional_weather_for_lost_counts(counts: DataFrame, known_intervals: DataFrame, w_location: DataFrame) -> DataFrame:
    """Each count row (as read by ``count_rows``) that has an authority and a time but no
    known weather then, with the prevailing weather of the other authorities of its region.

    ``favorable_authorities`` and ``unfavorable_authorities`` count the neighbours with
    such an interval at that time; one on the edge of both counts in both.
    ``weather_category`` is the more frequent one, null if they are equal.

    Weather depends on authority and time alone, so it is looked up once for each such
    pair, however many counts share it."""
    moment = [AUTHORITY, "unix_timestamp"]
    rows = counts.where(F.col(AUTHORITY).isNotNull() & F.col("unix_timestamp").isNotNull()).select("count_point_id", *moment)
    moments = rows.select(*moment).distinct()
    bounds = {"time": "unix_timestamp", "low": "valid_from", "high": "valid_to"}
    covered = interval_join(moments, known_intervals.select(AUTHORITY, "valid_from", "valid_to"), AUTHORITY, **bounds)
    lost = moments.join(covered.select(*moment).distinct(), moment, "left_anti")

    places = w_location.where("region_name IS NOT NULL").select("region_name", AUTHORITY).distinct()
    others = places.withColumnRenamed(AUTHORITY, "neighbour")
    neighbours = places.join(others, "region_name").where(F.col(AUTHORITY) != F.col("neighbour")).select(AUTHORITY, "neighbour").distinct()
    seen = interval_join(
        lost.join(neighbours, AUTHORITY),
        known_intervals.select(F.col(AUTHORITY).alias("observed_at"), "valid_from", "valid_to", "weather_category"),
        "neighbour",
        interval_key="observed_at",
        **bounds,
    )
    votes = seen.select(*moment, "neighbour", "weather_category").distinct().groupBy(*moment).agg(
        *[F.count(F.when(F.col("weather_category") == c, 1)).alias(f"{c}_authorities") for c in ("favorable", "unfavorable")]
    )
    answers = lost.join(votes, moment, "left").na.fill(0, ["favorable_authorities", "unfavorable_authorities"])
    favorable, unfavorable = F.col("favorable_authorities"), F.col("unfavorable_authorities")
    prevailing = F.when(favorable > unfavorable, "favorable").when(favorable < unfavorable, "unfavorable")
    return rows.join(answers, moment).select("count_point_id", *moment, favorable, unfavorable, prevailing.alias("weather_category"))
