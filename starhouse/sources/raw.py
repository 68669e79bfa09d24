"""The raw inputs of a warehouse build.

A raw folder holds four Parquet tables: ``traffic_counts`` (hourly counts of the
three shards, with a ``shard`` column), ``weather_log`` (one row per log line,
``line_id`` and ``line``), ``regions`` and ``authorities``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ["traffic_counts", "weather_log", "regions", "authorities"]


@dataclass(frozen=True)
class RawInputs:
    counts: DataFrame
    weather_log: DataFrame
    regions: DataFrame
    authorities: DataFrame

    def with_counts(self, counts: DataFrame) -> "RawInputs":
        return replace(self, counts=counts)


def raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw Parquet table of ``raw_dir``."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


def load_raw(spark: SparkSession, raw_dir: str) -> RawInputs:
    """The four raw tables of ``raw_dir``, lazily."""
    return RawInputs(
        counts=raw_table(spark, raw_dir, "traffic_counts"),
        weather_log=raw_table(spark, raw_dir, "weather_log"),
        regions=raw_table(spark, raw_dir, "regions"),
        authorities=raw_table(spark, raw_dir, "authorities"),
    )
