"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_positive(
    df: DataFrame, ids: list[str], columns: list[str], name_col: str, value_col: str
) -> DataFrame:
    """One row per input row and value column whose value is greater than 0.

    ``name_col`` holds the column's name and ``value_col`` its value. Zero, negative
    and null values give no row. Runs as a narrow expand, no shuffle."""
    long = df.unpivot(ids, columns, name_col, value_col)
    return long.where(F.col(value_col) > 0)


def pivot_periods(
    df: DataFrame,
    keys: list[str],
    period: str,
    value: str,
    periods: list | None = None,
) -> DataFrame:
    """One row per key, one column per period holding ``value``; a missing cell is null.

    Without ``periods`` the distinct periods are found first; pass them when known
    to skip that job. Columns are named by the period's text, in ascending order."""
    if periods is None:
        periods = sorted(r[0] for r in df.select(period).distinct().collect() if r[0] is not None)
    pivoted = df.groupBy(*keys).pivot(period, periods).agg(F.first(value))
    return pivoted.select(*keys, *[F.col(f"`{p}`").alias(str(p)) for p in periods])
