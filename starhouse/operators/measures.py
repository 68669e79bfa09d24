"""Comparative measures over grouped sums and means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio_of_ratios(
    df: DataFrame,
    keys: list[str],
    condition: str,
    condition_pair: tuple[str, str],
    category: str,
    category_pair: tuple[str, str],
    measure: str,
    name: str = "ratio",
) -> DataFrame:
    """Per key: (S[c1, a] / S[c1, b]) / (S[c0, a] / S[c0, b]).

    ``condition_pair`` is (c0, c1), the reference and the compared condition, and
    ``category_pair`` is (a, b). S is the sum of ``measure`` over the rows of that
    condition and category. One groupBy with four conditional sums (partially
    aggregated before the shuffle). A key missing any of the four sums is absent; a
    zero divisor gives null."""
    c0, c1 = condition_pair
    a, b = category_pair

    def cell(cond: str, cat: str) -> Column:
        return F.sum(F.when((F.col(condition) == cond) & (F.col(category) == cat), F.col(measure)))

    sums = df.groupBy(*keys).agg(
        cell(c1, a).alias("_s1a"),
        cell(c1, b).alias("_s1b"),
        cell(c0, a).alias("_s0a"),
        cell(c0, b).alias("_s0b"),
    )
    complete = sums.where(
        F.col("_s1a").isNotNull() & F.col("_s1b").isNotNull() & F.col("_s0a").isNotNull() & F.col("_s0b").isNotNull()
    )
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    ratio = F.try_divide(
        F.try_divide(F.col("_s1a").cast("double"), F.col("_s1b").cast("double")),
        F.try_divide(F.col("_s0a").cast("double"), F.col("_s0b").cast("double")),
    )
    return complete.select(*keys, ratio.alias(name))


def change_from_base(
    df: DataFrame, keys: list[str], period: str, value: str, base, name: str = "increase"
) -> DataFrame:
    """``value / value at base period - 1`` for each key and period after ``base``.

    ``df`` holds one row per key and period (an aggregate, so small). Keys without a
    base period give no rows; a zero base gives null."""
    w = Window.partitionBy(*keys)
    base_value = F.max(F.when(F.col(period) == F.lit(base), F.col(value))).over(w)
    with_base = df.select(*keys, period, value, base_value.alias("_base"))
    later = with_base.where((F.col(period) > F.lit(base)) & F.col("_base").isNotNull())
    change = F.try_divide(F.col(value).cast("double"), F.col("_base").cast("double")) - F.lit(1.0)
    return later.select(*keys, period, change.alias(name))


def share_of_total(df: DataFrame, partition: list[str], value: str, name: str = "share") -> DataFrame:
    """Adds ``value`` divided by its total within ``partition`` (one small window)."""
    total = F.sum(F.col(value)).over(Window.partitionBy(*partition))
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), total.cast("double")))
