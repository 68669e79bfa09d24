"""Neighbour bounds and the interval join, both partitioned by key and time bucket.

Both operators avoid partitioning by the entity key alone. A single key (one
authority, say) may hold a third of all rows; a window or join partitioned by
that key would put all of them into one task. Instead, rows are partitioned by
(key, time bucket), and the few facts that cross a bucket boundary are carried
by a small per-bucket summary whose size is bounded by keys x time span / bucket
width, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400

# Bucket of rows whose time is null: sorts before every real bucket.
_NULL_BUCKET = -(2**62)


def _bucket_of(time: Column, width: int) -> Column:
    return F.floor(time / F.lit(width)).cast("bigint")


# Grouping columns; no leading underscore, so they can name partition folders.
KEY_VALUE, KEY_NULL, BUCKET = "nb_key", "nb_key_null", "nb_bucket"


def with_bucket_columns(df: DataFrame, key: str, time: str, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Adds non-null grouping columns for (key, time bucket); a null key and a null
    time each form a group of their own, the null-time bucket sorting first."""
    return df.select(
        "*",
        F.coalesce(F.col(key), F.lit("")).alias(KEY_VALUE),
        F.col(key).isNull().alias(KEY_NULL),
        F.coalesce(_bucket_of(F.col(time), bucket_seconds), F.lit(_NULL_BUCKET)).alias(BUCKET),
    )


def bucket_summary(rows: DataFrame, time: str) -> DataFrame:
    """Per (key, bucket): the first and last time. One row per key and bucket."""
    return rows.groupBy(KEY_VALUE, KEY_NULL, BUCKET).agg(
        F.min(time).alias("_nb_first"), F.max(time).alias("_nb_last")
    )


def bucket_neighbours(summary: DataFrame) -> DataFrame:
    """Per (key, bucket): the last time of the previous non-empty bucket and the
    first time of the next one (null at the ends)."""
    by_key = Window.partitionBy(KEY_VALUE, KEY_NULL).orderBy(BUCKET)
    return summary.select(
        KEY_VALUE,
        KEY_NULL,
        BUCKET,
        F.lag("_nb_last").over(by_key).alias("_nb_before"),
        F.lead("_nb_first").over(by_key).alias("_nb_after"),
    )


def neighbours_within(
    rows: DataFrame,
    neighbours: DataFrame,
    columns: list[str],
    time: str,
    tie_break: list[Column],
    prev_col: str,
    next_col: str,
) -> DataFrame:
    """Previous and next times for ``rows`` (with bucket columns), taking the times
    across bucket edges from ``neighbours``; the window sorts one bucket at a time."""
    joined = rows.join(neighbours, [KEY_VALUE, KEY_NULL, BUCKET])
    in_bucket = Window.partitionBy(KEY_VALUE, KEY_NULL, BUCKET).orderBy(F.col(time).asc_nulls_first(), *tie_break)
    is_first = F.lag(F.lit(1)).over(in_bucket).isNull()
    is_last = F.lead(F.lit(1)).over(in_bucket).isNull()
    return joined.select(
        *columns,
        F.when(is_first, F.col("_nb_before")).otherwise(F.lag(time).over(in_bucket)).alias(prev_col),
        F.when(is_last, F.col("_nb_after")).otherwise(F.lead(time).over(in_bucket)).alias(next_col),
    )


def neighbour_times(
    df: DataFrame,
    key: str,
    time: str,
    tie_break: list[Column],
    prev_col: str = "prev_timestamp",
    next_col: str = "next_timestamp",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Adds the previous and next row's ``time`` within each ``key``.

    Rows of a key are ordered by ``time`` (nulls first) and then ``tie_break``; the
    first row has a null previous time and the last a null next time. A null key is
    a group of its own. The result equals ``lag``/``lead`` over a window partitioned
    by ``key`` alone, but each task only sorts one (key, bucket) slice."""
    # One shuffle by (key, bucket). The per-bucket summary, the join back and the
    # window all keep that partitioning, so the input is read and moved once.
    rows = with_bucket_columns(df, key, time, bucket_seconds).repartition(KEY_VALUE, KEY_NULL, BUCKET)
    # Small: one row per key and bucket, bounded by keys x time span / bucket width.
    neighbours = bucket_neighbours(bucket_summary(rows, time))
    return neighbours_within(rows, neighbours, df.columns, time, tie_break, prev_col, next_col)


def midpoint_bounds(t: str, prev: str, nxt: str) -> tuple[Column, Column]:
    """Validity bounds halfway to the neighbours, as doubles; null without a neighbour."""
    tc = F.col(t).cast("double")
    low = tc - (tc - F.col(prev).cast("double")) / F.lit(2.0)
    high = tc + (F.col(nxt).cast("double") - tc) / F.lit(2.0)
    return low, high


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time: str,
    low: str,
    high: str,
    interval_key: str | None = None,
    bucket_seconds: int = DAY_SECONDS,
    span: tuple[int, int] | None = None,
) -> DataFrame:
    """Inner join of points to every interval of the same key that contains them.

    A pair matches when the keys are equal (nulls never match) and
    ``low <= time <= high``, both ends inclusive. Each interval is copied into the
    time buckets it touches and each point goes to its one bucket, so the join is an
    equi-join on (key, bucket) with the range test as a residual; no pair appears
    twice and the cost is linear rather than quadratic per key. Intervals of one key
    that tile its timeline add at most (span / bucket width) copies in all, so the
    copying is bounded by the time span, not by the number of rows. ``span``, the first and
    last time of any point, also keeps an interval that reaches far beyond them (to a
    mistyped year, say) from being copied into buckets that hold no point.

    Returns the points' columns followed by the intervals' columns other than the
    key (renamed key ``interval_key`` is dropped too)."""
    ikey = interval_key or key
    ib, pb, ik = "_ij_ibucket", "_ij_pbucket", "_ij_ikey"
    usable = intervals.where(
        F.col(ikey).isNotNull() & F.col(low).isNotNull() & F.col(high).isNotNull() & (F.col(low) <= F.col(high))
    )
    first, last = F.col(low), F.col(high)
    if span is not None:
        usable = usable.where((last >= span[0]) & (first <= span[1]))
        first, last = F.greatest(first, F.lit(float(span[0]))), F.least(last, F.lit(float(span[1])))
    spread = usable.withColumnRenamed(ikey, ik).withColumn(
        ib, F.explode(F.sequence(_bucket_of(first, bucket_seconds), _bucket_of(last, bucket_seconds)))
    )
    placed = points.withColumn(pb, _bucket_of(F.col(time), bucket_seconds))
    cond = (
        (F.col(key) == F.col(ik))
        & (F.col(pb) == F.col(ib))
        & (F.col(time) >= F.col(low))
        & (F.col(time) <= F.col(high))
    )
    joined = placed.join(spread, cond, "inner")
    keep = points.columns + [c for c in intervals.columns if c != ikey and c not in points.columns]
    return joined.select(*keep)
