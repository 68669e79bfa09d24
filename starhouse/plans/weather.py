"""From the raw weather log to weather keys and validity intervals.

A well-formed log line reads
``Observation logged for authority <code> on <dd/MM/yyyy> at <HH:mm> conditions: <text>``.
Lines are parsed with built-in expressions only, so the parse runs inside
whole-stage code generation and no line can fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.keys import stable_id
from starhouse.functions.text import split_item, trailing_pieces_dropped, trim_spaces
from starhouse.functions.time import text_epoch
from starhouse.operators.intervals import DAY_SECONDS, midpoint_bounds, neighbour_times
from starhouse.schemas import AUTHORITY

# Condition texts that mean "no observation" and never become dimension members.
UNKNOWN_CONDITIONS = ["null", "Unknown"]
# A condition containing this text is favorable weather; every other one is not.
FAVORABLE_MARK = "Fine"


def parse_weather_log(log: DataFrame) -> DataFrame:
    """One row per line: line_id, local_authority_ons_code, unix_timestamp, condition.

    Space-separated pieces (trailing empty pieces dropped): piece 4 is the authority,
    pieces 6 and 8 the date and time, read as UTC; an unreadable time is null. The
    condition is the third ``:``-separated piece after trailing colons are removed,
    with outer spaces trimmed (tabs kept); null when the line has no such piece."""
    line = F.col("line")
    # Intermediate columns are computed once per line: the space pieces feed three
    # fields and Spark does not repeat a non-trivial expression when it inlines them.
    pieces = log.select(
        F.col("line_id").cast("bigint").alias("line_id"),
        trailing_pieces_dropped(line, " ").alias("_pieces"),
        split_item(F.rtrim(line, F.lit(":")), ":", 2).alias("_condition"),
    )
    stamp = F.concat(F.get(F.col("_pieces"), 6), F.lit(" "), F.get(F.col("_pieces"), 8))
    return pieces.select(
        "line_id",
        F.get(F.col("_pieces"), 4).alias(AUTHORITY),
        text_epoch(stamp).alias("unix_timestamp"),
        trim_spaces(F.col("_condition")).alias("condition"),
    )


def weather_validity_intervals(observations: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Gives each observation a validity interval reaching halfway to its neighbours.

    Within an authority (null authorities form one group), observations are ordered
    by time (nulls first), condition (nulls first) and line_id. Null or unknown
    conditions are kept here, so they still bound their neighbours' intervals.
    Columns: line_id, local_authority_ons_code, unix_timestamp, condition,
    prev_timestamp, next_timestamp, valid_from, valid_to."""
    with_neighbours = neighbour_times(
        observations,
        key=AUTHORITY,
        time="unix_timestamp",
        tie_break=[F.col("condition").asc_nulls_first(), F.col("line_id").asc()],
        bucket_seconds=bucket_seconds,
    )
    low, high = midpoint_bounds("unix_timestamp", "prev_timestamp", "next_timestamp")
    return with_neighbours.select(
        "line_id",
        AUTHORITY,
        "unix_timestamp",
        "condition",
        "prev_timestamp",
        "next_timestamp",
        low.alias("valid_from"),
        high.alias("valid_to"),
    )


def dimension_condition(line) -> F.Column:
    """The condition text as the weather dimension reads it: the third ``:``-piece of
    the whole line, empty pieces kept, outer spaces trimmed."""
    return trim_spaces(split_item(line, ":", 2))


def weather_dimension(log: DataFrame) -> DataFrame:
    """w_weather: one row per distinct known condition text with its category and key.

    Known means non-null and not one of ``UNKNOWN_CONDITIONS``; the empty text is a
    member. ``favorable`` if the text contains ``FAVORABLE_MARK`` (case-sensitive)."""
    cond = log.select(dimension_condition(F.col("line")).alias("weather_conditions"))
    known = cond.where(
        F.col("weather_conditions").isNotNull() & ~F.col("weather_conditions").isin(*UNKNOWN_CONDITIONS)
    ).distinct()
    return known.select(
        "weather_conditions",
        F.when(F.col("weather_conditions").contains(FAVORABLE_MARK), F.lit("favorable"))
        .otherwise(F.lit("unfavorable"))
        .alias("weather_category"),
        stable_id("weather_conditions").alias("weather_id"),
    )


def known_weather_intervals(intervals: DataFrame, w_weather: DataFrame) -> DataFrame:
    """Intervals whose condition is a known condition, with its weather_id and category.

    Unknown and null conditions leave holes: the neighbouring intervals were cut
    before this filter and do not stretch over them."""
    joined = intervals.join(w_weather, intervals["condition"] == w_weather["weather_conditions"])
    return joined.select("line_id", AUTHORITY, "valid_from", "valid_to", "weather_id", "weather_category")
