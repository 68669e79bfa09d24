"""Data-quality jobs over the raw tables and the intermediate weather data.

They report what the warehouse build silently drops or doubles: invalid count
rows, unreadable log lines, repeated deliveries, revisions, ties, holes in the
weather record and conflicts in the authority lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.checkpoints import staged
from starhouse.functions.time import epoch_seconds, utc_date
from starhouse.operators.intervals import interval_join
from starhouse.schemas import AUTHORITY, RAW_AUTHORITY_COLUMN, RAW_COUNT_COLUMNS, VEHICLE_COLUMNS


def stored_position(df: DataFrame) -> DataFrame:
    """Adds ``_position``: the row's place in the table's stored order (file name,
    then row index within the file). Deterministic, unlike generated ids."""
    return df.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_position"))


def compact_identity(position: str = "_position"):
    """A small join key for a stored row: a 64-bit hash of its file's path and its
    row index (the path text itself is not carried through shuffles)."""
    return F.struct(F.xxhash64(F.col(f"{position}.file_path")).alias("file"), F.col(f"{position}.row_index").alias("row"))


def positive_sum(cols: list[str]):
    """Sum over ``cols`` of the values greater than 0 (nulls count as nothing)."""
    parts = [F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(0)).cast("bigint") for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def daily_authority_totals(counts: DataFrame) -> DataFrame:
    """Per authority and count date, from the raw counts: rows, vehicles (sum of all
    positive vehicle values) and cycles (sum of positive pedal cycle values)."""
    rows = counts.where(F.col(AUTHORITY).isNotNull() & F.col("count_date").isNotNull())
    return rows.groupBy(AUTHORITY, "count_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(positive_sum(VEHICLE_COLUMNS)).alias("vehicles"),
        F.sum(positive_sum(["pedal_cycles"])).alias("cycles"),
    )


def condition_frequency_by_authority(observations: DataFrame) -> DataFrame:
    """How often each condition text (null its own group) was observed per authority."""
    return (
        observations.where(F.col(AUTHORITY).isNotNull())
        .groupBy(AUTHORITY, "condition")
        .agg(F.count(F.lit(1)).alias("observations"))
    )


def observation_gap_statistics(intervals: DataFrame) -> DataFrame:
    """Gaps between consecutive observations per authority: count, min, max, mean."""
    gaps = intervals.where(
        F.col(AUTHORITY).isNotNull() & F.col("unix_timestamp").isNotNull() & F.col("prev_timestamp").isNotNull()
    ).select(AUTHORITY, (F.col("unix_timestamp") - F.col("prev_timestamp")).alias("gap"))
    return gaps.groupBy(AUTHORITY).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
    )


def count_rule_failures(counts: DataFrame, authorities: DataFrame) -> DataFrame:
    """The raw count rows with ``rules``: the names of the checks each fails.

    null_authority, unlisted_authority (a code in no authorities row, exact text),
    null_date, bad_hour (null or outside 0..23), null_road (any road field null),
    negative_count (any vehicle value below 0). Null vehicle values pass."""
    # The authority list is small and fixed in size, so it is broadcast.
    listed = F.broadcast(
        authorities.select(F.col(AUTHORITY).alias("_listed_code")).where(F.col("_listed_code").isNotNull()).distinct()
    )
    code = F.col(RAW_AUTHORITY_COLUMN)
    checked = counts.join(listed, code == F.col("_listed_code"), "left")
    rules = [
        ("null_authority", code.isNull()),
        ("unlisted_authority", code.isNotNull() & F.col("_listed_code").isNull()),
        ("null_date", F.col("count_date").isNull()),
        ("bad_hour", F.col("hour").isNull() | (F.col("hour") < 0) | (F.col("hour") > 23)),
        ("null_road", F.col("road_name").isNull() | F.col("road_type").isNull() | F.col("road_category").isNull()),
        ("negative_count", F.greatest(*[F.col(c) < 0 for c in VEHICLE_COLUMNS]).eqNullSafe(F.lit(True))),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return checked.select(*counts.columns, failed.alias("rules"))


def split_count_rows(counts: DataFrame, authorities: DataFrame, out_dir: str) -> tuple[str, str]:
    """Writes the count rows in one pass to ``<out_dir>/status=clean`` (rows passing
    every check) and ``<out_dir>/status=quarantine`` (failing rows with their
    ``rules``). Returns the two folders."""
    checked = count_rule_failures(counts, authorities)
    status = F.when(F.size("rules") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return f"{out_dir}/status=clean", f"{out_dir}/status=quarantine"


def quarantined_rules(quarantine: DataFrame) -> DataFrame:
    """One row per quarantined count row and failed rule."""
    return quarantine.select("count_point_id", "count_date", "hour", F.explode("rules").alias("rule"))


def weather_line_failures(observations: DataFrame) -> DataFrame:
    """One row per parsed log line and missing field: no_authority (null or empty),
    bad_time, no_condition. The texts 'null' and 'Unknown' are not failures here."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col(AUTHORITY).isNull() | (F.col(AUTHORITY) == ""), F.lit("no_authority")),
            F.when(F.col("unix_timestamp").isNull(), F.lit("bad_time")),
            F.when(F.col("condition").isNull(), F.lit("no_condition")),
        )
    )
    return observations.select("line_id", F.explode(reasons).alias("reason"))


def duplicate_count_rows(counts: DataFrame) -> DataFrame:
    """Distinct full raw rows (all columns, nulls equal) delivered at least twice,
    with the number of copies."""
    groups = counts.groupBy(*RAW_COUNT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        "count_point_id", "count_date", "hour", RAW_AUTHORITY_COLUMN, "cars_and_taxis", "copies"
    )


def latest_count_revisions(
    counts: DataFrame, columns: list[str] = RAW_COUNT_COLUMNS, together: tuple[str, ...] = ("count_point_id", "count_date", "hour")
) -> DataFrame:
    """One row per (count_point_id, count_date, hour): the one stored last.

    ``counts`` must carry ``_position`` (see ``stored_position``). Rows with a null
    date or hour are dropped. ``columns`` limits what is carried along.

    Counts equal in ``together`` (some of the three) are brought to one place first and stay
    there, so later groupings that include these columns need no further shuffle. Most counts
    have one revision: combining them before the shuffle would sort each task's whole input
    and save nothing."""
    keys = ["count_point_id", "count_date", "hour"]
    rows = counts.where(F.col("count_date").isNotNull() & F.col("hour").isNotNull())
    others = [c for c in columns if c not in keys]
    rows = rows.select(*keys, *others, "_position").repartition(*together)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("_position")).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])


def unmatched_counts_by_authority(counts: DataFrame, known_intervals: DataFrame) -> DataFrame:
    """Per authority: count rows with an authority and time, and how many of them
    find no known weather interval (and so yield no facts).

    ``counts`` (as read by ``count_rows``) must carry ``_position``."""
    points = counts.where(F.col(AUTHORITY).isNotNull() & F.col("unix_timestamp").isNotNull()).select(
        compact_identity().alias("_position"), AUTHORITY, "unix_timestamp"
    )
    matched = (
        interval_join(
            points,
            known_intervals.select(AUTHORITY, "valid_from", "valid_to"),
            key=AUTHORITY,
            time="unix_timestamp",
            low="valid_from",
            high="valid_to",
        )
        .select("_position")
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    flagged = points.join(matched, "_position", "left")
    return flagged.groupBy(AUTHORITY).agg(
        F.count(F.lit(1)).alias("count_rows"),
        F.count(F.when(F.col("_matched").isNull(), F.lit(1))).alias("unmatched_rows"),
    )


def tied_weather_observations(observations: DataFrame) -> DataFrame:
    """Authorities and instants with two or more observations, and how many distinct
    non-null condition texts they carry."""
    rows = observations.where(F.col(AUTHORITY).isNotNull() & F.col("unix_timestamp").isNotNull())
    groups = rows.groupBy(AUTHORITY, "unix_timestamp").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("condition").alias("distinct_conditions")
    )
    return groups.where(F.col("observations") >= 2)


def location_conflicts(regions: DataFrame, authorities: DataFrame) -> DataFrame:
    """Authority list problems that drop or double counts in regional results:
    two_names, region_in_other_shard and region_missing, per authority code."""
    a = authorities.select(AUTHORITY, "local_authority_name", "region_ons_code", "shard")
    two_names = (
        a.where(F.col("local_authority_name").isNotNull())
        .groupBy(AUTHORITY)
        .agg(F.count_distinct("local_authority_name").alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("two_names").alias("issue"), AUTHORITY)
    )
    codes = regions.select(F.col("region_ons_code").alias("_rc")).distinct()
    pairs = regions.select(F.col("region_ons_code").alias("_pc"), F.col("shard").alias("_ps")).distinct()
    flagged = (
        a.join(codes, F.col("region_ons_code") == F.col("_rc"), "left")
        .join(pairs, (F.col("region_ons_code") == F.col("_pc")) & (F.col("shard") == F.col("_ps")), "left")
    )
    other_shard = flagged.where(F.col("_rc").isNotNull() & F.col("_pc").isNull()).select(
        F.lit("region_in_other_shard").alias("issue"), AUTHORITY
    )
    missing = flagged.where(F.col("_rc").isNull()).select(F.lit("region_missing").alias("issue"), AUTHORITY)
    return two_names.unionByName(other_shard).unionByName(missing).distinct()


def weather_condition_holes(intervals: DataFrame, w_weather: DataFrame) -> DataFrame:
    """Per authority: observations, those whose condition is not a known condition
    (holes), and the seconds of validity the holes cover (bounded holes only)."""
    known = w_weather.select(F.col("weather_conditions").alias("_known")).distinct()
    rows = intervals.where(F.col(AUTHORITY).isNotNull()).join(known, F.col("condition") == F.col("_known"), "left")
    hole = F.col("_known").isNull()
    width = F.when(hole & F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull(), F.col("valid_to") - F.col("valid_from"))
    return rows.groupBy(AUTHORITY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(hole, F.lit(1))).alias("hole_observations"),
        F.coalesce(F.sum(width), F.lit(0.0)).alias("hole_seconds"),
    )


def late_count_report(counts: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """How late count rows arrive: for each dated row in stored order, the newest
    count_date among all earlier rows minus its own, in whole days; one row per
    lateness above 0 with the number of rows.

    ``counts`` must carry ``_position``. The running maximum is computed in
    parallel: each chunk of ``chunk_rows`` consecutive rows is scanned on its own,
    and a small table of chunk maxima (one row per chunk) supplies the maximum of
    everything before the chunk."""
    day = epoch_seconds("count_date", counts.schema["count_date"].dataType)
    rows = counts.where(F.col("count_date").isNotNull()).select(
        F.col("_position.file_path").alias("_file"),
        F.col("_position.row_index").alias("_row"),
        F.floor(F.col("_position.row_index") / F.lit(chunk_rows)).alias("_chunk"),
        day.alias("_day"),
    )
    chunk_max = rows.groupBy("_file", "_chunk").agg(F.max("_day").alias("_m"))
    earlier_chunks = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunk_max.select("_file", "_chunk", F.max("_m").over(earlier_chunks).alias("_before"))
    earlier_rows = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("_before"), F.max("_day").over(earlier_rows))
    late = rows.join(before, ["_file", "_chunk"]).select(
        F.floor((newest - F.col("_day")) / F.lit(86400)).cast("int").alias("days_late")
    )
    return late.where(F.col("days_late") > 0).groupBy("days_late").agg(F.count(F.lit(1)).alias("rows"))


def weather_match_rate_by_month(counts: DataFrame, known_intervals: DataFrame) -> DataFrame:
    """Per calendar year and month of the counts: count rows with an authority and
    time, how many find a known weather interval, and the matched share. Shows when
    the weather record is too sparse for the weather analyses.

    ``counts`` (as read by ``count_rows``) must carry ``_position``."""
    points = counts.where(F.col(AUTHORITY).isNotNull() & F.col("unix_timestamp").isNotNull()).select(
        compact_identity().alias("_position"), AUTHORITY, "unix_timestamp", "count_date"
    )
    matched = (
        interval_join(
            points.select("_position", AUTHORITY, "unix_timestamp"),
            known_intervals.select(AUTHORITY, "valid_from", "valid_to"),
            key=AUTHORITY,
            time="unix_timestamp",
            low="valid_from",
            high="valid_to",
        )
        .select("_position")
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    day = utc_date(F.unix_seconds("count_date"))
    flagged = points.join(matched, "_position", "left").select(
        F.year(day).alias("year"), F.month(day).alias("month"), "_matched"
    )
    out = flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("count_rows"), F.count("_matched").alias("matched_rows")
    )
    return out.withColumn("match_rate", F.col("matched_rows") / F.col("count_rows"))


def count_point_coverage(counts: DataFrame) -> DataFrame:
    """Per count point and calendar year: counted days, the distinct hours counted,
    the hours expected (each counted day from its first to its last counted hour)
    and their ratio, to judge how complete a site's record is before it enters
    yearly means. Rows without a date or with an hour outside 0..23 are left out.
    Two partial aggregations: per point and day, then per point and year."""
    rows = counts.where(F.col("count_date").isNotNull() & F.col("hour").between(0, 23))
    days = rows.groupBy("count_point_id", "count_date").agg(
        F.count_distinct("hour").alias("_hours"), F.min("hour").alias("_first"), F.max("hour").alias("_last")
    )
    per_year = days.groupBy("count_point_id", F.year(utc_date(F.unix_seconds("count_date"))).alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("_hours").cast("bigint").alias("counted_hours"),
        F.sum(F.col("_last") - F.col("_first") + 1).cast("bigint").alias("expected_hours"),
    )
    return per_year.withColumn("coverage", F.col("counted_hours") / F.col("expected_hours"))


def average_daily_flow_by_site(latest: DataFrame) -> DataFrame:
    """Average daily flow of each vehicle type per count point and year.

    ``latest`` is the newest version of each count. The flow is the sum over the hours of
    day of the mean count at that hour, so an hour missing on one day does not lower it.
    Zeros count, null and negative values do not. ``hours`` is the number of hours summed
    and ``days`` the number of dates with a value."""
    rows = latest.where(F.col("count_point_id").isNotNull() & F.col("count_date").isNotNull() & F.col("hour").between(0, 23)).select(
        "count_point_id",
        F.year(utc_date(F.unix_seconds("count_date"))).alias("year"),
        "count_date",
        "hour",
        *[F.when(F.col(v) >= 0, F.col(v)).alias(v) for v in VEHICLE_COLUMNS],
    )
    # Stored once for the flows and the days, the hours of a count point together. One row
    # per date and hour remains, so no count point has many.
    rows = staged(rows.repartition("count_point_id"), "latest-counts")
    site = ["count_point_id", "year"]
    by_hour = rows.groupBy(*site, "hour").agg(*[F.avg(v).alias(v) for v in VEHICLE_COLUMNS])
    flows = by_hour.groupBy(*site).agg(*[F.struct(F.sum(v).alias("flow"), F.count(v).alias("hours")).alias(f"_{v}") for v in VEHICLE_COLUMNS])
    by_date = rows.groupBy(*site, "count_date").agg(*[F.max(v).alias(v) for v in VEHICLE_COLUMNS])
    days = by_date.groupBy(*site).agg(*[F.count(v).alias(v) for v in VEHICLE_COLUMNS])
    found = [
        F.struct(F.lit(v).alias("vehicle_type_name"), F.col(f"_{v}.flow").alias("daily_flow"), F.col(f"_{v}.hours").alias("hours"), F.col(v).alias("days"))
        for v in VEHICLE_COLUMNS
    ]
    return flows.join(days, site).select(*site, F.inline(F.array(*found))).where(F.col("days") > 0)


def reconcile_counts_with_facts(counts: DataFrame, known_intervals: DataFrame, w_date: DataFrame) -> DataFrame:
    """Where the delivered vehicles went: per outcome of a count row and vehicle type, the
    positive values (``count_rows``, their sum ``vehicles``) and the facts made from them
    (``fact_rows``, ``fact_vehicles``; 0 for lost rows).

    A row's outcome is the first that applies: ``no_time``, ``no_authority``,
    ``no_weather`` (no known weather interval holds its time), ``no_road`` (a road field is
    null), ``stored_once`` or ``stored_repeatedly`` (a time on the border of two intervals,
    or one that two dates and hours share). How often a count is stored depends on its
    authority and time alone, so counts are added up by these before any join."""
    time = [AUTHORITY, "unix_timestamp"]
    road = F.col("road_name").isNotNull() & F.col("road_type").isNotNull() & F.col("road_category").isNotNull()
    sums = [
        f
        for v in VEHICLE_COLUMNS
        for f in (F.count_if(F.col(v) > 0).alias(f"n_{v}"), F.sum(positive_sum([v])).alias(v))
    ]
    slots = counts.groupBy(*time, road.alias("has_road")).agg(*sums)
    points = slots.where(F.col(AUTHORITY).isNotNull() & F.col("unix_timestamp").isNotNull()).select(*time).distinct()
    pairs = interval_join(
        points, known_intervals.select(AUTHORITY, "valid_from", "valid_to"), AUTHORITY, "unix_timestamp", "valid_from", "valid_to"
    )
    weather = pairs.groupBy(*time).agg(F.count("*").alias("intervals"))
    dates = w_date.groupBy("unix_timestamp").agg(F.count("*").alias("dates"))
    found = slots.join(weather, time, "left").join(dates, "unix_timestamp", "left")
    facts = F.col("intervals") * F.col("dates")
    outcome = (
        F.when(F.col("unix_timestamp").isNull(), "no_time")
        .when(F.col(AUTHORITY).isNull(), "no_authority")
        .when(F.col("intervals").isNull(), "no_weather")
        .when(~F.col("has_road"), "no_road")
        .when(facts == 1, "stored_once")
        .otherwise("stored_repeatedly")
    )
    values = F.array(*[F.struct(F.lit(v).alias("vehicle_type_name"), F.col(f"n_{v}").alias("n"), F.col(v).alias("vehicles")) for v in VEHICLE_COLUMNS])
    copies = F.when(F.col("outcome").startswith("stored"), F.col("facts")).otherwise(F.lit(0))
    rows = found.select(outcome.alias("outcome"), facts.alias("facts"), F.inline(values)).where("n > 0").withColumn("copies", copies)
    return rows.groupBy("outcome", "vehicle_type_name").agg(
        F.sum("n").alias("count_rows"),
        F.sum("vehicles").alias("vehicles"),
        F.sum(F.col("n") * F.col("copies")).alias("fact_rows"),
        F.sum(F.col("vehicles") * F.col("copies")).alias("fact_vehicles"),
    )
