"""Building the warehouse: six dimensions, then the facts, in one session.

The counts are read once for their three dimensions and once for the facts, the
weather log once for its dimension and once for the intervals. The facts read their
dimensions back from storage, so Spark sees their real sizes and broadcasts the
small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.checkpoints import materialize
from starhouse.operators.intervals import DAY_SECONDS
from starhouse.plans.dimensions import (
    count_dimensions,
    date_dimension,
    location_dimension,
    members_of,
    road_category_dimension,
    road_name_dimension,
    vehicle_type_dimension,
)
from starhouse.plans.facts import build_facts
from starhouse.plans.weather import (
    known_weather_intervals,
    parse_weather_log,
    weather_dimension,
    weather_validity_intervals,
)
from starhouse.schemas import DIMENSION_IDS, WAREHOUSE_TABLES
from starhouse.session import scratch_path
from starhouse.sources.delivery import read_delivery
from starhouse.sources.raw import RawInputs, load_raw
from starhouse.sources.shards import count_rows
from starhouse.sources.warehouse import SOURCE_COLUMNS, FrameWarehouse, StoredWarehouse, build_token


COUNT_DIMENSIONS = ["w_date", "w_road_category", "w_road_name"]

# Groups of rows that two tables are first compared by (see ``compare_tables``).
COMPARED_GROUPS = 65_536


class DuplicateIdError(RuntimeError):
    """A dimension holds the same surrogate id twice."""


def dimension_frames(spark: SparkSession, raw: RawInputs) -> dict[str, DataFrame]:
    """The six dimensions of ``raw``, lazily."""
    counts = count_rows(raw.counts)
    return {
        "w_date": date_dimension(counts),
        "w_location": location_dimension(raw.regions, raw.authorities),
        "w_road_category": road_category_dimension(counts),
        "w_road_name": road_name_dimension(counts),
        "w_vehicle_type": vehicle_type_dimension(spark),
        "w_weather": weather_dimension(raw.weather_log),
    }


def known_intervals_of(log: DataFrame, w_weather: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Known weather intervals of a raw log against a weather dimension."""
    intervals = weather_validity_intervals(parse_weather_log(log), bucket_seconds)
    return known_weather_intervals(intervals, w_weather)


def count_key() -> Column:
    """Identifies the count point, date and hour of a count row."""
    return F.xxhash64("count_point_id", "count_date", "hour")


def time_span(w_date: DataFrame) -> tuple[int, int] | None:
    """The first and last time of the members of w_date."""
    found = w_date.agg(F.min("unix_timestamp"), F.max("unix_timestamp")).first()
    return None if found[0] is None else (found[0], found[1])


def facts_of(
    counts_raw: DataFrame, log: DataFrame, dims, bucket_seconds: int = DAY_SECONDS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Facts of raw counts against the dimensions of ``dims`` (anything with ``table``).
    ``carry`` names count columns to add, ``count_key`` among them."""
    # Stored dates cost little to read; lazy ones would have to be computed first.
    span = time_span(dims.table("w_date")) if isinstance(dims, StoredWarehouse) else None
    return build_facts(
        count_rows(counts_raw).withColumn("count_key", count_key()),
        known_intervals_of(log, dims.table("w_weather"), bucket_seconds),
        dims.table("w_date"),
        dims.table("w_road_category"),
        dims.table("w_road_name"),
        dims.table("w_vehicle_type"),
        bucket_seconds,
        carry,
        span,
    )


def frame_warehouse(spark: SparkSession, raw: RawInputs) -> FrameWarehouse:
    """The whole warehouse as lazy DataFrames, nothing written."""
    dims = FrameWarehouse(dimension_frames(spark, raw))
    frames = {name: dims.table(name) for name in WAREHOUSE_TABLES if name != "facts"}
    frames["facts"] = facts_of(raw.counts, raw.weather_log, dims)
    return FrameWarehouse(frames)


def check_unique_ids(wh) -> None:
    """Fails if a surrogate id repeats within a dimension."""
    for name, id_col in DIMENSION_IDS.items():
        row = wh.table(name).agg(F.count(F.lit(1)).alias("n"), F.count_distinct(id_col).alias("d")).first()
        if row.n != row.d:
            raise DuplicateIdError(f"{name}: {row.n} rows but {row.d} distinct {id_col} values")


def build_warehouse_from(
    spark: SparkSession,
    raw: RawInputs,
    root: str,
    database: str | None = None,
    resume: bool = True,
    token: str | None = None,
    tables: list[str] | None = None,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Builds the warehouse at ``root`` from raw DataFrames; see ``build_warehouse``.

    ``tables`` limits the run to a prefix of the build order (the rest is left for a
    later, resumed run). ``token`` identifies the inputs for resuming."""
    wh = StoredWarehouse(spark, root, database)
    token = token or build_token(root=root, database=database, bucket_seconds=bucket_seconds)
    run = wh.current_run(token) if resume else None
    done = wh.marked("tables", run) if run else set()
    if not done:
        run = wh.start_run(token)
        wh.create_tables()
    dims = dimension_frames(spark, raw)
    if not done.issuperset(COUNT_DIMENSIONS):
        members = materialize(count_dimensions(count_rows(raw.counts)))
        dims |= {name: members_of(members, name) for name in COUNT_DIMENSIONS}
    for name in WAREHOUSE_TABLES:
        if tables is not None and name not in tables:
            break
        if name in done:
            continue
        if name == "facts":
            check_unique_ids(wh)
            df = facts_of(raw.counts, raw.weather_log, wh, bucket_seconds, SOURCE_COLUMNS)
        else:
            df = dims[name]
        wh.write(df, name)
        wh.mark("tables", name, run)
        done.add(name)
    if done.issuperset(WAREHOUSE_TABLES):
        wh.end_run(run)
    return wh.row_counts()


def build_warehouse(
    spark: SparkSession,
    raw_dir: str,
    root: str,
    database: str | None = None,
    resume: bool = True,
    tables: list[str] | None = None,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Rebuilds the warehouse at ``root`` from the raw tables of ``raw_dir``.

    Recreates the seven tables, writes the six dimensions and then the facts, and
    fails if a surrogate id repeats. Every write replaces a table, so a rerun gives
    the same tables and never appends. A table becomes visible only when its write
    commits. With ``resume``, a run that follows a stopped run with the same
    arguments keeps the tables that run completed (a finished run is never resumed) and continues from the first
    unfinished one; a table whose write was cut off is written again. Returns
    table_name, row_count for the seven tables."""
    token = build_token(raw_dir=raw_dir, root=root, database=database, bucket_seconds=bucket_seconds)
    return build_warehouse_from(
        spark, load_raw(spark, raw_dir), root, database, resume, token, tables, bucket_seconds
    )


def build_warehouse_from_files(
    spark: SparkSession, delivery_dir: str, database: str, root: str | None = None, resume: bool = True
) -> DataFrame:
    """Builds the warehouse ``database`` from the files of a delivery (see
    ``read_delivery``), in the database's own folder unless ``root`` names another.

    The tables, ids and reruns are those of ``build_warehouse``. Fails before anything
    is written if a file or column is missing, naming it."""
    raw = read_delivery(spark, delivery_dir)
    if root is None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        root = spark.catalog.getDatabase(database).locationUri
    token = build_token(delivery_dir=delivery_dir, root=root, database=database)
    return build_warehouse_from(spark, raw, root, database, resume, token)


_SESSION_WAREHOUSES: dict[tuple[str, str], str] = {}


def warehouse_for(spark: SparkSession, raw_dir: str) -> StoredWarehouse:
    """The warehouse of ``raw_dir`` for this session, built on first use in the
    shared checkpoint folder and reused by later analyses of the same session."""
    key = (spark.sparkContext.applicationId, raw_dir)
    root = _SESSION_WAREHOUSES.get(key)
    if root is None:
        root = scratch_path(spark, "starhouse-warehouse")
        build_warehouse(spark, raw_dir, root).collect()
        _SESSION_WAREHOUSES[key] = root
    return StoredWarehouse(spark, root)


def compare_tables(first, second, tables: list[str] = WAREHOUSE_TABLES) -> DataFrame:
    """Per table: row counts of two warehouses and the rows present in one and not
    the other, compared as bags over all columns (ids included).

    Rows fall into groups by a hash. Only the rows of groups whose counts or sums of
    64-bit hashes differ are moved and compared one by one, so equal tables are read
    but not shuffled."""
    parts = []
    for name in tables:
        columns = first.table(name).columns
        # A null leaves a hash as it was, so the places of nulls are hashed too.
        hashed = [*columns, *[F.isnull(c) for c in columns]]
        sides = [wh.table(name).select(*columns, F.lit(side).alias("_side")) for wh, side in ((first, 1), (second, -1))]
        rows = sides[0].unionAll(sides[1]).withColumn("_group", F.pmod(F.hash(*hashed), F.lit(COMPARED_GROUPS)))
        digest = F.xxhash64(*hashed)
        # Two halves, whose sums stay far from the limits of a long.
        high, low = F.shiftright(digest, 32), digest.bitwiseAND(F.lit(2**32 - 1))
        groups = rows.groupBy("_group").agg(
            F.count_if(F.col("_side") == 1).alias("_first"),
            F.count_if(F.col("_side") == -1).alias("_second"),
            F.sum(high * F.col("_side")).alias("_high"),
            F.sum(low * F.col("_side")).alias("_low"),
        )
        unequal = groups.where("_first <> _second OR _high <> 0 OR _low <> 0").select("_group")
        single = rows.join(F.broadcast(unequal), "_group", "left_semi").groupBy(*columns).agg(F.abs(F.sum("_side")).alias("_n"))
        counts = groups.agg(
            F.coalesce(F.sum("_first"), F.lit(0)).cast("bigint").alias("rows_first"),
            F.coalesce(F.sum("_second"), F.lit(0)).cast("bigint").alias("rows_second"),
        )
        differing = single.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("differing_rows"))
        parts.append(
            counts.crossJoin(differing).select(F.lit(name).alias("table_name"), "rows_first", "rows_second", "differing_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_id_stability_check(
    spark: SparkSession, raw_dir: str, partitions: tuple[int, int] = (3, 37)
) -> DataFrame:
    """Builds the warehouse twice with different shuffle parallelism and compares
    the builds table by table (see ``compare_tables``). Correct builds give equal
    counts and no differing rows."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    roots = []
    try:
        for n in partitions:
            spark.conf.set(key, str(n))
            root = scratch_path(spark, f"starhouse-rebuild-{n}")
            build_warehouse(spark, raw_dir, root, resume=False).collect()
            roots.append(root)
    finally:
        spark.conf.set(key, before)
    return compare_tables(StoredWarehouse(spark, roots[0]), StoredWarehouse(spark, roots[1]))
