"""Streaming jobs over count rows and weather log lines.

Sinks are written from ``foreachBatch`` into partitions named by the micro-batch
id and replaced with dynamic partition overwrite. Spark replays an unfinished
micro-batch with the same id after a restart, so a replay replaces what the
stopped attempt wrote instead of adding to it: no row is lost or doubled. State
that must survive (distinct rows, running totals) lives in Spark's state store
under the query's checkpoint location.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starhouse.checkpoints import materialize
from starhouse.functions.keys import key_text
from starhouse.operators.intervals import (
    BUCKET,
    DAY_SECONDS,
    KEY_NULL,
    KEY_VALUE,
    bucket_neighbours,
    bucket_summary,
    midpoint_bounds,
    neighbours_within,
    with_bucket_columns,
)
from starhouse.plans import kept_sums
from starhouse.plans.facts import build_facts
from starhouse.plans.incremental import new_members
from starhouse.plans.quality import positive_sum
from starhouse.plans.warehouse import count_key, known_intervals_of
from starhouse.plans.weather import parse_weather_log, weather_dimension
from starhouse.schemas import AUTHORITY, RAW_COUNT_COLUMNS, TABLE_SCHEMAS, VEHICLE_COLUMNS
from starhouse.session import RECOMMENDED_CONF, scratch_path, settings
from starhouse.sources.shards import count_rows, typed_raw_counts
from starhouse.sources.warehouse import LOAD_BATCH, SOURCE_COLUMNS, StoredWarehouse

STREAM_BATCH = "stream_batch"
BLOCK = "nb_block"
BLOCK_BUCKETS = 32

# For state with one entry per row: kept on disk whatever the session says, saved as changes
# after each micro-batch, and its entries not counted, which would look each one up again.
_ROCKSDB = "spark__sql__streaming__stateStore__rocksdb__"
_LARGE_STATE = {
    "spark__sql__streaming__stateStore__providerClass": RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"],
    f"{_ROCKSDB}changelogCheckpointing__enabled": "true",
    f"{_ROCKSDB}trackTotalNumberOfRows": "false",
}


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Writes a micro-batch's rows as its own partition, replacing any earlier
    attempt of the same micro-batch."""
    out = df.withColumn(STREAM_BATCH, F.lit(int(batch_id)))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by, STREAM_BATCH
    ).parquet(path)


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Facts.


def start_fact_stream(
    counts_stream: DataFrame,
    weather_log: DataFrame,
    wh: StoredWarehouse,
    checkpoint: str,
    available_now: bool = False,
    bucket_seconds: int = DAY_SECONDS,
) -> StreamingQuery:
    """Appends the facts of each micro-batch of raw count rows to ``wh``.

    The weather log and the dimensions are reference data, complete before the
    stream starts. The known weather intervals are computed once and stored in the
    shared checkpoint folder by storage block (``BLOCK_BUCKETS`` consecutive time
    buckets; an interval is stored in every block it reaches). A micro-batch reads
    only the blocks its counts fall in, so its cost follows the batch, not the
    whole weather record. Each micro-batch's facts form the load partition
    ``stream-<batch id>``."""
    spark = counts_stream.sparkSession
    known_dir = scratch_path(spark, "starhouse-stream-intervals")
    known = known_intervals_of(weather_log, wh.table("w_weather"), bucket_seconds).where(
        F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull() & (F.col("valid_from") <= F.col("valid_to"))
    )
    first = F.floor(F.floor(F.col("valid_from") / F.lit(bucket_seconds)) / F.lit(BLOCK_BUCKETS))
    last = F.floor(F.floor(F.col("valid_to") / F.lit(bucket_seconds)) / F.lit(BLOCK_BUCKETS))
    spans = known.withColumn("first_block", first.cast("bigint")).withColumn("last_block", last.cast("bigint"))
    spans.withColumn(BLOCK, F.explode(F.sequence("first_block", "last_block"))).write.partitionBy(BLOCK).parquet(
        known_dir
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        counts = count_rows(batch).withColumn("count_key", count_key())
        block = F.floor(F.floor(F.col("unix_timestamp") / F.lit(bucket_seconds)) / F.lit(BLOCK_BUCKETS))
        # The blocks one micro-batch reaches: bounded by the time it spans.
        blocks = [r[0] for r in counts.select(block.cast("bigint")).where(F.col("unix_timestamp").isNotNull()).distinct().collect()]
        # An interval stored in several of these blocks is kept from the first of them
        # it reaches, so it appears once without a shuffle.
        reached = F.filter(
            F.array(*[F.lit(b) for b in blocks] or [F.lit(None).cast("bigint")]),
            lambda b: (b >= F.col("first_block")) & (b <= F.col("last_block")),
        )
        intervals = (
            spark.read.parquet(known_dir)
            .where(F.col(BLOCK).isin(blocks))
            .where(F.col(BLOCK) == F.array_min(reached))
            .drop(BLOCK, "first_block", "last_block")
        )
        facts = build_facts(
            counts,
            intervals,
            wh.table("w_date"),
            wh.table("w_road_category"),
            wh.table("w_road_name"),
            wh.table("w_vehicle_type"),
            bucket_seconds,
            carry=SOURCE_COLUMNS,
        )
        wh.write_facts(facts, f"stream-{int(batch_id):012d}")

    return _start(counts_stream, load, checkpoint, available_now)


def start_weather_effect_stream(
    facts_dir: str, wh: StoredWarehouse, out_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keeps the sums behind the monthly weather effect current as facts files appear in
    ``facts_dir`` (the fact table's folder).

    New files only tell which loads have changed. Each of these is summed anew from the
    facts it now holds, in place of its earlier sums, so a load that was written twice, or
    a micro-batch that is replayed, counts once. Read the result with
    ``weather_effect_from_sums``."""
    spark = wh.spark
    schema = T.StructType(TABLE_SCHEMAS["facts"].fields + [T.StructField(LOAD_BATCH, T.StringType())])
    # A load that is written again removes its earlier files, which may be waiting here.
    files = spark.readStream.schema(schema).option("basePath", facts_dir).option("ignoreMissingFiles", True)

    def update(batch: DataFrame, batch_id: int) -> None:
        # The loads of one micro-batch: a few names from the folders of its files.
        loads = [r[0] for r in batch.select(LOAD_BATCH).distinct().collect()]
        facts = wh.table_with_loads().where(F.col(LOAD_BATCH).isin(loads)).withColumn(kept_sums.DELIVERY, F.col(LOAD_BATCH))
        kept_sums.keep(kept_sums.delivery_sums(facts, wh), out_dir)

    return _start(files.orc(facts_dir), update, checkpoint, available_now)


def weather_effect_from_sums(wh: StoredWarehouse, out_dir: str) -> DataFrame:
    """The monthly weather ratio of ratios from the sums kept in ``out_dir``."""
    return kept_sums.weather_effect_by_month(kept_sums.total_sums(wh.spark, out_dir), wh)


# Count rows.


def start_count_dedup(counts_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Passes each distinct raw count row (all columns, nulls equal) on once, however
    far apart its copies arrive. The state holds a 256-bit digest per distinct row
    rather than the row itself; the file sink commits each micro-batch once."""
    typed = typed_raw_counts(counts_stream)
    keyed = typed.withColumn("_row_key", F.sha2(key_text(*RAW_COUNT_COLUMNS), 256))
    distinct = keyed.dropDuplicates(["_row_key"]).drop("_row_key")
    writer = distinct.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream keeps the settings it starts with.
    with settings(distinct.sparkSession, **_LARGE_STATE):
        return writer.start()


def start_hourly_totals(counts_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running count rows and vehicles per authority, date and hour. No watermark:
    a late row updates its group however late it is. Each micro-batch publishes the
    groups it changed; ``hourly_totals`` reads the newest value of each group."""
    rows = count_rows(counts_stream).where(
        F.col(AUTHORITY).isNotNull() & F.col("count_date").isNotNull() & F.col("hour").isNotNull()
    )
    totals = rows.groupBy(AUTHORITY, "count_date", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(positive_sum(VEHICLE_COLUMNS)).alias("vehicles")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_dir, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published totals of every authority, date and hour."""
    changes = spark.read.parquet(out_dir)
    keys = [AUTHORITY, "count_date", "hour"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct("rows", "vehicles"), F.col(STREAM_BATCH)).alias("_v"))
    return latest.select(*keys, F.col("_v.rows").alias("rows"), F.col("_v.vehicles").alias("vehicles"))


# Weather log.


def start_weather_dimension(log_stream: DataFrame, wh: StoredWarehouse, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Adds each condition to ``wh``'s w_weather when it first appears. Ids are
    functions of the condition text, so an id never changes; a replayed micro-batch
    finds its conditions present and adds nothing."""

    def load(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(new_members(wh.table("w_weather"), weather_dimension(batch), "w_weather"))
        wh.write(fresh, "w_weather", mode="append")

    return _start(log_stream, load, checkpoint, available_now)


def start_weather_intervals(
    log_stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = False, bucket_seconds: int = DAY_SECONDS
) -> StreamingQuery:
    """Maintains every observation's validity interval as log lines arrive, late
    lines included, in ``state_dir``.

    A new observation only changes its neighbours' bounds. Intervals are stored by
    (time bucket, micro-batch); each micro-batch recomputes the buckets holding its
    observations and the neighbouring non-empty buckets of the same authorities,
    using a per-bucket summary (first and last time, one row per authority and
    bucket) for the bounds that cross bucket edges. Conditions are kept as a
    dimension beside them; ``maintained_known_intervals`` joins the two."""
    spark = log_stream.sparkSession
    obs_dir, summary_dir, iv_dir = f"{state_dir}/observations", f"{state_dir}/summary", f"{state_dir}/intervals"
    dim_dir = f"{state_dir}/w_weather"
    obs_cols = ["line_id", AUTHORITY, "unix_timestamp", "condition"]
    # Storage blocks of consecutive buckets: fewer, larger files than one folder
    # per bucket. A touched block is recomputed and replaced whole.
    block = F.floor(F.col(BUCKET) / F.lit(BLOCK_BUCKETS)).alias(BLOCK)

    def update(batch: DataFrame, batch_id: int) -> None:
        new = with_bucket_columns(parse_weather_log(batch), AUTHORITY, "unix_timestamp", bucket_seconds)
        new = materialize(new.select("*", block))
        _write_batch(new, obs_dir, batch_id, (BLOCK,))
        # Conditions: new members only (ids depend on the text alone).
        known = _read_or_empty(spark, dim_dir, TABLE_SCHEMAS["w_weather"])
        materialize(new_members(known, weather_dimension(batch), "w_weather")).write.mode("append").parquet(dim_dir)
        # Each micro-batch adds the first and last times of its own buckets and rewrites no
        # earlier ones, so a stop at any point loses none.
        added = bucket_summary(new, "unix_timestamp")
        _write_batch(added, summary_dir, batch_id)
        parts = spark.read.schema(added.schema).parquet(summary_dir)
        summary = materialize(
            parts.groupBy(KEY_VALUE, KEY_NULL, BUCKET).agg(F.min("_nb_first").alias("_nb_first"), F.max("_nb_last").alias("_nb_last"))
        )
        # Buckets to recompute: those with new rows and their neighbours.
        by_key = Window.partitionBy(KEY_VALUE, KEY_NULL).orderBy(BUCKET)
        around = summary.select(
            KEY_VALUE, KEY_NULL, BUCKET,
            F.lag(BUCKET).over(by_key).alias("_b_before"), F.lead(BUCKET).over(by_key).alias("_b_after"),
        ).join(new.select(KEY_VALUE, KEY_NULL, BUCKET).distinct(), [KEY_VALUE, KEY_NULL, BUCKET], "left_semi")
        touched = (
            around.select(F.explode(F.array(BUCKET, "_b_before", "_b_after")).alias(BUCKET))
            .where(F.col(BUCKET).isNotNull())
            .select(block)
            .distinct()
        )
        # The touched blocks are few (the time reached by one micro-batch).
        blocks = [r[0] for r in touched.collect()]
        rows = spark.read.parquet(obs_dir).where(F.col(BLOCK).isin(blocks)).drop(STREAM_BATCH)
        neighbours = bucket_neighbours(summary)
        bounded = neighbours_within(
            rows,
            neighbours,
            obs_cols + [BUCKET],
            "unix_timestamp",
            [F.col("condition").asc_nulls_first(), F.col("line_id").asc()],
            "prev_timestamp",
            "next_timestamp",
        )
        low, high = midpoint_bounds("unix_timestamp", "prev_timestamp", "next_timestamp")
        intervals = bounded.select(*obs_cols, block, low.alias("valid_from"), high.alias("valid_to"))
        intervals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(iv_dir)

    return _start(log_stream, update, checkpoint, available_now)


def _read_or_empty(spark: SparkSession, path: str, schema):
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema) if schema is not None else None


def maintained_known_intervals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained intervals whose condition is a known condition, with its key
    and category."""
    intervals = spark.read.parquet(f"{state_dir}/intervals")
    dim = spark.read.parquet(f"{state_dir}/w_weather")
    joined = intervals.join(dim, intervals["condition"] == dim["weather_conditions"])
    return joined.select("line_id", AUTHORITY, "valid_from", "valid_to", "weather_id", "weather_category")
