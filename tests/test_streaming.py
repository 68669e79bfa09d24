"""Streaming jobs replayed from the smallest tables: the final state equals the
batch result, also when a stream is stopped and restarted part-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.plans import warehouse
from starhouse.session import scratch_path, settings
from starhouse.sources.raw import raw_table
from starhouse.sources.warehouse import StoredWarehouse
from starhouse.streaming import jobs as S
from tests.support import data_dir


def _pieces(spark, df, order_col, folder, pieces, start=0, stop=None):
    """Writes rows of ``df`` ordered by ``order_col`` as numbered files."""
    n = df.count()
    # A test-sized input, so one ordered window is fine here.
    staged = df.withColumn("_p", F.floor(F.percent_rank().over(Window.orderBy(order_col)) * pieces * (n - 1) / n))
    for i in range(start, stop if stop is not None else pieces):
        staged.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/piece={i:03d}")


def _bag_equal(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw_dir():
    return data_dir("odd")


def test_fact_stream_restart_equals_batch_build(spark, raw_dir):
    counts = raw_table(spark, raw_dir, "traffic_counts").withColumn("_order", F.monotonically_increasing_id())
    src = scratch_path(spark, "test-stream-src")
    _pieces(spark, counts, "_order", src, 4, 0, 2)
    wh = StoredWarehouse(spark, scratch_path(spark, "test-stream-wh"))
    warehouse.build_warehouse(spark, raw_dir, wh.root, tables=warehouse.WAREHOUSE_TABLES[:-1]).collect()
    ckpt = scratch_path(spark, "test-stream-ckpt")
    log = raw_table(spark, raw_dir, "weather_log")

    def run():
        stream = spark.readStream.schema(counts.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        S.start_fact_stream(stream, log, wh, ckpt, available_now=True).awaitTermination()

    run()
    _pieces(spark, counts, "_order", src, 4, 2, 4)
    run()  # restarted from the checkpoint with the remaining files
    full = warehouse.warehouse_for(spark, raw_dir)
    _bag_equal(wh.table("facts"), full.table("facts"))


def test_dedup_stream_passes_each_row_once(spark, raw_dir):
    counts = raw_table(spark, raw_dir, "traffic_counts").withColumn("_order", F.monotonically_increasing_id())
    src, out, ckpt = (scratch_path(spark, p) for p in ("test-dedup-src", "test-dedup-out", "test-dedup-ckpt"))
    schema = counts.drop("_order").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        S.start_count_dedup(stream, out, ckpt, available_now=True).awaitTermination()

    _pieces(spark, counts.drop("_order").withColumn("_order", F.monotonically_increasing_id()), "_order", src, 3, 0, 1)
    run()
    _pieces(spark, counts.drop("_order").withColumn("_order", F.monotonically_increasing_id()), "_order", src, 3, 1, 3)
    run()
    got = spark.read.parquet(out).drop("_order")
    _bag_equal(got, raw_table(spark, raw_dir, "traffic_counts").distinct())


def test_dedup_stream_keeps_its_rows_on_disk_in_any_session(spark, raw_dir):
    counts = raw_table(spark, raw_dir, "traffic_counts")
    src, out, ckpt = (scratch_path(spark, p) for p in ("test-state-src", "test-state-out", "test-state-ckpt"))
    counts.write.parquet(src)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    with settings(spark, spark__sql__streaming__stateStore__providerClass=in_memory):
        S.start_count_dedup(spark.readStream.schema(counts.schema).parquet(src), out, ckpt, available_now=True).awaitTermination()
        assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == in_memory
    stored = {name.rsplit(".", 1)[-1] for name in os.listdir(f"{ckpt}/state/0/0") if not name.startswith((".", "_"))}
    assert "changelog" in stored and "delta" not in stored
    _bag_equal(spark.read.parquet(out), counts.distinct())


def test_interval_stream_equals_batch_intervals(spark, raw_dir):
    log = raw_table(spark, raw_dir, "weather_log")
    src, state, ckpt = (scratch_path(spark, p) for p in ("test-iv-src", "test-iv-state", "test-iv-ckpt"))
    # Late lines: arrival order is line_id order, which is not time order.
    _pieces(spark, log, "line_id", src, 3)
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    S.start_weather_intervals(stream, state, ckpt, available_now=True).awaitTermination()
    _bag_equal(S.maintained_known_intervals(spark, state), jobs.known_weather_intervals(spark, raw_dir))


def test_interval_stream_stopped_at_any_write_equals_batch_intervals(spark, raw_dir, monkeypatch):
    log = raw_table(spark, raw_dir, "weather_log")
    src, state, ckpt = (scratch_path(spark, p) for p in ("test-stop-src", "test-stop-state", "test-stop-ckpt"))
    _pieces(spark, log, "line_id", src, 2)

    def run():
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        S.start_weather_intervals(stream, state, ckpt, available_now=True).awaitTermination()

    write, bounds = S._write_batch, S.neighbours_within

    def stop_at_summary(df, path, batch_id, *more):
        if path.endswith("/summary") and batch_id == 1:
            raise RuntimeError("stopped by the test")
        write(df, path, batch_id, *more)

    def stop_after_summary(*args):
        if spark.read.parquet(f"{state}/summary").where(f"{S.STREAM_BATCH} = 1").count():
            raise RuntimeError("stopped by the test")
        return bounds(*args)

    for name, stopping in (("_write_batch", stop_at_summary), ("neighbours_within", stop_after_summary)):
        with monkeypatch.context() as patch:
            patch.setattr(S, name, stopping)
            with pytest.raises(Exception, match="stopped by the test"):
                run()
    run()
    _bag_equal(S.maintained_known_intervals(spark, state), jobs.known_weather_intervals(spark, raw_dir))
