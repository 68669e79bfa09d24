"""Batch loads, revisions, resumed and repeated builds, and the estimates checked
against exact answers on the smallest tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.plans import approximate, warehouse
from starhouse.plans.quality import latest_count_revisions, stored_position
from starhouse.schemas import VEHICLE_COLUMNS
from starhouse.session import scratch_path
from starhouse.sources.raw import load_raw
from starhouse.sources.warehouse import FrameWarehouse, StoredWarehouse
from tests.support import data_dir


@pytest.fixture(scope="module")
def raw_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def full(spark, raw_dir):
    wh = StoredWarehouse(spark, scratch_path(spark, "test-full"))
    warehouse.build_warehouse(spark, raw_dir, wh.root).collect()
    return wh


def _no_differences(first, second):
    diffs = {r.table_name: r for r in warehouse.compare_tables(first, second).collect()}
    assert all(r.differing_rows == 0 and r.rows_first == r.rows_second for r in diffs.values()), diffs


def test_equal_tables_are_compared_without_moving_their_rows(spark):
    schema = "road_type string, road_category string, road_category_id long"
    rows = [("Major", None, 1), ("Major", None, 1), (None, "PA", 2), ("Minor", "MB", 3)]
    of = lambda rows: FrameWarehouse({"w_road_category": spark.createDataFrame(rows, schema)})

    def compared(other):
        found = warehouse.compare_tables(of(rows), of(other), ["w_road_category"])
        result = [tuple(r)[1:] for r in found.collect()]
        ran = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        return result, "hashpartitioning(road_type" in ran

    assert compared(rows[::-1]) == ([(4, 4, 0)], False)
    # A null in another place, a copy less, and no rows at all.
    assert compared([(None, "Major", 1), *rows[1:]]) == ([(4, 4, 2)], True)
    assert compared(rows[1:])[0] == [(4, 3, 1)]
    assert compared([])[0] == [(4, 0, 4)]


def warehouse_matches(spark, raw):
    """Count rows whose own hour has known weather."""
    from starhouse.plans.facts import match_counts_to_weather
    from starhouse.sources.shards import count_rows

    counts = count_rows(raw.counts)
    known = warehouse.known_intervals_of(raw.weather_log, warehouse.dimension_frames(spark, raw)["w_weather"])
    pairs = match_counts_to_weather(counts, known).select("count_point_id", "unix_timestamp").distinct()
    matched = counts.join(pairs, ["count_point_id", "unix_timestamp"])
    return matched.select("count_point_id", F.col("count_date").cast("timestamp_ntz").alias("count_date"), "hour")


def test_resumed_build_equals_uninterrupted(spark, raw_dir, full):
    root = scratch_path(spark, "test-resume")
    warehouse.build_warehouse(spark, raw_dir, root, tables=["w_date", "w_location"]).collect()
    counts = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, raw_dir, root).collect()}
    _no_differences(full, StoredWarehouse(spark, root))
    assert counts["facts"] > 0


def test_rerun_overwrites(spark, raw_dir, full):
    again = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, raw_dir, full.root, resume=False).collect()}
    assert again == {r.table_name: r.row_count for r in full.row_counts().collect()}


def test_distinct_estimates_within_bounds(spark, raw_dir):
    counts = load_raw(spark, raw_dir).counts
    est = {r.local_authority_ons_code: r.sites for r in approximate.approx_distinct_sites_by_authority(counts).collect()}
    exact = {
        r[0]: r[1]
        for r in counts.where(F.col("local_authoirty_ons_code").isNotNull())
        .groupBy("local_authoirty_ons_code")
        .agg(F.count_distinct("count_point_id"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_tolerance(spark, raw_dir):
    counts = load_raw(spark, raw_dir).counts
    got = {r.vehicle_type_name: r for r in approximate.approx_count_quantiles_by_vehicle(counts).collect()}
    for c in VEHICLE_COLUMNS:
        values = sorted(r[0] for r in counts.where(F.col(c) > 0).select(c).collect())
        n = len(values)
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            v = got[c][name]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_roads_cover_every_heavy_road(spark, raw_dir):
    wh = warehouse.warehouse_for(spark, raw_dir)
    got = {r.road_name: r.estimated_count for r in approximate.heavy_roads(wh).collect()}
    sums = (
        wh.table("facts").join(wh.table("w_road_name"), "road_name_id").groupBy("road_name").agg(F.sum("count").alias("s"))
    ).collect()
    total = sum(r.s for r in sums)
    for r in sums:
        if r.s >= 0.01 * total:
            assert abs(got[r.road_name] - r.s) <= 0.005 * total
        if r.s < 0.005 * total:
            assert r.road_name not in got


def test_published_views_answer_sql(spark, raw_dir):
    out = {r.view_name: r.row_count for r in jobs.publish_analysis_views(spark, raw_dir).collect()}
    assert out["analiza1"] == spark.sql("SELECT * FROM analiza1").count() > 0
    assert out["analiza2"] == spark.sql("SELECT * FROM analiza2").count() > 0
