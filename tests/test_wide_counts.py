"""The wide counts are grouped as they are, not first multiplied by the vehicle types, and
brought together by count point once."""

import contextlib
import io

import pytest

from starhouse import jobs
from starhouse.plans import quality, site_index
from starhouse.schemas import RAW_AUTHORITY_COLUMN, VEHICLE_COLUMNS
from tests.support import data_dir


@pytest.mark.parametrize("build", [quality.average_daily_flow_by_site])
def test_counts_are_not_multiplied_before_grouping(spark, build):
    vehicles = [f"cast(id % 7 as int) AS {v}" for v in VEHICLE_COLUMNS]
    counts = spark.range(40).selectExpr(
        "id % 3 AS count_point_id", "timestamp_seconds(1335830400 + 86400 * (id % 5)) AS count_date", "cast(7 + id % 9 as int) AS hour", *vehicles
    )
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        build(counts).explain()
    assert "Exchange" in plan.getvalue() and "Expand" not in plan.getvalue()


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def _latest(spark, **options):
    vehicles = [f"cast(id % 7 as int) AS {v}" for v in VEHICLE_COLUMNS]
    counts = spark.range(40).selectExpr(
        "id % 3 AS count_point_id", "timestamp_seconds(1335830400 + 86400 * (id % 5)) AS count_date", "cast(7 + id % 2 as int) AS hour",
        f"'E1' AS {RAW_AUTHORITY_COLUMN}", *vehicles, "struct('a' AS file_path, id AS row_index) AS _position",
    )
    return quality.latest_count_revisions(counts, [c for c in counts.columns if c != "_position"], **options)


def test_latest_counts_are_not_sorted_before_they_are_moved(spark):
    latest = _latest(spark)
    plan = _plan(latest)
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    # Row i is the last of its kind unless i + 30 follows.
    assert sorted(r.pedal_cycles for r in latest.collect()) == sorted(i % 7 for i in range(10, 40))


def test_site_index_moves_the_counts_once(spark):
    places = spark.createDataFrame([("E1", "North")], "local_authority_ons_code string, region_name string")
    plan = _plan(site_index.same_site_traffic_index(_latest(spark, together=("count_point_id",)), places))
    assert sum("Exchange hashpartitioning" in line and "count_point_id" in line for line in plan.splitlines()) == 1


def test_weather_effect_reads_only_the_vehicles_it_compares(spark):
    scans = [line for line in _plan(jobs.weather_effect_confidence(spark, data_dir("odd"))).splitlines() if "FileScan parquet" in line]
    assert any("cars_and_taxis#" in line for line in scans) and not any("lgvs#" in line for line in scans)
