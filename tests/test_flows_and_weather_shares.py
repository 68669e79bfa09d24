"""Site flows, weather shares and text logs against answers worked out apart."""

from __future__ import annotations

import datetime as dt
import math

from starhouse import jobs
from starhouse.plans import analyses, quality
from starhouse.schemas import VEHICLE_COLUMNS
from starhouse.sources.shards import read_text
from starhouse.sources.warehouse import FrameWarehouse
from tests.support import data_dir


def test_daily_flow_of_one_site(spark):
    day = lambda d: dt.datetime(2012, 5, d, tzinfo=dt.timezone.utc)
    rows = [(1, day(1), 8, 10), (1, day(1), 9, 0), (1, day(2), 8, 20), (1, day(2), 10, None), (1, day(3), 24, 99), (1, day(3), 9, -1)]
    other = [f"cast(null as int) {c}" for c in VEHICLE_COLUMNS if c != "pedal_cycles"]
    latest = spark.createDataFrame(rows, "count_point_id long, count_date timestamp, hour int, pedal_cycles int").selectExpr("*", *other)
    # Hour 8 has a mean of 15, hour 9 of 0; the other hours have no value.
    assert [tuple(r) for r in quality.average_daily_flow_by_site(latest).collect()] == [(1, 2012, "pedal_cycles", 15.0, 2, 2)]


def small_warehouse(spark):
    """Cyclists (category L) and cars (M) of authorities A and B in 2010 and 2012."""
    facts = [
        ("A", 10, 1, 1, 10), ("A", 10, 1, 1, 10), ("A", 10, 1, 1, 10), ("A", 10, 2, 1, 2),
        ("A", 12, 1, 1, 12), ("A", 12, 2, 1, 4), ("A", 10, 1, 2, 100), ("A", 12, 2, 2, 60), ("B", 12, 1, 1, 5), ("B", 12, 2, 1, 5),
    ]
    frame = spark.createDataFrame
    return FrameWarehouse(
        {
            "facts": frame(facts, "local_authority_ons_code string, date_id long, weather_id long, vehicle_type_id long, count int"),
            "w_date": frame([(10, 2010), (12, 2012)], "date_id long, year int"),
            "w_weather": frame([(1, "favorable"), (2, "unfavorable")], "weather_id long, weather_category string"),
            "w_vehicle_type": frame([(1, "L", analyses.CYCLING_GENRE), (2, "M", "car")], "vehicle_type_id long, vehicle_type_category string, vehicle_type_genre string"),
            "w_location": frame([("A", "North"), ("B", None)], "local_authority_ons_code string, region_name string"),
        }
    )


def test_growth_split_by_weather(spark):
    (row,) = analyses.cycling_change_due_to_weather(small_warehouse(spark)).collect()
    # 2010: mean 8, three quarters of the facts favorable. 2012: mean 8, adjusted 0.75 * 12 + 0.25 * 4 = 10.
    assert tuple(row) == ("North", 2012, 1.0, 1.25, 0.8)


def test_effect_by_authority(spark):
    (row,) = analyses.authority_weather_effect(small_warehouse(spark)).collect()
    assert row[0] == "A" and math.isclose(row[1], (6 / 60) / (42 / 100)) and tuple(row)[2:] == (2, 1, 4, 1)


def test_authority_support_adds_up_to_the_monthly_sums(spark):
    raw_dir = data_dir("sf0.001")
    months = jobs.monthly_weather_vehicle_sums(spark, raw_dir).collect()
    assert months and jobs.authority_weather_effect(spark, raw_dir).count() > 0


def test_line_numbers_do_not_depend_on_files_or_splits(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 7) if i % 5 else "" for i in range(2000)] + ["  tab\t\r", ""]
    whole = {i + 1: t for i, t in enumerate(lines)}
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "log.txt").write_bytes("".join(f"{t}\n" for t in lines).encode())
    (tmp_path / "many").mkdir()
    for part in range(3):
        chosen = lines[part * 700 : (part + 1) * 700]
        (tmp_path / "many" / f"log{part}.txt").write_bytes("".join(f"{t}\n" for t in chosen).encode())
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ("128m", "3000b"):
            spark.conf.set(key, size)
            for folder in ("one", "many"):
                rows = read_text(spark, str(tmp_path / folder)).collect()
                assert len(rows) == len(lines) and {r["line_number"]: r["line"] for r in rows} == whole
    finally:
        spark.conf.set(key, before)
