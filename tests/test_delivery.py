"""Building from delivered files. The rows are made up: dates as text, columns in
different orders, values with quotes, line ends and outer spaces."""

from __future__ import annotations

import pytest

from starhouse.plans import warehouse
from starhouse.schemas import RAW_COUNT_COLUMNS, VEHICLE_COLUMNS
from starhouse.session import scratch_path
from starhouse.sources.warehouse import StoredWarehouse

ROADS = {"NorthEngland": '" M6 "', "SouthEngland": '"A1, ""old""\nroad"', "Scotland": '""'}


def delivery(folder, drop_column=None):
    names = [c for c in RAW_COUNT_COLUMNS if c not in ("shard", drop_column)]
    for turn, (shard, road) in enumerate(ROADS.items()):
        values = {c: str(5 + i) for i, c in enumerate(VEHICLE_COLUMNS)} | {
            "count_point_id": "7", "count_date": "2012-07-01", "hour": "9", "local_authoirty_ons_code": "E1",
            "road_name": road, "road_type": "Major", "road_category": "" if turn else "PM",
        }
        order = names[turn:] + names[:turn]
        rows = [",".join(order), ",".join(values[c] for c in order)] * 1
        (folder / f"mainData{shard}.csv").write_text("\n".join(rows + rows[1:]) + "\n")
        (folder / f"regions{shard}.csv").write_text("region_name,region_ons_code\nNord – Ost ,R1\n")
        (folder / f"authorities{shard}.csv").write_text("region_ons_code,local_authority_ons_code,local_authority_name\nR1,E1,\n")
    log = ["", *(f"Observation logged for authority E1 on 01/07/2012 at {h:02}:00 conditions: Fine" for h in (6, 9, 12))]
    (folder / "weather.txt").write_text("\n".join(log) + "\n")
    return str(folder)


def test_second_build_gives_the_same_tables(spark, tmp_path):
    folder = delivery(tmp_path)
    roots = [scratch_path(spark, "from-files") for _ in range(2)]
    for root in (*roots, roots[1]):
        counts = {r.table_name: r.row_count for r in warehouse.build_warehouse_from_files(spark, folder, "delivered_test", root).collect()}
    assert counts == {"facts": 22, "w_date": 1, "w_location": 1, "w_road_category": 2, "w_road_name": 3, "w_vehicle_type": 11, "w_weather": 1}
    same = warehouse.compare_tables(*(StoredWarehouse(spark, r) for r in roots))
    assert all(r.differing_rows == 0 for r in same.collect())
    assert spark.table("delivered_test.facts").count() == 22
