"""Facts rewritten in order, and warehouses published one after another."""

from __future__ import annotations

import pytest

from starhouse.plans import warehouse
from starhouse.session import scratch_path
from starhouse.sources.raw import load_raw
from starhouse.sources.versions import UnfinishedVersionError, WarehouseVersions
from starhouse.sources.warehouse import StoredWarehouse
from tests.support import data_dir


def copied(spark, full, database=None):
    """A warehouse with the facts of ``full`` in three loads."""
    wh = StoredWarehouse(spark, scratch_path(spark, "ordered"), database)
    wh.create_tables()
    for name in ("w_date", "w_weather", "w_vehicle_type"):
        wh.write(full.table(name), name)
    for part in range(3):
        wh.write_facts(full.table_with_loads().where(f"pmod(date_id, 3) = {part}"), f"part-{part}")
    return wh


def differing(first, second):
    return warehouse.compare_tables(first, second, ["facts"]).first().differing_rows


def test_loads_and_replacements_after_ordering(spark):
    full = warehouse.warehouse_for(spark, data_dir("sf0.001"))
    wh = copied(spark, full)
    wh.order_facts(5000)
    wh.write_facts(full.table_with_loads().where("count = 7"), "later")
    assert wh.table("facts").where("count = 7").count() == 2 * full.table("facts").where("count = 7").count()
    rows, place = wh.table_with_loads(), ["load_batch", "vehicle_type_id"]
    wh.replace_facts(rows.where("count > 5"), {tuple(r) for r in rows.select(*place).distinct().collect()})
    want = full.table("facts").where("count > 5").count() + full.table("facts").where("count = 7").count()
    assert wh.table("facts").count() == want
    wh.order_facts(5000)
    assert wh.table("facts").count() == want


def test_versions_change_as_a_whole(spark):
    raw = load_raw(spark, data_dir("sf0.001"))
    versions = WarehouseVersions(spark, scratch_path(spark, "versions"))
    with pytest.raises(LookupError):
        versions.current()
    few = raw.with_counts(raw.counts.where("count_point_id % 2 = 0"))
    warehouse.build_warehouse_from(spark, few, versions.version("few").root)
    versions.publish("few")
    reader = versions.show()
    before = {r.table_name: r.row_count for r in reader.row_counts().collect()}
    assert spark.table("facts").count() == before["facts"]
    with pytest.raises(LookupError):
        versions.undo()

    warehouse.build_warehouse_from(spark, raw, versions.version("all").root, tables=["w_date", "w_location"])
    with pytest.raises(UnfinishedVersionError):
        versions.publish("all")
    assert versions.current().root == reader.root
    warehouse.build_warehouse_from(spark, raw, versions.version("all").root)
    versions.publish("all")
    full = warehouse.warehouse_for(spark, data_dir("sf0.001"))
    assert all(r.differing_rows == 0 for r in warehouse.compare_tables(full, versions.current()).collect())
    # A reader that began earlier still finds its own version.
    assert {r.table_name: r.row_count for r in reader.row_counts().collect()} == before
    assert versions.undo() == "few" and versions.current().root == reader.root
    versions.publish("all")
    assert versions.undo() == "few"
