"""Refreshing a stored warehouse, replacing facts in one step, and revisions of a
restored warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse.plans import warehouse
from starhouse.session import scratch_path
from starhouse.sources.raw import RawInputs
from starhouse.sources.warehouse import StoredWarehouse
from tests.support import data_dir


def earlier(raw: RawInputs) -> RawInputs:
    """The inputs before the last years' counts and every hundredth log line arrived."""
    counts = raw.counts.where(F.col("count_date") < F.lit("2012-07-01").cast("timestamp_ntz"))
    return RawInputs(counts, raw.weather_log.where("line_id % 100 <> 0"), raw.regions, raw.authorities)


def same_tables(first, second):
    rows = warehouse.compare_tables(first, second).collect()
    assert all(r.differing_rows == 0 and r.rows_first == r.rows_second for r in rows), rows


def test_stopped_replacement_leaves_the_old_facts_whole(spark, monkeypatch):
    full = warehouse.warehouse_for(spark, data_dir("sf0.001"))
    wh = StoredWarehouse(spark, scratch_path(spark, "stopped"))
    wh.create_tables()
    wh.write(full.table_with_loads(), "facts")
    rows, place = wh.table_with_loads(), ["load_batch", "vehicle_type_id"]
    touched = {tuple(r) for r in rows.select(*place).distinct().collect()}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(wh, "_record_change", stop)
        with pytest.raises(KeyboardInterrupt):
            wh.replace_facts(rows.where("count > 5"), touched)
    assert wh.table("facts").count() == full.table("facts").count()
    wh.replace_facts(rows.where("count > 5"), touched)
    assert wh.table("facts").exceptAll(full.table("facts").where("count > 5")).count() == 0
    assert wh.table("facts").count() == full.table("facts").where("count > 5").count()
