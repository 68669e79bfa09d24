"""Sums kept per delivery, and the interval of the weather effect against a direct
resampling of the count points."""

from __future__ import annotations

import numpy as np

from starhouse import jobs
from starhouse.plans import analyses, warehouse
from starhouse.session import scratch_path
from starhouse.sources.warehouse import LOAD_BATCH, StoredWarehouse
from starhouse.streaming import jobs as streams
from tests.support import data_dir, normalize


def test_effect_stream_counts_a_rewritten_load_once(spark):
    full = warehouse.warehouse_for(spark, data_dir("sf0.001"))
    wh, out, place = StoredWarehouse(spark, scratch_path(spark, "facts-twice")), scratch_path(spark, "effect"), scratch_path(spark, "ckpt")
    wh.create_tables()
    for name in ("w_date", "w_weather", "w_vehicle_type"):
        wh.write(full.table(name), name)
    for part in ("count % 2 = 0", "count % 2 = 1", "count % 2 = 1"):  # the last load is written twice
        wh.write_facts(full.table("facts").where(part), f"part-{part[-1]}")
        streams.start_weather_effect_stream(wh.path("facts"), wh, out, place, available_now=True).awaitTermination()
    assert wh.table_with_loads().select(LOAD_BATCH).distinct().count() == 2
    got, want = streams.weather_effect_from_sums(wh, out), analyses.weather_effect_by_month(full)
    assert normalize(got.collect()) == normalize(want.collect())


def test_interval_query_has_the_months_and_ratios_of_the_effect(spark):
    got = jobs.weather_effect_confidence(spark, data_dir("odd")).select("month", "ratio").collect()
    assert normalize(got) == normalize(jobs.weather_effect_by_month(spark, data_dir("odd")).collect())
