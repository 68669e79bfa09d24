"""Date parts, stable ids, binding shards by header name. Rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.keys import stable_id
from starhouse.plans.dimensions import date_dimension, road_name_dimension
from starhouse.schemas import RAW_COUNT_SCHEMA
from starhouse.sources.shards import MissingColumnError, count_rows, read_sharded_csv


def _count(spark, day, hour, road="M1"):
    row = (1, "scotland", day, hour, "S1", road, "Major", "PM") + (0,) * 11
    return spark.createDataFrame([row], RAW_COUNT_SCHEMA)


def test_hour_epoch_is_utc_and_wide(spark):
    r = count_rows(_count(spark, dt.datetime(2040, 1, 1), 1)).first()
    assert r.unix_timestamp == 2208992400


def test_iso_week_with_calendar_year(spark):
    r = date_dimension(count_rows(_count(spark, dt.datetime(2010, 1, 1), 7))).first()
    assert (r.year, r.month, r.day, r.week_count, r.hour) == (2010, 1, 1, 53, 7)


def test_hour_24_aliases_next_midnight(spark):
    a = count_rows(_count(spark, dt.datetime(2010, 1, 1), 24)).first()
    b = count_rows(_count(spark, dt.datetime(2010, 1, 2), 0)).first()
    assert a.unix_timestamp == b.unix_timestamp


def test_zone_less_input_is_read_as_utc(spark):
    ntz = T.StructType([f if f.name != "count_date" else T.StructField("count_date", T.TimestampNTZType())
                        for f in RAW_COUNT_SCHEMA.fields])
    row = (1, "scotland", dt.datetime(2012, 3, 25, 0, 0), 2, "S1", "M1", "Major", "PM") + (0,) * 11
    r = count_rows(spark.createDataFrame([row], ntz)).first()
    assert r.unix_timestamp == int(dt.datetime(2012, 3, 25, 2, tzinfo=dt.timezone.utc).timestamp())


def test_ids_do_not_depend_on_partitioning(spark):
    names = [(f" A{i} ",) for i in range(300)] + [("a1",), ("A1",), (None,)]
    df = spark.createDataFrame(names * 3, "road_name string")
    one = {(r.road_name, r.road_name_id) for r in road_name_dimension(df.coalesce(1)).collect()}
    many = {(r.road_name, r.road_name_id) for r in road_name_dimension(df.repartition(13)).collect()}
    assert one == many
    assert len({i for _, i in one}) == len(one) == 303


def test_id_encoding_separates_null_from_text(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None), ("N", None), (None, "N")], "a string, b string")
    ids = [r.i for r in df.select(stable_id("a", "b").alias("i")).collect()]
    assert len(set(ids)) == 4 and all(i >= 0 for i in ids)


def test_shards_bind_by_header_name(spark, tmp_path):
    a, b = tmp_path / "a.csv", tmp_path / "b.csv"
    a.write_text("x,y\n1,2\n")
    b.write_text("y,x\n20,10\n")
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
                           T.StructField("shard", T.StringType())])
    out = read_sharded_csv(spark, {"one": str(a), "two": str(b)}, schema)
    assert sorted((r.x, r.y, r.shard) for r in out.collect()) == [(1, 2, "one"), (10, 20, "two")]


def test_missing_column_is_named(spark):
    df = _count(spark, dt.datetime(2010, 1, 1), 1).drop("road_type")
    with pytest.raises(MissingColumnError, match="road_type"):
        count_rows(df)


def test_database_registers_readable_views(spark):
    from starhouse.plans import warehouse
    from starhouse.session import scratch_path
    from tests.support import data_dir

    root = scratch_path(spark, "test-db")
    warehouse.build_warehouse(spark, data_dir("sf0.001"), root, database="starhouse_test").collect()
    n = spark.sql("SELECT count(*) AS n FROM starhouse_test.facts").first().n
    cols = spark.table("starhouse_test.facts").columns
    assert n > 0 and cols == ["local_authority_ons_code", "date_id", "weather_id", "road_category_id",
                              "road_name_id", "vehicle_type_id", "count"]
