import os

from starhouse.plans.dimensions import vehicle_type_dimension
from starhouse.session import scratch_path
from starhouse.sources.warehouse import StoredWarehouse


def test_facts_of_a_count_lie_in_one_file(spark):
    counts = spark.range(0, 40, 1, 2).selectExpr(
        "'E1' AS local_authority_ons_code", "id AS date_id", "1L AS weather_id", "2L AS road_category_id",
        "3L AS road_name_id", "1 AS count", "id AS count_key", "'scotland' AS shard", "concat('load-', id % 2) AS load_batch",
    )
    rows = counts.crossJoin(vehicle_type_dimension(spark).select("vehicle_type_id")).repartition(2, "count_key")
    wh = StoredWarehouse(spark, scratch_path(spark, "adjacent"))
    wh.create_tables()
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    wh.write_facts(rows, None)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    stored = wh.table_with_loads()
    assert stored.count() == 440 and stored.select("vehicle_type_id").distinct().count() == 11
    files = stored.selectExpr("count_key", "input_file_name() AS file")
    assert files.distinct().count() == 40
