"""Loading count files whose column types nobody declared.

Types are found from every value, not from a sample, so the loaded table loses none. All
columns of a shard are judged in one pass over its file.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.sources.shards import csv_text

# Narrowest first; the form a value must have, and the type it must fit.
TYPES = {
    "int": (r"^-?\d+$", "int"),
    "bigint": (r"^-?\d+$", "bigint"),
    "double": (r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$", "double"),
    "timestamp": (r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$", "timestamp_ntz"),
}


# The kinds of values that each type can hold. A value's kind is the place in ``TYPES`` of the
# first type that it fits, written as a bit; other text has the bit after the last.
HOLDS = {"int": 0b1, "bigint": 0b11, "double": 0b111, "timestamp": 0b1000}


def _kind(value: Column) -> Column:
    """The kind of a value. Wider types are tried only where the narrower ones don't fit."""
    fits = [value.rlike(form) & value.try_cast(target).isNotNull() for form, target in TYPES.values()]
    return F.coalesce(*[F.when(f, F.lit(1 << i)) for i, f in enumerate(fits)], F.when(value.isNotNull(), F.lit(1 << len(TYPES))))


def _first_holding(kinds: Column) -> Column:
    """The first type that holds all of ``kinds``; null without any."""
    return F.when(kinds.isNotNull(), F.coalesce(*[F.when(kinds.bitwiseOR(held) == held, F.lit(name)) for name, held in HOLDS.items()], F.lit("string")))


def infer_types(texts: Mapping[str, DataFrame]) -> DataFrame:
    """(shard, column_name, inferred_type, united_type, non_null_values) for every column of
    the shards' rows ``texts`` (see ``csv_text``), by shard.

    A type is the first of int, bigint, double, timestamp and string that fits all values
    of the column: in the shard (null if it has none there), or in all shards that have the
    column. An empty text is a value."""
    parts = []
    for shard, text in texts.items():
        # One row per value. The further nulls keep the columns of a file without rows.
        values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("value")) for name in text.columns])
        nulls = text.sparkSession.createDataFrame([(name, None) for name in text.columns], "column_name string, value string")
        parts.append(text.select(F.inline(values)).unionByName(nulls).select(F.lit(shard).alias("shard"), "column_name", "value"))
    values = reduce(DataFrame.unionByName, parts)
    found = values.groupBy("shard", "column_name").agg(F.count("value").alias("n"), F.bit_or(_kind(F.col("value"))).alias("kinds"))
    united = F.bit_or("kinds").over(Window.partitionBy("column_name"))  # one row per shard
    return found.select(
        "shard", "column_name", _first_holding(F.col("kinds")).alias("inferred_type"),
        F.coalesce(_first_holding(united), F.lit("string")).alias("united_type"), F.col("n").alias("non_null_values"),
    )


def load_inferred(spark: SparkSession, paths: Mapping[str, str], table_dir: str) -> DataFrame:
    """Writes the rows of all files to one Parquet table with the united types and the
    shard, and returns the types (see ``infer_types``). A column that a shard lacks is null
    there."""
    texts = {shard: csv_text(spark, path) for shard, path in paths.items()}
    types = infer_types(texts).collect()  # one row per shard and column
    united = {r.column_name: TYPES.get(r.united_type, (None, "string"))[1] for r in types}
    parts = [
        text.select(F.lit(shard).alias("shard"), *[F.col(f"`{c}`").cast(united[c]).alias(c) for c in text.columns])
        for shard, text in texts.items()
    ]
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).write.parquet(table_dir)
    schema = "shard string, column_name string, inferred_type string, united_type string, non_null_values long"
    return spark.createDataFrame(types, schema)
