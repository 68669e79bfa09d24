"""Reading the count shards by column name.

Count files of different shards may order their columns differently, carry
extra columns, and spell the authority header ``local_authoirty_ons_code``.
Every reader here binds columns by header name and fails, naming the column,
when one is missing; nothing is bound by position.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.checkpoints import materialize
from starhouse.functions.time import epoch_seconds, hour_epoch
from starhouse.schemas import AUTHORITY, RAW_AUTHORITY_COLUMN, RAW_COUNT_SCHEMA, VEHICLE_COLUMNS


class MissingColumnError(ValueError):
    """An expected input column is absent."""


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks column(s): {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Selects the fields of ``schema`` by name, in its order, cast to its types.

    A missing column is an error; a value that does not fit its type becomes null
    rather than failing the job."""
    require_columns(df, schema.fieldNames(), what)
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        c = F.col(f.name)
        if src != f.dataType:
            if isinstance(f.dataType, T.TimestampType) and isinstance(src, T.TimestampNTZType):
                c = ntz_as_instant(c)
            elif isinstance(f.dataType, T.TimestampType) and isinstance(src, T.StringType):
                c = text_as_instant(c)
            else:
                c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def ntz_as_instant(c: Column) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant (exact to the
    microsecond and independent of the session time zone)."""
    micros_of_second = (F.date_part(F.lit("SECOND"), c) * F.lit(1000000)).cast("bigint") % F.lit(1000000)
    return F.timestamp_micros(F.unix_timestamp(c) * F.lit(1000000) + micros_of_second)


def text_as_instant(c: Column) -> Column:
    """A written time as an instant: in UTC unless the text names its own offset."""
    has_zone = c.rlike(r":\d\d(\.\d+)? ?(Z|UTC|[+-]\d\d(:?\d\d)?)$")
    return F.when(has_zone, c.try_cast("timestamp")).otherwise(ntz_as_instant(c.try_cast("timestamp_ntz")))


def typed_raw_counts(counts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The raw count columns by name, in delivered order and with their names (the
    misspelt authority header included), typed; ``count_date`` as an instant read
    as UTC. Columns named in ``carry`` are passed through at the end."""
    schema = T.StructType(RAW_COUNT_SCHEMA.fields + [counts.schema[c] for c in carry])
    return conform(counts, schema, "traffic counts")


def count_rows(counts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stacked raw count rows with the repaired authority header and the hour's epoch.

    Columns: count_point_id, shard, count_date, hour, unix_timestamp,
    local_authority_ons_code, road_name, road_type, road_category and the eleven
    vehicle columns. Text is kept exactly as delivered; ``unix_timestamp`` is the
    whole seconds of ``count_date`` since 1970-01-01 UTC plus 3,600 per ``hour``.
    Columns named in ``carry`` are passed through unchanged at the end."""
    require_columns(counts, RAW_COUNT_SCHEMA.fieldNames(), "traffic counts")
    day_type = counts.schema["count_date"].dataType
    epoch = hour_epoch(epoch_seconds("count_date", day_type), "hour")
    with_epoch = T.StructType(
        RAW_COUNT_SCHEMA.fields + [T.StructField("_epoch", T.LongType())] + [counts.schema[c] for c in carry]
    )
    typed = conform(counts.withColumn("_epoch", epoch), with_epoch, "traffic counts")
    return typed.select(
        "count_point_id",
        "shard",
        "count_date",
        "hour",
        F.col("_epoch").alias("unix_timestamp"),
        F.col(RAW_AUTHORITY_COLUMN).alias(AUTHORITY),
        "road_name",
        "road_type",
        "road_category",
        *VEHICLE_COLUMNS,
        *carry,
    )


# Outer spaces stay; a quote inside a value is doubled.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}

# On reading, unquoted empty fields (written for nulls) come back as this marker
# and then as null, while quoted empty fields stay empty strings.
_NULL_MARK = "\u0000null\u0000"


def csv_text(spark: SparkSession, path: str, line_ends: bool | None = None) -> DataFrame:
    """A headed CSV file (or folder of parts with the same header) with every column as
    text, exactly as written: outer spaces stay, and null differs from an empty text.

    Files are divided among tasks unless ``line_ends`` says that a quoted value may hold a
    line end. By default this is looked up first: it shows as a line with an odd number of
    quotes."""
    if line_ends is None:
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
        line_ends = bool(spark.read.text(path).where(quotes % 2 == 1).head(1))
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", line_ends).option("nullValue", _NULL_MARK)
    return reader.option("enforceSchema", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV file. Without a schema, types are inferred; with one, every
    column is read as text under the file's own header and then selected and cast
    by name, so a file whose columns are in another order still binds correctly."""
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True)
    return conform(csv_text(spark, path), schema, path)


def read_sharded_csv(spark: SparkSession, paths: Mapping[str, str], schema: T.StructType) -> DataFrame:
    """Reads one CSV per shard, binds each by its own header and stacks them, adding
    a ``shard`` column when the schema has one and the files do not."""
    parts = []
    fields = [f for f in schema.fields if f.name != "shard"]
    for shard, path in paths.items():
        df = read_csv(spark, path, T.StructType(fields))
        parts.append(df.withColumn("shard", F.lit(shard)).select(*schema.fieldNames()))
    return reduce(DataFrame.unionByName, parts)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text log (one file, or several whose names sort in line order):
    ``line_number`` from 1 without gaps, and ``line``.

    A line's number follows from its file, its split of the file and its place there, so
    it does not depend on how files are divided among readers. Only line feeds end a
    line; an empty line is a row, the end of the last line starts none."""
    lines = spark.read.option("lineSep", "\n").text(path)
    placed = materialize(
        lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    # One row per split of the log; places within a split have no gaps.
    splits = placed.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return placed.join(starts, ["file", "split"]).select(
        (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_number"), "line"
    )
