"""Warehouse storage: seven ORC tables under one root folder, optionally
registered in a catalog database.

Each table lives in ``<root>/<table>``. Writes replace a table's contents with one
Spark write, so a table is only visible once its write commits (the committer
publishes a job's files together, and readers skip the ``_temporary`` staging
area). A small completion marker per table lets a stopped build resume.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
import json
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.schemas import TABLE_SCHEMAS, WAREHOUSE_TABLES
from starhouse.session import at_least

# Facts are stored partitioned by the load that wrote them (``full`` for a whole
# build, or a batch id). Reloading a batch overwrites only its own partition, so a
# batch is never counted twice. The load column is hidden from readers of the table.
# The facts of one count, one per vehicle type, lie next to each other: their ids and
# source are equal and take little room.
LOAD_BATCH = "load_batch"
FULL_LOAD = "full"

# Where a stored fact comes from, hidden from readers too: a hash of the count point,
# date and hour it was counted at (so a revision finds exactly its own facts), and the
# shard that delivered it.
SOURCE_FIELDS = [T.StructField("count_key", T.LongType()), T.StructField("shard", T.StringType())]
SOURCE_COLUMNS = tuple(f.name for f in SOURCE_FIELDS)

# Facts that replace others are written to new partitions, whose load is named
# ``<load>~<change>``. They count, and the replaced facts (a load's facts of a vehicle
# type) stop counting, when the change's one small record is written; a stop before that
# leaves the old facts whole.
CHANGE_MARK = "~"
_CHANGE_SCHEMA = "build string, number int, change string, load string, vehicle_type_id bigint, slices boolean, ordered boolean"

# Loads that one task may write at the same time. Only rows of more loads than that are
# sorted by load first, which would take several times the room of the stored facts.
LOADS_AT_ONCE = 16

# Facts per file of facts in order (see ``order_facts``).
FACTS_PER_FILE = 1_000_000


def _cast_to_table(df: DataFrame, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    missing = [c for c in schema.fieldNames() if c not in df.columns]
    if missing:
        raise ValueError(f"{name} rows lack column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class FrameWarehouse:
    """The seven tables as (lazy) DataFrames, without storage."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        return self._frames[name]


class StoredWarehouse:
    """Seven ORC tables under ``root``; ``database`` also registers them in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table_with_loads(self, name: str = "facts") -> DataFrame:
        """The facts with their source columns and the ``load_batch`` that wrote each row."""
        schema = T.StructType(TABLE_SCHEMAS["facts"].fields + SOURCE_FIELDS + [T.StructField(LOAD_BATCH, T.StringType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path(name)).orc(self.path(name))
        ordered = self.ordered_path()
        if ordered:
            rows = rows.unionByName(self.spark.read.schema(schema).orc(ordered))
        return rows.where(self.current_facts())

    def ordered_path(self) -> str | None:
        """The folder of the facts that ``order_facts`` wrote last since the build, if any."""
        made = [r.change for r in self.changes() if r.ordered]
        return f"{self.root}/facts_ordered/{made[-1]}" if made else None

    def order_facts(self, facts_per_file: int = FACTS_PER_FILE) -> str | None:
        """Rewrites all facts into few files, ordered across them by authority and time,
        and returns their folder (none if there are no facts).

        A question about one authority and period then opens the few files, and in them
        the stripes, whose ranges it meets. No file holds more than ``facts_per_file``
        facts, and there are at most twice as many files as that requires. The new files
        take the place of the old ones all at once; a stop before that changes nothing.
        Later loads and revisions are stored beside them until the next rewrite."""
        rows = self.table_with_loads()
        held = {r[LOAD_BATCH]: r["count"] for r in rows.groupBy(LOAD_BATCH).count().collect()}
        if not held:
            return None
        change = uuid.uuid4().hex[:12]
        load = F.concat(F.substring_index(LOAD_BATCH, CHANGE_MARK, 1), F.lit(CHANGE_MARK + change))
        times = self.table("w_date").select("date_id", "unix_timestamp")
        # The further columns split the facts of one authority and hour, if they are many.
        order = [TABLE_SCHEMAS["facts"].fieldNames()[0], "unix_timestamp", "road_name_id", "vehicle_type_id", "count_key"]
        # A range with too many facts fills several files, each but its last one full: with
        # one range per required file, that adds at most one file per range.
        ranges = -(-sum(held.values()) // facts_per_file)
        placed = rows.withColumn(LOAD_BATCH, load).join(times, "date_id", "left").repartitionByRange(ranges, *order)
        out = placed.sortWithinPartitions(*order).select(*rows.columns)
        path = f"{self.root}/facts_ordered/{change}"
        out.write.option("maxRecordsPerFile", facts_per_file).orc(path)
        self._record_change(change, {(load, None) for load in held}, None, ordered=True)
        return path

    def changes(self) -> list:
        """The records of replaced facts since the last build, in order."""
        try:
            found = self.spark.read.schema(_CHANGE_SCHEMA).json(f"{self._marker_dir('changes')}/*").collect()
        except AnalysisException:
            return []
        build = self.build_id()
        return sorted((r for r in found if r.build == build), key=lambda r: r.number)

    def current_facts(self) -> str:
        """The condition on its load and vehicle type that a stored fact counts."""
        changes = self.changes()
        made = ", ".join(f"'{c}'" for c in sorted({r.change for r in changes})) or "''"
        mark = f"'{CHANGE_MARK}'"
        parts = [f"(instr({LOAD_BATCH}, {mark}) = 0 OR substring_index({LOAD_BATCH}, {mark}, -1) IN ({made}))"]
        whole = ", ".join(f"'{r.load}'" for r in changes if r.load is not None and r.vehicle_type_id is None)
        if whole:
            parts.append(f"{LOAD_BATCH} NOT IN ({whole})")
        replaced: dict[str, list[int]] = {}
        for r in changes:
            if r.vehicle_type_id is not None:
                replaced.setdefault(r.load, []).append(r.vehicle_type_id)
        for load, vehicles in replaced.items():
            parts.append(f"NOT ({LOAD_BATCH} = '{load}' AND vehicle_type_id IN ({', '.join(map(str, vehicles))}))")
        return " AND ".join(parts)

    def replace_facts(self, rows: DataFrame, outdated: set[tuple[str, int]], slices: DataFrame | None = None) -> None:
        """Puts ``rows`` (with their ``load_batch``) in the place of the facts
        ``outdated`` (load and vehicle type), all at once. ``slices`` is kept with the
        change (see ``latest_slices``)."""
        change = uuid.uuid4().hex[:12]
        load = F.concat(F.substring_index(LOAD_BATCH, CHANGE_MARK, 1), F.lit(CHANGE_MARK + change))
        self.write_facts(rows.withColumn(LOAD_BATCH, load), None, refresh=False)
        self._record_change(change, outdated, slices)

    def keep_slices(self, slices: DataFrame) -> None:
        """Stores ``slices`` as the latest without changing any fact."""
        self._record_change(uuid.uuid4().hex[:12], set(), slices)

    def _record_change(
        self, change: str, outdated: set[tuple[str, int | None]], slices: DataFrame | None, ordered: bool = False
    ) -> None:
        """Makes a change count. An outdated load without a vehicle type is outdated as a whole."""
        if slices is not None:
            slices.write.parquet(f"{self._marker_dir('slices')}/{change}")
        number = max((r.number for r in self.changes()), default=0) + 1
        start = (self.build_id(), number, change)
        rows = [(*start, None, None, slices is not None, ordered), *((*start, load, vehicle, False, False) for load, vehicle in outdated)]
        # One file, which appears as a whole or not at all.
        self.spark.createDataFrame(rows, _CHANGE_SCHEMA).coalesce(1).write.json(f"{self._marker_dir('changes')}/{change}")
        self.refresh("facts")

    def latest_slices(self) -> DataFrame | None:
        """The slices stored last since the build, if any."""
        kept = [r.change for r in self.changes() if r.slices]
        return self.spark.read.parquet(f"{self._marker_dir('slices')}/{kept[-1]}") if kept else None

    def table(self, name: str) -> DataFrame:
        """A table's current contents."""
        if name == "facts":
            return self.table_with_loads().select(*TABLE_SCHEMAS["facts"].fieldNames())
        return self.spark.read.schema(TABLE_SCHEMAS[name]).orc(self.path(name))

    def create_tables(self) -> None:
        """Drops and recreates the seven tables, empty. The seven small writes are
        independent and run as concurrent Spark jobs."""
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

        def recreate(name: str) -> None:
            if self.database:
                # The facts are a view over the table of all loads.
                kind, table = ("VIEW", name + "_by_load") if name == "facts" else ("TABLE", name)
                self.spark.sql(f"DROP {kind} IF EXISTS {self.qualified(name)}")
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
            empty = self.spark.createDataFrame([], TABLE_SCHEMAS[name]).coalesce(1)
            if name == "facts":
                self.write_facts(empty, FULL_LOAD, replace_all=True, refresh=False)
            else:
                empty.write.mode("overwrite").orc(self.path(name))
            if self.database:
                self._register(name)

        with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
            list(pool.map(recreate, WAREHOUSE_TABLES))

    def _register(self, name: str) -> None:
        """Catalog entries over the table's folder: a table for a dimension; for the
        facts a partitioned table of all loads and a view of the stored columns."""
        fields = TABLE_SCHEMAS[name].fields + (SOURCE_FIELDS if name == "facts" else [])
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        if name != "facts":
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({ddl}) USING ORC LOCATION '{self.path(name)}'")
            return
        by_load = self.qualified(name + "_by_load")
        self.spark.sql(
            f"CREATE TABLE {by_load} ({ddl}, `{LOAD_BATCH}` string) USING ORC "
            f"PARTITIONED BY (`{LOAD_BATCH}`) LOCATION '{self.path(name)}'"
        )
        self._show_current_facts()

    def _show_current_facts(self) -> None:
        cols = ", ".join(f"`{c}`" for c in TABLE_SCHEMAS["facts"].fieldNames())
        by_load, view = self.qualified("facts_by_load"), self.qualified("facts")
        current, ordered = self.current_facts(), self.ordered_path()
        parts = [by_load, f"orc.`{ordered}`"] if ordered else [by_load]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS " + " UNION ALL ".join(f"SELECT {cols} FROM {part} WHERE {current}" for part in parts)
        )

    def refresh(self, name: str) -> None:
        if self.database:
            target = self.qualified(name + "_by_load" if name == "facts" else name)
            if name == "facts":
                self.spark.sql(f"ALTER TABLE {target} RECOVER PARTITIONS")
                self._show_current_facts()
            self.spark.sql(f"REFRESH TABLE {target}")

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        """Writes rows into a table by column name, replacing (``overwrite``) or
        adding to (``append``) its contents."""
        if name == "facts":
            if mode == "overwrite":
                self.write_facts(df, FULL_LOAD, replace_all=True)
                return
            raise ValueError("facts are added by load batch: use write_facts")
        _cast_to_table(df, name).write.mode(mode).orc(self.path(name))
        self.refresh(name)

    def write_facts(self, df: DataFrame, batch: str | None, replace_all: bool = False, refresh: bool = True) -> None:
        """Writes facts as load ``batch``, or as the loads that their own ``load_batch``
        names. ``replace_all`` replaces every load; otherwise only the partitions that
        the rows belong to are replaced (idempotent reloads)."""
        source = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_FIELDS]
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["facts"].fields]
        load = F.col(LOAD_BATCH) if batch is None else F.lit(batch)
        out = df.select(*typed, *source, load.alias(LOAD_BATCH))
        writer = out.write.partitionBy(LOAD_BATCH).mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        with at_least(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", LOADS_AT_ONCE):
            writer.orc(self.path("facts"))
        if refresh:
            self.refresh("facts")

    def row_counts(self) -> DataFrame:
        """table_name, row_count for the seven tables."""
        parts = [
            self.table(name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name in WAREHOUSE_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # Completion markers: tables of a resumable build, and loaded batches.

    def _marker_dir(self, kind: str) -> str:
        return f"{self.root}/_state/{kind}"

    def mark(self, kind: str, item: str, token: str) -> None:
        """Records that ``item`` (a table or batch) was completed under ``token``."""
        row = [(item, token)]
        self.spark.createDataFrame(row, "item string, token string").coalesce(1).write.mode("overwrite").json(
            f"{self._marker_dir(kind)}/{item}"
        )

    def unmark(self, kind: str, item: str) -> None:
        self.spark.createDataFrame([], "item string, token string").coalesce(1).write.mode("overwrite").json(
            f"{self._marker_dir(kind)}/{item}"
        )

    def start_run(self, token: str) -> str:
        """Starts a new run of a resumable build with arguments ``token``; table
        markers of earlier runs no longer count. Returns the run's marker token."""
        run = f"{token}:{uuid.uuid4().hex}"
        self.spark.createDataFrame([("run", run)], "item string, token string").coalesce(1).write.mode(
            "overwrite"
        ).json(self._marker_dir("run"))
        return run

    def current_run(self, token: str) -> str | None:
        """The run started last with arguments ``token``, if it was the last run."""
        try:
            rows = self.spark.read.schema("item string, token string").json(self._marker_dir("run")).collect()
        except AnalysisException:
            return None
        runs = [r.token for r in rows if r.item == "run" and r.token and r.token.startswith(f"{token}:")]
        return runs[0] if runs else None

    def end_run(self, run: str) -> None:
        """Closes a finished run: it is never resumed, and names the build that the
        tables now hold."""
        self.spark.createDataFrame([("finished", run)], "item string, token string").coalesce(1).write.mode(
            "overwrite"
        ).json(self._marker_dir("run"))

    def is_complete(self) -> bool:
        """Whether the last build of the tables ran to its end."""
        try:
            rows = self.spark.read.schema("item string, token string").json(self._marker_dir("run")).collect()
        except AnalysisException:
            return False
        return any(r.item == "finished" for r in rows)

    def build_id(self) -> str:
        """The run that built the tables; loads recorded under another no longer count."""
        try:
            rows = self.spark.read.schema("item string, token string").json(self._marker_dir("run")).collect()
        except AnalysisException:
            return "unbuilt"
        return next((r.token for r in rows if r.token), "unbuilt")

    def marked(self, kind: str, token: str | None = None) -> set[str]:
        """Items of ``kind`` completed (under ``token``, when given)."""
        try:
            marks = self.spark.read.schema("item string, token string").json(f"{self._marker_dir(kind)}/*")
        except AnalysisException:
            return set()
        if token is not None:
            marks = marks.where(F.col("token") == token)
        return {r.item for r in marks.select("item").collect()}


def build_token(**arguments: object) -> str:
    """Identifies a build by its arguments, so a resumed build only reuses tables
    written by a build with the same arguments."""
    text = json.dumps(arguments, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:16]
