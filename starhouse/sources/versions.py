"""Whole warehouses published one after another under the same table names.

Each version is a warehouse in a folder of its own, built beside the published one. One
small record names the version that readers see, so all seven tables change together,
and an earlier version returns without being built again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starhouse.schemas import WAREHOUSE_TABLES
from starhouse.sources.warehouse import StoredWarehouse

_RECORD = "number int, version string, before int"


class UnfinishedVersionError(RuntimeError):
    """A version whose build has not ended can't be published."""


class WarehouseVersions:
    """The versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self, name: str) -> StoredWarehouse:
        """The warehouse of version ``name``, to build or to read."""
        return StoredWarehouse(self.spark, f"{self.root}/versions/{name}")

    def _records(self) -> dict[int, object]:
        try:
            found = self.spark.read.schema(_RECORD).json(f"{self.root}/published/*").collect()
        except AnalysisException:
            return {}
        return {r.number: r for r in found}

    def _record(self, number: int, version: str, before: int | None) -> None:
        # A folder that appears as a whole; of two publications at once, one fails.
        row = self.spark.createDataFrame([(number, version, before)], _RECORD)
        row.coalesce(1).write.mode("errorifexists").json(f"{self.root}/published/{number}")

    def publish(self, name: str) -> None:
        """Shows version ``name`` to readers from now on. Its build must have ended."""
        if not self.version(name).is_complete():
            raise UnfinishedVersionError(f"version {name} is not built to its end")
        records = self._records()
        last = max(records, default=0)
        self._record(last + 1, name, last or None)

    def undo(self) -> str:
        """Takes the latest publication back and returns the version that readers see
        again. Undoing once more goes back by one more publication."""
        records = self._records()
        last = max(records, default=None)
        if last is None or records[last].before is None:
            raise LookupError("no earlier publication")
        earlier = records[records[last].before]
        self._record(last + 1, earlier.version, earlier.before)
        return earlier.version

    def current(self) -> StoredWarehouse:
        """The published warehouse. A reader that keeps it goes on reading this version,
        whatever is published meanwhile."""
        records = self._records()
        if not records:
            raise LookupError(f"nothing is published in {self.root}")
        return self.version(records[max(records)].version)

    def show(self) -> StoredWarehouse:
        """Names the seven tables of the published version as views of this session."""
        wh = self.current()
        for name in WAREHOUSE_TABLES:
            wh.table(name).createOrReplaceTempView(name)
        return wh
