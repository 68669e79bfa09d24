"""Session settings and shared folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a warehouse session should run with. Time zone: every epoch and
# calendar part is computed in UTC; the expressions are zone-independent, the
# setting only fixes how timestamps print and convert.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Rows written to several folders; keeping that many files open per task avoids
    # sorting each task's rows by folder first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streaming state (distinct rows, running totals) grows with the data; RocksDB
    # keeps it on local disk per partition instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "starhouse", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). The
    library never falls back to a machine-local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir to a folder all executors can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Holds settings (dots written as ``__``) at ``values``, then puts them back."""
    before = {key: spark.conf.get(key.replace("__", "."), None) for key in values}
    for key, value in values.items():
        spark.conf.set(key.replace("__", "."), value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key.replace("__", "."))
            else:
                spark.conf.set(key.replace("__", "."), value)


@contextmanager
def at_least(spark: SparkSession, key: str, number: int) -> Iterator[None]:
    """Holds the numeric setting ``key`` at ``number`` or more, then puts it back."""
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(number, int(before))))
    try:
        yield
    finally:
        spark.conf.set(key, before)
