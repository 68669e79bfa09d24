"""Cutting lineage in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.session import checkpoint_root, scratch_path


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the cluster's shared checkpoint folder and returns a frame
    reading it back. Meant for small intermediate results used more than once; the
    stored copy survives the loss of any executor."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back. For larger results
    that several jobs read: each reads only the columns it needs."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
