"""Shared pieces of the text operators: reading Arrow text as bytes, stored
intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import scratch_path

PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of ``column`` (one row at
    least), which bounds the working arrays of a task whatever the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows (one more than rows).
    Null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def texts(column: pa.Array) -> Iterator[bytes]:
    """The rows of a string column as UTF-8, null as empty."""
    raw, ends = utf8(column)
    view = raw.tobytes()
    return (view[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))


def word_bounds(is_word: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes, and the number of the text that holds it.
    ``ends`` are the offsets of the texts, as from ``utf8``; no word spans two texts."""
    edge = np.zeros(len(is_word) + 1, bool)
    edge[ends] = True
    follows = np.append(False, is_word[:-1])[: len(is_word)] & ~edge[:-1]
    goes_on = np.append(is_word[1:], False)[: len(is_word)] & ~edge[1:]
    start = np.flatnonzero(is_word & ~follows)
    return start, np.flatnonzero(is_word & ~goes_on) + 1, np.searchsorted(ends, start, side="right") - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: its lineage is cut
    and no later step depends on any executor that computed it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b, longs).

    Every round maps each vertex to the least vertex among itself and its neighbours
    and contracts the graph accordingly, until only loops are left. The least vertex of
    a component always maps to itself, so it ends up as the root. Vertices should be
    numbered in random order (hashes), which makes the rounds logarithmic. All joins
    read stored tables, so adaptive execution can split the rows of a hot vertex."""
    edges = stored(edges.where("a <> b").distinct(), "edges")
    both = edges.union(edges.select("b", "a"))
    roots = None
    while edges.head(1):
        step = stored(both.groupBy(F.col("a").alias("v")).agg(F.least("v", F.min("b")).alias("f")), "step")
        roots = (
            step.select(F.col("v").alias("node"), F.col("f").alias("root"))
            if roots is None
            else stored(
                roots.join(step, roots.root == step.v, "left").select("node", F.coalesce("f", "root").alias("root")),
                "roots",
            )
        )
        left, right = step.toDF("a", "fa"), step.toDF("b", "fb")
        edges = stored(
            edges.join(left, "a").join(right, "b").where("fa <> fb")
            .select(F.least("fa", "fb").alias("a"), F.greatest("fa", "fb").alias("b")).distinct(),
            "edges",
        )
        both = edges.union(edges.select("b", "a"))
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
