"""Removal of long repeated passages, exact to the byte.

A passage is a string of ``LENGTH`` bytes that starts at more than one place. Every such
string contains an anchor: a place chosen by the text around it alone, so copies have
their anchors at the same places. All strings around an anchor form one interval, which
is refined in three rounds. In each, an interval whose common core occurs once is settled
(none of its strings repeats), one whose whole extent occurs again is settled too (all of
them repeat), and the others are cut into sixteen parts for the next round."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import pieces, stored, utf8
from starhouse.session import scratch_path

LENGTH = 400
SPAN = 256  # strings around an anchor
CORE = LENGTH - SPAN + 1
PARTS = 16
PLACE_BITS = 24

_random = np.random.default_rng(17)
BYTE_CODE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Extents:
    """Hashes of any byte ranges of a text, from running sums."""

    def __init__(self, raw: np.ndarray):
        weigh = powers(BASE, len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_CODE[raw] * weigh[:-1], out=self.sums[1:])
        self.undo = powers(INVERSE, len(raw) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.undo[start]
        return mixed ^ (mixed >> np.uint64(31))


def least_of_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima of blocks."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def anchors(extents: Extents, length: int) -> np.ndarray:
    """Places such that every string of ``LENGTH`` bytes holds one with its core. In
    each string it is the core with the least hash, the last of equal ones."""
    if length < LENGTH:
        return np.zeros(0, np.int64)
    found, step = [], 1 << (PLACE_BITS - 1)
    for begin in range(0, length - LENGTH + 1, step):
        stop = min(length - CORE + 1, begin + step + SPAN - 1)
        start = np.arange(begin, stop)
        place = np.uint64((1 << PLACE_BITS) - 1) - (start - begin).astype(np.uint64)
        order = (extents.hashes(start, start + CORE) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place
        least = least_of_windows(order, SPAN)
        least = least[np.append(True, least[1:] != least[:-1])]
        found.append(begin + (1 << PLACE_BITS) - 1 - (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64))
    return np.unique(np.concatenate(found))


INTERVALS = "row long, first int, last int, core long, extent long"


def intervals(row: np.ndarray, first: np.ndarray, last: np.ndarray, extents: Extents, length: int) -> pa.RecordBatch:
    """Intervals of strings starting from ``first`` to ``last``, with the hash of what all
    share and of all they cover. Those with no string inside the text are left out; one
    that leaves the text in part has a random extent, which occurs nowhere else."""
    some = (last >= 0) & (first + LENGTH <= length)
    row, first, last = row[some], first[some], last[some]
    whole = (first >= 0) & (last + LENGTH <= length)
    extent = extents.hashes(np.maximum(first, 0), np.minimum(last + LENGTH, length))
    lone = np.flatnonzero(~whole)
    mark = row[lone].astype(np.uint64) * BASE + first[lone].astype(np.uint64) * INVERSE
    extent[lone] ^= mark ^ (mark >> np.uint64(29)) | np.uint64(1)
    inside = (last <= length - 1) & (first + LENGTH > last)
    core = np.where(inside, extents.hashes(np.clip(last, 0, length), np.clip(first + LENGTH, 0, length)), np.uint64(0))
    columns = [row, first.astype(np.int32), last.astype(np.int32), core.view(np.int64), extent.view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "first", "last", "core", "extent"])


def anchor_intervals(docs: DataFrame) -> DataFrame:
    """The intervals around all anchors of ``docs`` (row, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            raw, ends = utf8(batch.column("text"))
            for row, a, b in zip(batch.column("row").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                if b - a >= LENGTH:
                    extents = Extents(raw[a:b])
                    place = anchors(extents, b - a)
                    yield intervals(np.full(len(place), row), place - SPAN + 1, place, extents, b - a)

    return docs.select("row", "text").mapInArrow(run, INTERVALS)


def cut_intervals(docs: DataFrame, open_: DataFrame) -> DataFrame:
    """The sixteen parts of every interval of ``open_``, hashed from their texts."""
    asked = open_.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            raw, ends = utf8(batch.column("text"))
            rows, asks = batch.column("row").to_pylist(), batch.column("asked").to_pylist()
            for row, ask, a, b in zip(rows, asks, ends[:-1].tolist(), ends[1:].tolist()):
                begin = np.array([x["first"] for x in ask])
                size = (ask[0]["last"] - ask[0]["first"] + 1) // PARTS  # the same for all of a round
                # Neighbouring anchors share strings; each place counts once.
                first = np.unique(begin[:, None] + size * np.arange(PARTS))
                yield intervals(np.full(len(first), row), first, first + size - 1, Extents(raw[a:b]), b - a)

    return docs.join(asked, "row").select("row", "text", "asked").mapInArrow(run, INTERVALS)


def refine(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits a round's intervals into those that repeat as a whole (row, first, last) and
    those to cut further: one of each extent whose core others share with another extent."""
    found = stored(found, "intervals")
    # Most cores occur once: only those of the others are dealt out with their extents.
    cores = stored(found.groupBy("core").count().where("count > 1").select("core"), "cores")
    found = stored(found.join(cores, "core", "left_semi"), "shared")
    kinds = stored(
        found.groupBy("core", "extent").agg(F.count("*").alias("places"), F.min(F.struct("row", "first", "last")).alias("one")), "extents"
    )
    again = stored(kinds.where("places > 1").select("core", "extent"), "again")
    repeated = found.join(again, ["core", "extent"]).select("row", "first", "last")
    mixed = stored(kinds.groupBy("core").count().where("count > 1").select("core"), "mixed")
    return repeated, kinds.join(mixed, "core").select("one.*")


def removed_spans(docs: DataFrame) -> DataFrame:
    """(row, spans): the byte ranges of ``docs`` (row, text) covered by repeated strings."""
    repeated, open_ = refine(anchor_intervals(docs))
    parts = [repeated]
    for _ in range(2):  # parts of 16 strings, then single strings
        repeated, open_ = refine(cut_intervals(docs, stored(open_, "open")))
        parts.append(repeated)
    every = parts[0].union(parts[1]).union(parts[2])
    span = F.struct(F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    return every.groupBy("row").agg(F.collect_set(span).alias("spans"))


def bucketed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored in buckets of that number, so that the
    texts are dealt out once and all later joins by row leave them in place."""
    spark, name = docs.sparkSession, f"repeats_{uuid.uuid4().hex}"
    # With fewer buckets than shuffle partitions, Spark would deal the texts out again.
    buckets = max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    numbered = docs.withColumn("row", F.monotonically_increasing_id()).repartition(buckets, "row")
    writer = numbered.write.bucketBy(buckets, "row").format("parquet").option("compression", "zstd")
    writer.option("path", scratch_path(spark, name)).saveAsTable(name)
    return spark.table(name)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    Each byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in
    the same text or another, is removed; all copies go. ``kept`` holds the other bytes
    as binary, since a cut may fall inside a character. Null texts count as empty, and
    repeated rows as texts of their own."""
    table = bucketed(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")))
    marked = table.join(removed_spans(table), "row", "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            raw, ends = utf8(batch.column("text"))
            counts, kept = [], []
            for spans, a, b in zip(batch.column("spans").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, [s["start"] for s in spans or []], 1)
                np.add.at(change, [s["end"] for s in spans or []], -1)
                gone = np.cumsum(change)[:-1] > 0
                counts.append((b - a, int(gone.sum()), int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())))
                kept.append(raw[a:b][~gone].tobytes())
            numbers = [pa.array(list(c), pa.int64()) for c in zip(*counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
