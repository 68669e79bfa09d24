"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has one bit per bit position of the shingle hashes, set where over half
of them have it set. Texts whose fingerprints differ in few bits are linked. Candidate
pairs come from the pigeonhole principle: of ``max_bits + 3`` bit blocks, a close pair
has at least three unchanged, so every choice of three blocks is a join key and every
close pair meets under one of them; its Hamming distance is then verified."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import components, pieces, stored, texts

HASH_SEED = 42
SAME_BLOCKS = 3
GROUP_ROWS = 1024


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words (ASCII lower case, split at ASCII white
    space), repeats included. Shorter texts are one shingle, texts without words none."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    size = min(words, len(found))
    runs = map(b" ".join, zip(*(found[i:] for i in range(size))))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, len(found) - size + 1)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = np.ascontiguousarray(hashes[start : start + (1 << 15)]).astype(">u8").view(np.uint8)
        counts += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            marks = [majority_bits(shingle_hashes(t, words)) for t in texts(batch.column("text"))]
            bits = np.array(marks, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, fingerprint long")


def block_keys(fingerprint: Column, max_bits: int) -> Column:
    """One key per choice of ``SAME_BLOCKS`` bit blocks: the bits of those blocks and
    the number of the choice."""
    edges = np.linspace(0, 64, max_bits + SAME_BLOCKS + 1).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(blocks, SAME_BLOCKS)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.xxhash64(fingerprint.bitwiseAND(F.lit(signed)), F.lit(number)))
    return F.explode(F.array(*keys))


def close_pairs(values: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within one group at most ``max_bits`` apart. ``groups`` is
    sorted; row i is compared with rows i+1, i+2, ... while they share its group."""
    left, right, gap = [], [], 1
    rows = np.arange(len(values) - 1)
    while len(rows := rows[rows + gap < len(values)]):
        rows = rows[groups[rows] == groups[rows + gap]]
        near = rows[np.bitwise_count(values[rows] ^ values[rows + gap]) <= max_bits]
        left.append(near)
        right.append(near + gap)
        gap += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions, the least position connected to it."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    Rows that share a block key are compared in tasks that each see whole groups of at
    most two parts of ``GROUP_ROWS`` fingerprints: a larger group is dealt into parts and
    every pair of parts meets once, so no task grows with a hot key. A task returns a
    spanning forest of its links, never all pairs of a group."""
    keyed = stored(prints.select("fingerprint", block_keys(F.col("fingerprint"), max_bits).alias("key")), "blocks")
    shared = stored(keyed.groupBy("key").count().where("count > 1"), "shared")
    parts = F.ceil(F.col("count") / GROUP_ROWS).cast("int")
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    members = (
        keyed.join(shared, "key")
        .select("fingerprint", "key", part.alias("part"), other.alias("other"))
        .select("fingerprint", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("meet"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(values: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
            left, right = close_pairs(values, groups, max_bits)
            root = forest(len(values), left, right)
            child = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(values[child]), pa.array(values[root[child]])], ["a", "b"])

        values = groups = np.zeros(0, np.int64)
        for batch in batches:
            values = np.concatenate([values, batch.column("fingerprint").to_numpy(zero_copy_only=False)])
            groups = np.concatenate([groups, batch.column("meet").to_numpy(zero_copy_only=False)])
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:
                yield edges(values[:whole], groups[:whole])
                values, groups = values[whole:], groups[whole:]
        if len(values):
            yield edges(values, groups)

    return members.repartition("meet").sortWithinPartitions("meet").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the least id that can be reached over links between fingerprints
    at most ``max_bits`` apart; equal fingerprints are linked. A null or empty text has
    the fingerprint zero and is linked like any other. Repeated rows are returned as
    often as they occur. Only the id and text columns of ``docs`` are read."""
    marked = stored(with_fingerprint(docs, id_col, text_col, words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    # Components are found over hashes of the fingerprints: their order is random.
    name = lambda column: F.xxhash64(column, F.lit(2))
    links = linked_fingerprints(prints, max_bits).select(name(F.col("a")).alias("a"), name(F.col("b")).alias("b"))
    roots = components(links)
    grouped = prints.withColumn("node", name(F.col("fingerprint"))).join(roots, "node", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "node").alias("root")
    )
    grouped = stored(grouped, "grouped")
    least = stored(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "least")
    named = stored(grouped.join(least, "root").select("fingerprint", "component_id"), "named")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
