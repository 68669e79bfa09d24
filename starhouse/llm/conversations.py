"""The prefix tree of conversations: which openings they share and what sharing saves.

Every conversation becomes the sequence of its turns' digests. Sequences are sorted and
divided into ranges. Within a range, neighbours are linked by the length of the prefix
they share, and the links are taken from the longest to the shortest: each joins two
groups of conversations (a union-find structure) under a branching node. Only the nodes
above the first and last sequence of a range can go on in another one. They are
contracted to what hangs from them, added up over the ranges, and merged into one small
tree; all other nodes are complete where they were made."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import stored

DIGEST_BYTES = 16
PART = (
    "open boolean, key binary, parent_key binary, depth long, size long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): the digests of a conversation's turns in order, joined, and
    the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn", F.md5(F.concat_ws(":", F.length(role), F.concat(role, text))).alias("digest"),
        F.octet_length(text).alias("size"),
    )
    found = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        found = ids.join(found, "conv_id", "full")
    turns = F.coalesce("turns", F.array().cast(found.schema["turns"].dataType))
    return found.select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, lambda t: t["digest"]), "")).alias("path"),
        F.transform(turns, lambda t: t["size"]).alias("sizes"),
    )


def shared_turns(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return (int(differs.argmax()) if differs.any() else size) // DIGEST_BYTES


class Forest:
    """The branching nodes and ends of sorted, distinct sequences."""

    def __init__(self, paths: list[bytes]):
        count = len(paths)
        self.depth = [len(p) // DIGEST_BYTES for p in paths]
        self.first, self.last = list(range(count)), list(range(count))
        self.parent: list[int] = [-1] * count
        group, top = list(range(count)), list(range(count))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        links = [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
        for i in sorted(range(count - 1), key=lambda i: -links[i]):
            left, right = find(i), find(i + 1)
            node, under = top[left], top[right]
            if self.depth[node] > links[i]:
                self.depth.append(links[i])
                self.first.append(self.first[node])
                self.parent.append(-1)
                self.last.append(0)
                self.parent[node] = node = len(self.depth) - 1
            self.parent[under], self.last[node] = node, self.last[under]
            group[right], top[left] = left, node


def range_nodes(ids: list[list[int]], paths: list[bytes], sizes: list[list[int]]) -> Iterator[tuple]:
    """Rows of ``PART`` for one range: sorted, distinct ``paths`` with the sorted ids of the
    conversations that end there."""
    forest, count = Forest(paths), len(paths)
    nodes = len(forest.depth)
    depth, parent = forest.depth, forest.parent
    upto = [[0, *accumulate(s)] for s in sizes]  # bytes of the first 0, 1, ... turns
    spine = [forest.first[v] == 0 or forest.last[v] == count - 1 for v in range(nodes)]
    convs = [len(x) for x in ids] + [0] * (nodes - count)
    least = [x[0] for x in ids] + [None] * (nodes - count)
    children, leaves, saved = [0] * nodes, [0] * nodes, [0] * nodes
    keys: dict[tuple[int, int], bytes] = {}
    for i in {0, count - 1}:  # names of the nodes above the range's ends
        keys[i, 0] = key = b""
        for d in range(depth[i]):
            keys[i, d + 1] = key = hashlib.md5(key + paths[i][d * DIGEST_BYTES : (d + 1) * DIGEST_BYTES]).digest()

    def key(v: int, d: int) -> bytes | None:
        return (keys[0, d] if forest.first[v] == 0 else keys[count - 1, d]) if d >= 0 else None

    order = sorted(range(nodes), key=lambda v: -depth[v])
    for v in order:
        up, bytes_to = parent[v], upto[forest.first[v]]
        if spine[v]:  # holds only what hangs from it: the rest is added when ranges are merged
            continue
        leaves[v] += not children[v]
        if depth[v]:
            saved[v] += (convs[v] - 1) * (bytes_to[depth[v]] - bytes_to[depth[v] - 1])
        convs[up] += convs[v]
        least[up] = least[v] if least[up] is None else min(least[up], least[v])
        children[up] += 1
        leaves[up] += leaves[v]
        saved[up] += saved[v] + (convs[v] - 1) * (bytes_to[depth[v] - 1] - bytes_to[depth[up]])
    for v in order:
        up, bytes_to = parent[v], upto[forest.first[v]]
        ends = ",".join(map(str, ids[v])) if v < count else ""
        for d in range(depth[v], depth[up] if up >= 0 else -1, -1):
            size = bytes_to[d] - bytes_to[d - 1] if d else 0
            here = d == depth[v]
            if spine[v]:
                values = (convs[v], children[v], leaves[v], saved[v]) if here else (0, 0, 0, 0)
                yield True, key(v, d), key(v, d - 1), d, size, least[v] if here else None, None, *values, ends if here else ""
            else:
                above = up if d == depth[up] + 1 else v
                known = None if spine[above] else least[above]
                total = saved[v] + (convs[v] - 1) * (bytes_to[depth[v] - 1] - bytes_to[d - 1])
                digest = hashlib.sha256((ends if here else "").encode()).hexdigest()
                parent_key = key(above, d - 1) if spine[above] else None
                yield False, None, parent_key, d, size, least[v], known, convs[v], children[v] if here else 1, leaves[v], total, digest


def nodes_by_range(found: DataFrame) -> DataFrame:
    """Nodes of every range of ``found`` (conv_id, path, sizes). A path of many
    conversations may fall into several ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, paths, sizes = [], [], []
        for batch in batches:
            for conv, path, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
                if not paths or path != paths[-1]:
                    ids.append([])
                    paths.append(path)
                    sizes.append(size)
                ids[-1].append(conv)
        rows = range_nodes(ids, paths, sizes) if paths else iter(())
        while part := [r for _, r in zip(range(20_000), rows)]:
            yield pa.RecordBatch.from_pylist([dict(zip(NAMES, r)) for r in part], SCHEMA)

    ranges = found.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ranges.mapInArrow(run, PART)


NAMES = [field.split()[0] for field in PART.split(", ")]
ARROW = {"boolean": pa.bool_(), "binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
SCHEMA = pa.schema([(name, ARROW[field.split()[1]]) for name, field in zip(NAMES, PART.split(", "))])


def merged(spines: DataFrame) -> DataFrame:
    """(key, nodes' values) of the tree above all ranges' ends. It has at most two
    sequences for each range, so one task adds it up, from the deepest node to the root."""
    joined = spines.groupBy("key", "parent_key", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {r["key"]: r for batch in batches for r in batch.to_pylist()}
        for row in rows.values():  # the deepest first
            row["n_leaves"] += not row["n_children"]
            row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
            if row["depth"]:
                up = rows[row["parent_key"]]
                up["conv_id"] = row["conv_id"] if up["conv_id"] is None else min(up["conv_id"], row["conv_id"])
                up["n_children"] += 1
                for name in ("n_convs", "n_leaves", "saved_tokens"):
                    up[name] += row[name]
        for row in rows.values():
            row["parent_conv_id"] = rows[row["parent_key"]]["conv_id"] if row["depth"] else None
        names = ["key", *(field.split()[0] for field in NODE.split(", "))]
        if rows:
            yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in rows.values()], pa.schema([SCHEMA.field(n) for n in names]))

    return joined.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(run, f"key binary, {NODE}")


def end_digests(spines: DataFrame) -> DataFrame:
    """(key, ends_sha256) of the nodes in ``spines`` where conversations end. Every range
    has joined its ids already; here their texts are read in order, one at a time."""
    parts = spines.where("ends <> ''").select("key", F.substring_index("ends", ",", 1).cast("long").alias("first"), "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()
        done: list[tuple[bytes, str]] = []
        for batch in batches:
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if k != key:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = k, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if key is not None:
            done.append((key, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])

    return parts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(run, "key binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns`` (conv_id, turn,
    role, text): conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256.

    A node of depth d stands for the first d turns of its ``n_convs`` conversations, the
    root for none; ``conv_id`` is the least of theirs and ``parent_conv_id`` that of the
    node above. ``n_leaves`` counts the nodes without children in its subtree, itself
    included. Storing the subtree's texts once saves ``saved_tokens`` bytes.
    ``ends_sha256`` is the digest of the ids, in order and joined by commas, of the
    conversations that end here.

    Turns are ordered by ``turn``, nulls first, and equal ones by a digest of role and
    text; repeated rows are turns of their own. A null role or text is empty. Rows without
    conv_id are left out. ``conversations`` (conv_id) adds those without turns. No
    conversations give no rows. One conversation's digests must fit in a task."""
    found = stored(nodes_by_range(stored(sequences(turns, conversations), "sequences")), "nodes")
    spines = found.where("open")
    tree = stored(merged(spines), "spine")
    names = [field.split()[0] for field in NODE.split(", ")]
    top = tree.join(end_digests(spines), "key", "left")
    top = top.select(*names, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    below = found.where("not open").join(tree.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")), "parent_key", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).withColumnRenamed("ends", "ends_sha256")
    return top.unionByName(below.select(*names, "ends_sha256"))
