"""Approximate nearest neighbours by collision counting.

Every vector is projected on single random directions. In each direction, the vectors
whose projection falls in a window centred on the query collide with it. Windows widen
(virtual rehashing: the projections are never recomputed) until enough vectors collide
with the query in enough directions; those are verified by their exact inner product."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.common import stored

DIRECTIONS = 64
#: Share of the directions in which a vector must collide with the query.
COLLISIONS = 0.6
#: Share of the vectors that must reach that threshold before the windows stop widening.
VERIFIED = 0.45
FIRST_WINDOW, WIDENING = 0.75, 1.15
VECTOR_BLOCK, QUERY_BLOCK, BATCH = 4096, 2048, 64


def directions(size: int, seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(size + 1, DIRECTIONS))


def projections(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Data vectors are scaled by the ``longest`` and get one more component that brings
    them to length one; queries (``longest`` is None) are scaled to length one. The largest
    inner product is then the least distance."""
    if longest is None:
        scaled = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        rest = np.zeros(len(scaled))
    else:
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return np.column_stack([scaled, rest]) @ directions(vectors.shape[1])


class SortedProjections:
    """The sorted projections of a block of vectors, one array per direction."""

    def __init__(self, vectors: np.ndarray, longest: float):
        found = projections(vectors, longest)
        order = np.argsort(found, axis=0)
        self.values = np.take_along_axis(found, order, axis=0)
        self.place = np.empty(found.shape[::-1], np.uint16)  # of each vector in each array
        for i in range(DIRECTIONS):
            self.place[i, order[:, i]] = np.arange(len(vectors))

    def collisions(self, centres: np.ndarray, width: float) -> np.ndarray:
        """For each query and vector, the directions in which the vector's place lies in
        the window of the sorted array around the query."""
        counts = np.zeros((len(centres), self.place.shape[1]), np.uint8)
        for i in range(DIRECTIONS):
            low = np.searchsorted(self.values[:, i], centres[:, i] - width)
            high = np.searchsorted(self.values[:, i], centres[:, i] + width, side="right")
            shifted = self.place[i] - low.astype(np.uint16)[:, None]  # wraps below the window
            counts += shifted < (high - low).astype(np.uint16)[:, None]
        return counts

    def candidates(self, centres: np.ndarray, least: int) -> np.ndarray:
        """Which vectors to verify for each query: windows widen until ``least`` reach
        the collision threshold. Only queries that lack candidates are counted again."""
        chosen = np.zeros((len(centres), self.place.shape[1]), bool)
        open_rows, width = np.arange(len(centres)), FIRST_WINDOW
        while len(open_rows):
            chosen[open_rows] = self.collisions(centres[open_rows], width) >= COLLISIONS * DIRECTIONS
            open_rows = open_rows[chosen[open_rows].sum(axis=1) < least]
            width *= WIDENING
        return chosen


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def nearest_in_block(queries: pa.Table, data: pa.Table, neighbours: int, longest: float) -> pa.Table:
    """The best verified vectors of one block for each query of another."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and data.num_rows:
        ids, vectors = data["vec_id"].to_numpy(), matrix(data["vector"])
        asked, points = queries["vec_id"].to_numpy(), matrix(queries["vector"])
        index = SortedProjections(vectors, longest)
        centres = projections(points, None)
        least = min(len(ids), max(neighbours + 1, math.ceil(VERIFIED * len(ids))))
        for at in range(0, len(asked), BATCH):
            chosen = index.candidates(centres[at : at + BATCH], least)
            for row, query, point in zip(chosen, asked[at : at + BATCH], points[at : at + BATCH]):
                found = np.flatnonzero(row & (ids != query))
                score = np.einsum("ij,j->i", vectors[found], point)
                if len(found) > neighbours:
                    keep = score >= np.partition(score, -neighbours)[-neighbours]
                    found, score = found[keep], score[keep]
                best = np.lexsort((ids[found], -score))[:neighbours]
                out["query_id"].append(np.full(len(best), query))
                out["vec_id"].append(ids[found[best]])
                out["score"].append(score[best])
    none = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({k: np.concatenate([np.zeros(0, none[k]), *v]) for k, v in out.items()})


def nearest(queries: DataFrame, data: DataFrame, neighbours: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` (vec_id, vector) the
    ``neighbours`` rows of ``data`` with the largest inner product, in double precision,
    nearest first and ties by the smaller id. A query never finds its own id.

    Vectors that are null or zero or hold a null or non-finite component take no part.
    All vectors must have the same size. Both sides are cut into blocks of bounded size,
    and every pair of blocks is searched once, in a task of its own."""
    usable = lambda df: df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    data = stored(usable(data), "vectors")
    queries = stored(usable(queries).dropDuplicates(["vec_id"]), "queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = data.agg(F.count("*"), F.max(length)).first()
    data_blocks, query_blocks = max(1, -(-count // VECTOR_BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.select("*", own(query_blocks).alias("query_block"), every(data_blocks).alias("data_block"))
    right = data.select("*", own(data_blocks).alias("data_block"), every(query_blocks).alias("query_block"))
    pair = ["query_block", "data_block"]

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        return nearest_in_block(asked, block, neighbours, longest or 1.0)

    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
