"""Removal of passages that occurred before, by a De Bruijn graph over words.

Every run of ``WINDOW`` words is an edge of the graph, from the node of its first
``WINDOW - 1`` words to that of its last. Where all occurrences of a node have the same
words around them, the path through it cannot branch, so its edges are compacted; the
places in the texts where a path does branch cut them into spans. All spans of a
compacted path hold the same words, and each of their windows occurs nowhere else. The
spans are then read from the texts at these places: the first of equal ones stays, the
words of the others are removed.

Most windows occur once. To leave them out, each window is known by its seed, the run of
``SEED`` words in it with the least hash: equal windows have equal seeds, so only places
with a seed that occurs again enter the graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import pieces, stored, texts, utf8, word_bounds
from starhouse.llm.repeats import Extents, bucketed, least_of_windows

WINDOW = 20
SEED = 8
CHOICES = WINDOW - SEED + 1  # seeds of a window

MIX = np.uint64(0xA0761D6478BD642F)
PLACE_BITS = 24
IS_WORD = np.full(256, True)
IS_WORD[[*b" \t\n\v\f\r"]] = False


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` neighbouring words."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * MIX + hashes[i : i + count]
    return mixed(out)


class Words:
    """Hashes of the words of some texts, with each word's text and its place there."""

    def __init__(self, column: pa.Array):
        raw, ends = utf8(column)
        start, end, self.text = word_bounds(IS_WORD[raw], ends)
        self.hash = mixed(Extents(raw).hashes(start, end)) | np.uint64(1)
        self.first = np.searchsorted(self.text, np.arange(len(column) + 1))
        self.place = np.arange(len(start)) - self.first[self.text]

    def within(self, size: int) -> np.ndarray:
        """Which of the runs of ``size`` words lie in one text."""
        count = max(len(self.text) - size + 1, 0)
        return self.text[:count] == self.text[len(self.text) - count :]

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Places among all words of the seeds of all windows, and their hashes."""
        hashes, whole, found = runs(self.hash, SEED), self.within(WINDOW), []
        step, low = 1 << (PLACE_BITS - 1), np.uint64((1 << PLACE_BITS) - 1)
        for begin in range(0, len(whole), step):
            part = hashes[begin : begin + step + CHOICES - 1]
            order = part & ~low | np.arange(len(part), dtype=np.uint64)
            least = least_of_windows(order, CHOICES)[whole[begin : begin + step]]
            found.append(begin + (least & low).astype(np.int64))
        places = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return places, hashes[places]


def seed_places(docs: DataFrame) -> DataFrame:
    """(row, place, seed) of ``docs`` (row, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            at, seed = words.seeds()
            row = batch.column("row").to_numpy()[words.text[at]]
            columns = [pa.array(row), pa.array(words.place[at].astype(np.int32)), pa.array(seed.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "place", "seed"])

    return docs.select("row", "text").mapInArrow(run, "row long, place int, seed long")


def nodes(docs: DataFrame) -> DataFrame:
    """(row, place, node, around): the nodes of ``docs`` (row, text, seeds) beside an edge
    that holds one of the places in ``seeds``, with a hash of the words before and after
    them, which differs at the ends of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            asked = batch.column("seeds")
            seeds = asked.flatten().to_numpy() + np.repeat(words.first[:-1], asked.value_lengths().to_numpy())
            count = len(words.hash) - WINDOW + 2
            if count <= 0:
                continue
            # A seed lies in the edges that start up to CHOICES - 1 words earlier, and
            # those edges join one node more.
            change = np.zeros(len(words.hash) + 2, np.int64)
            np.add.at(change, np.maximum(seeds - CHOICES + 1, 0), 1)
            np.add.at(change, seeds + 2, -1)
            at = np.flatnonzero((np.cumsum(change)[:count] > 0) & words.within(WINDOW - 1))
            padded = np.concatenate([[np.uint64(0)], words.hash, [np.uint64(0)]])
            text = np.concatenate([[-1], words.text, [-1]])
            before = np.where(text[at] == words.text[at], padded[at], np.uint64(0))
            after = np.where(text[at + WINDOW] == words.text[at], padded[at + WINDOW], np.uint64(0))
            columns = [
                pa.array(batch.column("row").to_numpy()[words.text[at]]), pa.array(words.place[at].astype(np.int32)),
                pa.array(runs(words.hash, WINDOW - 1)[at].view(np.int64)), pa.array(mixed(before * MIX + after).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "place", "node", "around"])

    return docs.select("row", "text", "seeds").mapInArrow(run, "row long, place int, node long, around long")


def spans(docs: DataFrame) -> DataFrame:
    """(row, start, end, words): the spans between neighbouring cuts of ``docs`` (row,
    text, cuts), with a 128-bit hash of their words. Texts are cut at their ends too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = []
            for row, cuts, text in zip(batch.column("row").to_pylist(), batch.column("cuts").to_pylist(), texts(batch.column("text"))):
                words = text.split()
                cuts = sorted({0, len(words) - WINDOW + 1, *(cuts or [])})
                for start, end in zip(cuts, (c + WINDOW - 1 for c in cuts[1:])):
                    found.append((row, start, end, xxhash.xxh3_128_digest(b" ".join(words[start:end]))))
            if found:
                row, start, end, words = zip(*found)
                columns = [pa.array(row, pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(words, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "start", "end", "words"])

    return docs.select("row", "text", "cuts").mapInArrow(run, "row long, start int, end int, words binary")


def later_spans(table: DataFrame) -> DataFrame:
    """(row, spans): the word ranges of ``table`` (row, doc_id, text) that occurred before."""
    seeds = stored(seed_places(table), "seeds")
    shared = stored(seeds.groupBy("seed").count().where("count > 1").select("seed"), "shared")
    asked = stored(seeds.join(shared, "seed", "left_semi").groupBy("row").agg(F.collect_list("place").alias("seeds")), "asked")
    graph = stored(nodes(table.join(asked, "row")), "nodes")
    branching = graph.groupBy("node").agg(F.min("around").alias("low"), F.max("around").alias("high")).where("low <> high")
    cuts = graph.join(stored(branching.select("node"), "branching"), "node", "left_semi").groupBy("row").agg(F.collect_list("place").alias("cuts"))
    cuts = stored(asked.select("row").join(cuts, "row", "left"), "cuts")
    ids = table.select("row", "doc_id").join(cuts.select("row"), "row")
    found = stored(spans(table.join(cuts, "row")), "spans")
    named = found.join(ids, "row").select("words", F.struct("doc_id", "row", "start").alias("source"), "end")
    first = named.groupBy("words").agg(F.min("source").alias("first"), F.count("*").alias("places")).where("places > 1")
    later = named.join(stored(first.select("words", "first"), "first"), "words").where("source <> first")
    return later.groupBy("source.row").agg(F.collect_list(F.struct("source.start", "end")).alias("spans"))


def without_later_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    Each word covered by a run of ``WINDOW`` words that also starts earlier, in a text
    with a smaller id or further up in the same text, is removed; ``kept`` joins the other
    words by one space. Words are divided by spaces, tabs and line ends. Null texts have
    no words. Texts without an id come first, and rows with the same id in no set order,
    so one of two repeated rows stays. Only the two named columns of ``docs`` are read."""
    table = bucketed(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")))
    marked = table.join(stored(later_spans(table), "later"), "row", "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            total, removed, kept = [], [], []
            for later, text in zip(batch.column("spans").to_pylist(), texts(batch.column("text"))):
                words = text.split()
                left, at = [], 0
                for start, end in sorted((s["start"], s["end"]) for s in later or []):
                    left += words[at:start]
                    at = max(at, end)
                left += words[at:]
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")
