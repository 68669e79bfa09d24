"""Benchmark decontamination with suffix arrays over training text.

Every slice of training documents gets a suffix array over its words. The suffixes of
the benchmark texts are looked up in it by binary search, which gives their longest
verbatim matches and every place where a window of the benchmark occurs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import pieces, utf8

WINDOW_WORDS = 13
BLOCK_BYTES = 1 << 20  # a search structure takes some 60 times as much in every worker
FILTER_BITS = 22
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_byte = np.arange(256)
WORD_BYTE = (_byte >= 0x80) | ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122))
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)


@dataclass
class Words:
    """Words of a run of texts: their byte spans, hashes and the text each is in."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    text: np.ndarray


def split_words(raw: np.ndarray, ends: np.ndarray) -> Words:
    """Words (letters, digits and all non-ASCII characters) of texts stored end to end."""
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = WORD_BYTE[raw]
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = inside[:-1]
    before[ends] = False  # a text starts and the one before it ends here
    start = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[ends] = False
    previous = np.zeros(len(raw) + 1, bool)
    previous[1:] = inside[:-1]
    end = np.flatnonzero(previous & ~after)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), none)
    # Word hash: eight bytes at a time, little-endian, multiplied and folded.
    padded = np.zeros(len(raw) + 8, np.uint8)
    padded[: len(raw)] = LOWER[raw]
    eights = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(raw) + 1, 8), (1, 1))
    length = end - start
    code = length.astype(np.uint64) * MULTIPLIER
    rows, at = np.arange(len(start)), 0
    while len(rows):
        left = length[rows] - at
        chunk = np.ascontiguousarray(eights[start[rows] + at]).view(np.uint64).ravel()
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        mask = np.where(keep == 64, ~np.uint64(0), (np.uint64(1) << (keep % np.uint64(64))) - np.uint64(1))
        mixed = (code[rows] ^ (chunk & mask)) * MULTIPLIER
        code[rows] = mixed ^ (mixed >> np.uint64(29))
        at += 8
        rows = rows[left > 8]
    return Words(start, end, code, np.searchsorted(ends, start, side="right") - 1)


@dataclass
class Benchmark:
    """Suffixes of benchmark texts, one per window: hash codes of its words (zero after
    its end), its length and item, and its exact text as words joined by spaces."""

    codes: np.ndarray
    length: np.ndarray
    item: np.ndarray
    exact: list[bytes]
    items: list
    vocabulary: np.ndarray


def read_benchmark(rows: list[tuple[object, str]], window: int) -> Benchmark:
    codes, length, item, exact, items = [], [], [], [], []
    for item_id, text in rows:
        data = (text or "").encode()
        words = split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        spelled = [data[a:b].lower() for a, b in zip(words.start, words.end)]
        size = min(window, len(spelled))
        items.append(item_id)
        for i in range(len(spelled) - size + 1 if size else 0):
            codes.append(np.pad(words.code[i : i + size], (0, window - size)))
            length.append(size)
            item.append(len(items) - 1)
            exact.append(b" ".join(spelled[i : i + size]))
    table = np.array(codes, np.uint64).reshape(-1, window)
    vocabulary = np.unique(table[table != 0])
    return Benchmark(table, np.array(length, np.int64), np.array(item, np.int64), exact, items, vocabulary)


def word_ids(vocabulary: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Position in the vocabulary plus two; one for words that are not in it."""
    at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == codes, at + 2, 1).astype(np.uint32)


def pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first * MULTIPLIER ^ second) * MULTIPLIER >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


@dataclass
class Matches:
    """Where benchmark windows occur in a run of texts: word positions and windows, and
    for every window the length and word position of its longest verbatim match."""

    position: np.ndarray
    window: np.ndarray
    longest: np.ndarray
    place: np.ndarray


class SuffixSearch:
    """Looks benchmark suffixes up in the suffix array of a slice of training text."""

    def __init__(self, benchmark: Benchmark):
        self.benchmark = benchmark
        ids = word_ids(benchmark.vocabulary, benchmark.codes)
        ids[benchmark.codes == 0] = 0
        self.width = ids.shape[1]
        self.keys = self.packed(ids)
        past = ids.copy()
        past[np.arange(self.width) >= benchmark.length[:, None]] = np.uint32(0xFFFFFFFF)
        self.after = self.packed(past)
        single = benchmark.length == 1
        self.lone = np.unique(benchmark.codes[single, 0])
        self.starts = np.zeros(1 << FILTER_BITS, bool)
        pairs = benchmark.codes[~single]
        self.starts[pair_slot(pairs[:, 0], pairs[:, 1])] = True
        self.ids = ids

    def packed(self, ids: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort like the rows."""
        return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * self.width}").ravel()

    def find(self, words: Words) -> Matches:
        """The suffix array holds the training suffixes that begin like some benchmark
        suffix; no other can match. A suffix ends with its text."""
        none, total = np.zeros(0, np.int64), len(words.code)
        longest, place = np.zeros(len(self.keys), np.int64), np.full(len(self.keys), -1)
        if not total or not len(self.keys):
            return Matches(none, none, longest, place)
        following = np.append(words.code[1:], np.uint64(0))
        begins = self.starts[pair_slot(words.code, following)]
        if len(self.lone):
            begins |= np.isin(words.code, self.lone)
        at = np.flatnonzero(begins)
        if not len(at):
            return Matches(none, none, longest, place)
        steps = at[:, None] + np.arange(self.width)
        known = np.minimum(steps, total - 1)
        ids = word_ids(self.benchmark.vocabulary, words.code[known])
        ids[(steps >= total) | (words.text[known] != words.text[at][:, None])] = 0
        keys = self.packed(ids)
        order = np.argsort(keys, kind="stable")
        keys, at, ids = keys[order], at[order], ids[order]
        low, high = np.searchsorted(keys, self.keys), np.searchsorted(keys, self.after, side="right")
        for near in (np.maximum(low - 1, 0), np.minimum(low, len(keys) - 1)):
            same = np.cumprod((ids[near] == self.ids) & (self.ids > 1), axis=1).sum(axis=1)
            better = same > longest
            longest[better], place[better] = same[better], at[near[better]]
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        return Matches(at[low[window] + inner], window, longest, place)


SPANS = "array<struct<start:long,length:long>>"
SPAN_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))


def matched_words(docs: DataFrame, benchmark: list[tuple[object, str]], window: int, last: bool) -> DataFrame:
    """``docs`` (row, text, spans, items) with the matches of one more benchmark block
    added, and the number of words. Each found window is compared letter by letter. The
    text is passed on unless this is the ``last`` block."""
    search = SuffixSearch(read_benchmark(benchmark, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            raw, ends = utf8(batch.column("text"))
            words = split_words(raw, ends)
            first = np.searchsorted(words.text, np.arange(batch.num_rows + 1))
            spans = [[(s["start"], s["length"]) for s in old] for old in batch.column("spans").to_pylist()]
            items = [set(old) for old in batch.column("items").to_pylist()]
            found, data = search.find(words), search.benchmark
            for position, number in zip(found.position.tolist(), found.window.tolist()):
                size = int(data.length[number])
                text = raw[words.start[position] : words.end[position + size - 1]].tobytes()
                if b" ".join(WORD.findall(text.lower())) == data.exact[number]:
                    row = int(words.text[position])
                    spans[row].append((position - int(first[row]), size))
                    items[row].add(str(data.items[data.item[number]]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text"),
                    pa.array([merged(s) for s in spans], SPAN_TYPE),
                    pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                    pa.array(np.diff(first)),
                ],
                ["row", "text", "spans", "items", "n_words"],
            )

    kind = docs.schema["row"].dataType.simpleString()
    columns = f"row {kind}, text string, spans {SPANS}, items array<string>, n_words long"
    return docs.select("row", "text", "spans", "items").mapInArrow(run, columns)


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and touching runs joined."""
    out: list[list[int]] = []
    for start, size in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], start + size)
        else:
            out.append([start, start + size])
    return [{"start": a, "length": b - a} for a, b in out]


def benchmark_blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's rows in blocks of about ``limit`` bytes, one at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        if size >= limit:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans, contaminated) for every row of ``docs``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of a
    benchmark item; an item of fewer words, but not none, is one window. ``spans`` are
    the hit runs as (first word, words). A document is contaminated if at least a
    twentieth of its words is hit. Null and empty texts have no words and are never
    contaminated; an empty benchmark hits nothing. The benchmark is a set of queries: it
    is searched in blocks of ``BLOCK_BYTES``, each of which passes over all documents."""
    result = docs.select(
        F.col(id_col).alias("row"), F.col(text_col).cast("string").alias("text"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    queries = benchmark.select(F.col(item_col), F.col(item_text_col).cast("string"))
    blocks = benchmark_blocks(queries, BLOCK_BYTES)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        result = matched_words(result, block, window, last=following is None)
        block = following
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    return result.withColumn("n_hit", hit).select(
        F.col("row").alias("doc_id"), "n_words", "n_hit", "items", "spans",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
