"""Phrases whose words occur together more often than chance would have it.

Phrase counts come from a suffix tree over words, cut at ``MOST_WORDS`` words and built
in parts. A first pass over the texts counts every possible start of a branch in a
table of fixed size, which proves most branches too rare to matter. The second pass
sends on, for each word of a text, only the longest branch that may be frequent. Equal
branches become one leaf with a total; leaves are divided by their first words into
groups that fit in memory (a beginning with too many leaves is divided by one more
word), every group's subtree is built on its own, and a phrase's count is the sum of the
leaves below it. Nothing is estimated: the table only rules branches out."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.common import pieces, stored, utf8, word_bounds
from starhouse.llm.repeats import Extents

MOST_WORDS = 5
NO_LANGUAGE = "und"

SLOT_BITS = 25  # size of the table that rules out rare branches
CHUNKS = 1024
HELD_LEAVES = 300_000  # leaves that a task adds up before it sends them on

MIX = np.uint64(0xD6E8FEB86659FD93)
WORD, BLANK, BREAK = 0, 1, 2
KIND = np.full(256, WORD, np.uint8)
KIND[[0x20, 0x09]] = BLANK
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words:
    """The words of some texts: where they lie, their hashes and, for every number of
    words, the hash of the phrase that starts there (``inside`` says whether it ends
    within its piece of text)."""

    def __init__(self, batch: pa.RecordBatch):
        raw, ends = utf8(batch.column("text"))
        self.raw = LOWER[raw]
        kind = KIND[self.raw]
        self.start, self.end, text = word_bounds(kind == WORD, ends)
        breaks = np.cumsum(kind == BREAK)
        self.piece = (breaks[self.start] if len(raw) else np.zeros(0, np.int64)) + text
        languages = batch.column("lang").dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        self.language = languages.indices.to_numpy(zero_copy_only=False)[text]
        marks = np.array([xxhash.xxh64_intdigest(x.encode()) for x in self.languages], np.uint64)
        self.hash = Extents(self.raw).hashes(self.start, self.end) * MIX
        self.mark = marks[self.language] if len(self.start) else np.zeros(0, np.uint64)

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the hashes of the phrases that start at each word, and
        which of them end in the same piece of text."""
        count = len(self.start)
        hashes, inside = self.mark.copy(), np.ones(count, bool)
        for more in range(MOST_WORDS):
            last = count - more
            if last <= 0:
                return
            inside[last:] = False
            inside[:last] &= self.piece[:last] == self.piece[more:]
            hashes[:last] = (hashes[:last] ^ (hashes[:last] >> np.uint64(32))) * MIX + self.hash[more:]
            yield hashes, inside


def slot(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) * MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def frequent_slots(docs: DataFrame, least: int) -> np.ndarray:
    """One bit per slot of the table: whether phrases that fall there occur
    ``least`` times in all. Four megabytes, whatever the size of ``docs``."""
    size = (1 << SLOT_BITS) // CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in pieces(batches, "text"):
            for hashes, inside in Words(batch).phrases():
                np.add.at(table, slot(hashes[inside]), 1)
        if not table.any():
            return
        # Beyond the least count the exact number does not matter.
        packed = [zstandard.compress(np.minimum(part, least).tobytes(), 1) for part in table.reshape(CHUNKS, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array(packed, pa.binary())], ["chunk", "counts"])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in rows:
            for chunk, packed in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                part = np.frombuffer(zstandard.decompress(packed), np.uint32)
                total = sums.setdefault(chunk, np.zeros(size, np.uint32))
                np.minimum(total + part, least, out=total)
        if sums:
            bits = [np.packbits(s >= least).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits, pa.binary())], ["chunk", "bits"])

    counted = docs.mapInArrow(count, "chunk int, counts binary")
    found = {r["chunk"]: r["bits"] for r in counted.repartition("chunk").mapInArrow(add, "chunk int, bits binary").collect()}
    empty = bytes(size // 8)
    return np.frombuffer(b"".join(found.get(i, empty) for i in range(CHUNKS)), np.uint8)


def longest_branches(words: Words, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how long the longest phrase from there is that may be frequent, and
    its hash. A frequent phrase is so without its first and without its last word too."""
    depth, leaf = np.zeros(len(words.start), np.int64), words.mark.copy()
    shorter = np.ones(len(words.start) + 1, bool)
    for length, (hashes, inside) in enumerate(words.phrases(), 1):
        place = slot(hashes)
        marked = (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
        usual = marked & inside & shorter[:-1] & shorter[1:]
        depth[usual], leaf[usual] = length, hashes[usual]
        shorter = np.append(usual, False)
    return depth, leaf


def leaves(docs: DataFrame, least: int) -> DataFrame:
    """(lang, path, total): how often each longest possibly frequent branch occurs. Words
    that start none are counted under the empty path, so all totals add up to the number
    of words."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_slots(docs, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def sent() -> pa.RecordBatch:
            languages, paths, totals = zip(*held.values())
            held.clear()
            columns = [pa.array(languages, pa.string()), pa.array(paths, pa.list_(pa.string())), pa.array(totals, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["lang", "path", "total"])

        for batch in pieces(batches, "text"):
            words = Words(batch)
            depth, leaf = longest_branches(words, frequent.value)
            leaf, first, total = np.unique(leaf, return_index=True, return_counts=True)
            text, size = words.raw.tobytes(), depth[first]
            start, end = words.start[first], words.end[np.maximum(first + size - 1, 0)]
            places = zip(*(x.tolist() for x in (leaf, total, words.language[first], size, start, end)))
            for name, count, language, length, a, b in places:
                if name in held:
                    held[name][2] += count
                else:
                    path = text[a:b].decode().replace("\t", " ").split(" ") if length else []
                    held[name] = [words.languages[language], [w for w in path if w], count]
            if len(held) > HELD_LEAVES:
                yield sent()
        if held:
            yield sent()

    found = docs.mapInArrow(run, "lang string, path array<string>, total long")
    return found.groupBy("lang", "path").agg(F.sum("total").alias("total"))


def subtree(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """(lang, path, total) of one group's nodes that lie below the words the group is
    divided by and occur ``least`` times."""
    words = [rows["path"].map(lambda p, i=i: p[i] if i < len(p) else "").to_numpy(object) for i in range(MOST_WORDS)]
    order = np.lexsort([pd.factorize(w)[0] for w in reversed(words)] + [pd.factorize(rows["lang"])[0]])
    lang, path, total = (rows[c].to_numpy()[order] for c in ("lang", "path", "total"))
    length = np.array([len(p) for p in path])
    differs = np.append(True, lang[1:] != lang[:-1])
    found = []
    for size in range(1, MOST_WORDS + 1):
        word = words[size - 1][order]
        differs |= np.append(True, word[1:] != word[:-1])
        first = np.flatnonzero(differs)
        sums = np.add.reduceat(total, first)
        kept = (sums >= least) & (length[first] >= size) & (size >= rows["divided"].to_numpy()[order][first])
        found.append(pd.DataFrame({"lang": lang[first[kept]], "path": [list(p[:size]) for p in path[first[kept]]], "total": sums[kept]}))
    return pd.concat(found)


def branch_counts(found: DataFrame, least: int, group_leaves: int) -> DataFrame:
    """(lang, path, total) of every phrase that occurs ``least`` times, from the
    stored leaves ``found``."""
    parts, left = [], found.where(F.size("path") > 0)
    for size in range(1, MOST_WORDS + 1):
        prefix = F.slice("path", 1, size)
        left = left.withColumn("prefix", prefix)
        sizes = stored(left.groupBy("lang", "prefix").agg(F.count("*").alias("leaves"), F.sum("total").alias("total")), "prefixes")
        fits = sizes.where(F.col("leaves") <= group_leaves)
        # Beginnings are packed into groups: by running size, in lanes that each fill a
        # few dozen groups.
        lanes = 1 + (fits.agg(F.sum("leaves")).first()[0] or 0) // (32 * group_leaves)
        lane = F.pmod(F.xxhash64("lang", "prefix"), F.lit(lanes))
        running = F.sum("leaves").over(Window.partitionBy("lane").orderBy("lang", "prefix"))
        packed = fits.withColumn("lane", lane).withColumn("part", F.floor(running / group_leaves)).select("lang", "prefix", "lane", "part")
        grouped = left.join(packed, ["lang", "prefix"]).select("lang", "path", "total", "lane", "part", F.lit(size).alias("divided"))
        parts.append(grouped.groupBy("lane", "part").applyInPandas(lambda rows: subtree(rows, least), "lang string, path array<string>, total long"))
        large = sizes.where(F.col("leaves") > group_leaves)
        if not large.head(1):
            break
        # Too many leaves: this node is counted here, and its children are divided anew.
        parts.append(large.where(F.col("total") >= least).select("lang", F.col("prefix").alias("path"), "total"))
        left = stored(left.join(large.select("lang", "prefix"), ["lang", "prefix"], "left_semi").where(F.size("path") > size), "left")
    return reduce(DataFrame.union, parts)


def exact(count: str, digits: int = 15) -> Column:
    return F.col(count).cast(f"decimal({digits},0)")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, kept: int = 2000, group_leaves: int = 200_000
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``kept`` best phrases of each language.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces
    and tabs; A to Z become small letters. Of the phrases of 2 to ``MOST_WORDS`` words
    with ``a`` >= ``least`` occurrences, one that always occurs inside the same
    longer phrase is dropped. A phrase is as good as its weakest cut into two parts, which
    occur ``l`` and ``r`` times among the ``n`` words of the language: its score is 1000 a
    n / (l r), rounded down. Equal scores rank by ``a``, then by phrase.

    A null language counts as ``und``; null, empty and wordless texts add nothing;
    repeated rows count as often as they occur. No rows give no rows. Only the two named
    columns of ``docs`` are read. ``group_leaves`` bounds the memory of a subtree's task:
    it holds twice as many leaves at most."""
    source = docs.select(
        F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    )
    found = stored(leaves(source, least), "leaves")
    words = found.groupBy("lang").agg(F.sum("total").alias("n"))
    counts = stored(branch_counts(found, least, group_leaves).withColumn("size", F.size("path")), "phrases")
    several = counts.where("size > 1")
    # If a phrase always occurs in a longer one, it does so in one with one more word.
    around = several.where("size > 2").select(
        "lang", F.explode(F.array(F.slice("path", 2, MOST_WORDS), F.expr("slice(path, 1, size - 1)"))).alias("path"), "total"
    )
    own = several.join(around.distinct(), ["lang", "path", "total"], "left_anti")
    cuts = own.select("lang", "path", F.col("total").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    halves = cuts.select("*", F.expr("slice(path, 1, k)").alias("head"), F.expr("slice(path, k + 1, size)").alias("tail"))
    part = lambda side, name: counts.select("lang", F.col("path").alias(side), F.col("total").alias(name))
    joined = halves.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(words, "lang")
    joined = joined.withColumn("top", exact("a") * 1000 * exact("n", 16)).withColumn("bottom", exact("l") * exact("r"))
    weakest = F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut")
    scored = joined.groupBy("lang", "path", "a", "n").agg(weakest).select(
        "lang", F.array_join("path", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each lane first, so that no task ranks all phrases of a language.
    lanes = scored.withColumn("lane", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = lanes.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "lane").orderBy(*best))).where(F.col("rank") <= kept)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= kept)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
