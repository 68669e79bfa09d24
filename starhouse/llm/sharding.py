"""Balanced shards that keep linked documents together, in DataFrame functions only.

Balanced label propagation: documents start in shards given by a hash and then move, in
rounds, towards the shard that holds most of their neighbours, as far as the shards have
room. A last step evens the shards out to sizes at most one apart, moving documents
without neighbours first."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.common import stored

ROUNDS = 3
#: Room above the even size that a shard may use while documents move; single documents
#: make way for linked ones in the end.
SLACK = 0.5
BUCKET_ROWS = 5000


def fraction(seed: int, *columns: str) -> Column:
    """A number from 0 to 1 given by a hash of the columns."""
    return F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(1 << 20)) / (1 << 20)


def wanted_shards(rows: DataFrame, even: float) -> DataFrame:
    """(link, choices): for each group of linked documents the shards it should gather
    in, those with most of its members first. A group that would fill over half a shard
    gets several, so that a huge one is spread evenly."""
    held = rows.groupBy("link", "shard").agg(F.count("*").alias("members"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("members")).alias("members"), F.xxhash64("link", "shard"), "shard")))
    groups = held.groupBy("link").agg(F.sum("members").alias("size"), ranked.alias("ranked")).where("size > 1")
    needed = F.greatest(F.lit(1), F.ceil(2 * F.col("size") / even)).cast("int")
    return groups.select("link", F.slice(F.transform("ranked", lambda s: s["shard"]), F.lit(1), needed).alias("choices"))


def move_towards_neighbours(rows: DataFrame, shards: int, even: float, turn: int) -> DataFrame:
    """One round: a shard accepts the share of its applicants for which it has room."""
    wants = stored(wanted_shards(rows, even), "wants")
    choice = F.get("choices", F.floor(fraction(1, "doc_id") * F.size("choices")).cast("int"))
    applying = rows.join(wants, "link", "left").withColumn("wanted", F.coalesce(choice, "shard")).drop("choices")
    applying = stored(applying, "applying")
    tally = applying.groupBy("shard", "wanted").count().collect()  # at most shards * shards rows
    held, asked = [0] * shards, [0] * shards
    for row in tally:
        held[row["shard"]] += row["count"]
        if row["wanted"] != row["shard"]:
            asked[row["wanted"]] += row["count"]
    room = [max(0.0, min(1.0, ((1 + SLACK) * even - h) / a)) if a else 0.0 for h, a in zip(held, asked)]
    accepted = fraction(100 + turn, "doc_id") < F.get(F.array(*map(F.lit, room)), F.col("wanted"))
    return applying.withColumn("shard", F.when(accepted, F.col("wanted")).otherwise(F.col("shard"))).drop("wanted")


def numbered(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Adds ``slot``: a gapless number in each shard, linked documents first. Rows are
    numbered in small buckets, which start where the ones before them end."""
    buckets = max(1, total // (shards * BUCKET_ROWS))
    linked = F.when(F.col("linked"), 0).otherwise(buckets)
    rows = rows.withColumn("bucket", linked + F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(buckets)).cast("int"))
    sizes = stored(rows.groupBy("shard", "bucket").agg(F.count("*").alias("members")), "sizes")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("members").over(before), F.lit(0)).alias("start"))
    inner = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("inner", inner).join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("inner"))


def even_out(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Documents beyond a shard's even size take the free slots of smaller shards."""
    held = [0] * shards
    for row in rows.groupBy("shard").count().collect():  # at most one row per shard
        held[row["shard"]] = row["count"]
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    surplus = [0, *accumulate(max(0, h - q) for h, q in zip(held, quota))]
    free = [0, *accumulate(max(0, q - h) for h, q in zip(held, quota))]
    table = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    at = lambda values, index: F.get(table(values), index)
    over = F.col("slot") >= at(quota, F.col("shard"))
    rank = F.when(over, F.col("slot") - at(quota, F.col("shard")) + at(surplus, F.col("shard")))
    target = F.size(F.filter(table(free), lambda start: start <= F.col("rank"))) - 1
    return rows.withColumn("rank", rank).withColumn("target", F.when(F.col("rank").isNotNull(), target)).select(
        "doc_id", "size", "text_crc32",
        F.coalesce("target", "shard").cast("int").alias("shard"),
        F.coalesce(F.col("rank") - at(free, F.col("target")) + at(held, F.col("target")), "slot").cast("long").alias("slot"),
    )


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    Documents with equal texts are linked and gather in as few shards as fit. Shards
    hold numbers of documents at most one apart; ``slot`` counts from 0 without gaps in
    each. ``size`` is the text's bytes plus 16. A null text counts as an empty one, a null
    id is placed like any other, and repeated rows each get a place."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash"),
    )
    rows = rows.select("doc_id", "size", "text_crc32", F.xxhash64("hash", "size", "text_crc32").alias("link"))
    rows = stored(rows.withColumn("shard", F.floor(fraction(0, "doc_id") * shards).cast("int")), "rows")
    total = rows.count()
    for turn in range(ROUNDS):
        rows = move_towards_neighbours(rows, shards, total / shards, turn)
    rows = stored(rows, "moved")
    groups = stored(rows.groupBy("link").agg(F.count("*").alias("members")).where("members > 1").select("link", F.lit(True).alias("linked")), "groups")
    rows = rows.join(groups, "link", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    return even_out(stored(numbered(rows, total, shards), "numbered"), total, shards)
