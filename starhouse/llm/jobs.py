"""Jobs over the text tables: functions of a session and the folder that holds them."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starhouse.llm import (
    bpe,
    collocations,
    decontaminate,
    neighbours,
    pages,
    passages,
    pseudonyms,
    quality,
    repeats,
    secrets,
    sharding,
    simhash,
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hexadecimal digits) and group of every document."""
    found = simhash.near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = decontaminate.contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    items = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), "contaminated",
    )


@F.arrow_udf(StringType())
def token_digest(tokens: pa.Array) -> pa.Array:
    """SHA-256 of token numbers as little-endian 32-bit integers."""
    values = tokens.values.to_numpy().astype("<u4")
    ends = tokens.offsets.to_pylist()
    return pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the tokens of every document, and digest of the decoded text."""
    coded = bpe.encode_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), bpe.tokenizer_path())
    return coded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        token_digest("tokens").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced by format-preserving pseudonyms."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pseudonyms.with_pseudonyms(docs, pseudonyms.session_key(spark))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring: never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AttentionModel | None:
    learned = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs, learned)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def written_spans(spans: Column) -> Column:
    parts = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, parts), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, and their places."""
    found = secrets.secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written_spans(base), 256).alias("base_sha256"),
        written_spans(F.col("spans")).alias("spans"), count("novel"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document in 40 shards of even row counts."""
    placed = sharding.balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, neighbours=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    raw = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.extracted(raw, pages.fit(raw)).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    left = repeats.without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of every language in the documents."""
    return collocations.collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


def later_copies_of_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    left = passages.without_later_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
