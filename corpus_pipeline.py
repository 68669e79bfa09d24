"""Corpus preparation: from raw documents to tokens for training.

Every stage takes (spark, docs, sf_dir), works on all documents its predecessor kept and
returns documents again; the last returns their tokens. ``run`` stores each stage's
result in the cluster's shared folder before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import bpe, decontaminate, jobs, pseudonyms, quality, simhash
from starhouse.llm.common import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = "quality_score"
    while score in map(str.lower, docs.columns):
        score += "_"
    return quality.scored(docs, model, score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def numbered(docs: DataFrame) -> DataFrame:
    """(row, document): every row of ``docs`` with a number of its own, stored so that it
    keeps it."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the least id.

    A document without an id stays only if no other of its group has one. Of repeated rows
    one stays, and different texts with the same id all stay."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, "row", "document.text", words=3, max_bits=3)
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "document.doc_id"), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("least"))
    return rows.join(first.select("least.row"), "row", "left_semi").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark, whatever their ids."""
    rows = numbered(docs)
    found = decontaminate.contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row", "document.text")
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    hidden = pseudonyms.with_pseudonyms(docs, pseudonyms.session_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, tokens, n_tokens) of all documents."""
    coded = bpe.encode_decode(docs, bpe.tokenizer_path())
    return coded.select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage{number}")
    return docs
