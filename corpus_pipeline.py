"""Prepare a training corpus: from raw documents to token files.

Each stage takes (spark, docs, root) and returns a DataFrame that is written
before the next one reads it; all but the last keep the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, language_id, mixing, simhash, token_files
from strata.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a known language; those without any letter or text go."""
    model = language_id.train(docs.where(~language_id.held_out()))
    return docs.where(language_id.identify(F.col("text"), model, spark)["lang"] != language_id.UNDETERMINED)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Documents as ``doc`` with a unique ``row_key``, as ids may be missing or repeated; the checkpoint fixes which row has which."""
    checkpoint_dir(docs.sparkSession)
    return docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_key")).checkpoint()


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; rows without an id come last."""
    rows = with_row_key(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row_key")
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "doc.text"))
    copies = groups.where("doc_id.row_key <> component_id.row_key").select("doc_id.row_key")
    return rows.join(copies, "row_key", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = with_row_key(docs)
    leaks = decontaminate.find_matches(rows.select(F.col("row_key").alias("doc_id"), "doc.text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources so that sources come in their target weights."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the corpus as token files; returns the place of each document in them."""
    return token_files.tokenize_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each written as Parquet and read by the next."""
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
