"""Prepares a document table for training: filter, de-duplicate, decontaminate and pack.

Each stage is a function of the session, the documents that the stage before it kept, and the
folder of the source tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.llm import decontamination, exact_dedup, packing, simhash, toxicity
from paperflow.session import run_folder
from paperflow.sources.tables import read_table


def row_key() -> Column:
    """The document id; rows without one get a number above all ids from their text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 3))


def without(docs: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose key is not in column ``key`` of ``found``."""
    return docs.join(found.select(F.col(key).alias("_found")).distinct(), row_key() == F.col("_found"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return docs.where(model.score(F.col("text")) < toxicity.TOXIC_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each SimHash group; one without an id only if no other has one."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    return without(docs, simhash.near_groups(keyed, shingle_words=3, max_distance=2).where("id != component_id"), "id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    return without(docs, decontamination.contaminated(keyed, read_table(spark, folder, "benchmark", ["item_id", "text"])), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all remaining documents in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written below the checkpoint folder and reread."""
    docs = read_table(spark, folder, "documents")
    out = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
