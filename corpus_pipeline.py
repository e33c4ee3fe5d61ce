"""Preparing a corpus for training, from raw documents to shuffled shards.

Junk goes first, so that later stages have less to do; then near-duplicates,
documents that hold benchmark items, and what exceeds a source's share of the
mix.  What remains is dealt out to shards in a reproducible order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldstats.llm import decontamination, mixing, near_duplicates, quality_model, sharding
from foldstats.llm.common import read_table, save

SHARDS = 16


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_model.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaked(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), f"corpus-{name}")
    return docs
