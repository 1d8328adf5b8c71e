"""The corpus pipeline: from raw documents to sharded training text.

Each stage takes ``(spark, docs, table_root)`` and returns the documents it
leaves; ``run`` applies them in order to ``<table_root>/documents.parquet`` and
writes what each one returns before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.llm.corpus import read_corpus, stage
from barforge.llm.decontamination import remove_leaks
from barforge.llm.mixing import take_mix
from barforge.llm.quality import keep_good
from barforge.llm.sharding import SHARDS, shard_of
from barforge.llm.simhash import keep_one_of_each


def quality(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read_corpus(spark, table_root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return remove_leaks(docs, read_corpus(spark, table_root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return take_mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Add ``shard``, the training shard of each document."""
    return docs.withColumn("shard", shard_of("doc_id", SHARDS))


STAGES = [
    ("quality classifier", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, table_root: str) -> DataFrame:
    """All stages over the documents table; returns the sharded documents."""
    docs = read_corpus(spark, table_root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, table_root), name.replace(" ", "-"))
    return docs
