"""Prepare a training corpus: score, de-duplicate, decontaminate, mix and shard.

Every stage takes the documents that the one before it kept, and what it returns
is written as Parquet and read again.  ``run`` applies all of them to the
``documents`` table of a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm.decontaminate import drop_leaks
from sensorflow.llm.mixing import mix
from sensorflow.llm.quality import keep_good, train_quality
from sensorflow.llm.sharding import shard_documents
from sensorflow.llm.simhash import drop_near_duplicates
from sensorflow.settings import scratch_folder, table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects."""
    return keep_good(docs, train_quality(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    return drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share of words."""
    return mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the documents' shards, eight of near-equal bytes."""
    return shard_documents(docs, shards=8)


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", quality_classifier),
    ("simhash near-dedup", simhash_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the tables between them stay in
    the session's checkpoint folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
