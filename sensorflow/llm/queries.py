"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.decontaminate import find_leaks
from sensorflow.llm.embeddings import near_embeddings
from sensorflow.llm.extraction import main_texts
from sensorflow.llm.katz import score_texts
from sensorflow.llm.licenses import license_notices
from sensorflow.llm.mixing import mixing_report
from sensorflow.llm.notices import NOTICES
from sensorflow.llm.phrases import collocations
from sensorflow.llm.quality import score_quality, train_quality
from sensorflow.llm.secret_scan import secret_report
from sensorflow.llm.sharding import shard_slots
from sensorflow.llm.simhash import simhash_components
from sensorflow.llm.tokens import read_token_checksums, write_tokens
from sensorflow.settings import scratch_folder, table_path

END_OF_DOCUMENT = 2


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group it is in."""
    groups = simhash_components(_read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document, by pattern and by novelty."""
    return secret_report(_read(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    notices = spark.createDataFrame(NOTICES, "license string, notice string")
    return license_notices(_read(spark, tables_dir, "documents"), notices)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near-duplicate links and group."""
    return near_embeddings(_read(spark, tables_dir, "embeddings"), threshold=0.95)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document."""
    docs = _read(spark, tables_dir, "documents")
    return score_quality(docs, train_quality(docs, _read(spark, tables_dir, "labels")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages repeated in documents."""
    return find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a weighted mix of all sources takes of every document."""
    return mixing_report(_read(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, and check sums of what they hold."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_folder(spark, "tokens")
    write_tokens(_read(spark, tables_dir, "documents"), tokenizer, END_OF_DOCUMENT, folder)
    return read_token_checksums(spark, folder)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(_read(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, in eight shards of near-equal bytes."""
    none = F.lit(None).cast("int").alias("grown_shard")
    slots = shard_slots(_read(spark, tables_dir, "documents"), shards=8)
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases of 2 to 4 words that hold together most firmly."""
    return collocations(_read(spark, tables_dir, "documents"), least=30, cover=80, best=2000)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability, learned from all but about a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(_read(spark, tables_dir, "documents"), held_out)
