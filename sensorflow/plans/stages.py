"""The shared stages of every job, read from a folder of Parquet tables.

A folder holds ``topic_records.parquet`` (the archived topic) and the
bookkeeping tables ``committed_offsets``, ``partition_snapshots`` and
``stream_profiles``.  Each stage is a lazy DataFrame; nothing runs until a
job writes or collects its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import sinks
from sensorflow.operators import decode as D
from sensorflow.operators import windows as W
from sensorflow.settings import JobSettings, scratch_folder, table_path
from sensorflow.sources.tables import (
    read_committed_offsets,
    read_partition_snapshots,
    read_stream_profiles,
)
from sensorflow.sources.topic import read_topic_archive, topic_records, topic_rows

DEFAULT = JobSettings()


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_archive(spark, table_path(tables_dir, "topic_records"))


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_committed_offsets(spark, table_path(tables_dir, "committed_offsets"))


def partition_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_partition_snapshots(spark, table_path(tables_dir, "partition_snapshots"))


def stream_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream_profiles(spark, table_path(tables_dir, "stream_profiles"))


def records(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Distinct records of the job's topic."""
    return topic_records(archive(spark, tables_dir), s.topic, s.offsets_per_block)


def all_records(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Distinct records of every topic in the archive."""
    return topic_records(archive(spark, tables_dir), None, s.offsets_per_block)


def bound(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Decoded records with their bound payload or reject reason."""
    return D.bind_records(topic_rows(archive(spark, tables_dir), s.topic, s.offsets_per_block))


def selected(spark: SparkSession, tables_dir: str, keep, s: JobSettings = DEFAULT) -> DataFrame:
    """Decoded records meeting ``keep`` (filtered before the shuffle)."""
    rows = topic_rows(archive(spark, tables_dir), s.topic, s.offsets_per_block)
    return D.bind_selected(rows, keep)


def rejected(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Decoded records whose payload was rejected (filtered before the shuffle)."""
    return selected(spark, tables_dir, F.col("reason").isNotNull(), s)


def with_reason(spark: SparkSession, tables_dir: str, reason: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Decoded records rejected for one reason (filtered before the shuffle)."""
    rows = topic_rows(archive(spark, tables_dir), s.topic, s.offsets_per_block)
    return D.bind_selected(rows, F.col("reason") == F.lit(reason))


def keyed(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    return D.keyed_readings(D.temperature_projection(bound(spark, tables_dir, s)))


def assigned(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    return W.tumbling_assign(keyed(spark, tables_dir, s), s.window_minutes)


def judged(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    return W.judge_lateness(assigned(spark, tables_dir, s), s.grace_minutes)


def accepted(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    return W.accepted_readings(judged(spark, tables_dir, s))


def window_averages(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    return W.with_average(W.window_sum_count(accepted(spark, tables_dir, s)))


def partition_window_averages(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    return W.with_average(W.window_sum_count(accepted(spark, tables_dir, s), by_partition=True))


def updates(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    return W.average_updates(accepted(spark, tables_dir, s))


def appended(rows: DataFrame, purpose: str) -> DataFrame:
    """Append ``rows`` to a feed's table in the scratch folder, and read that table."""
    path = scratch_folder(rows.sparkSession, purpose)
    sinks.append_table(rows, path)
    return rows.sparkSession.read.parquet(path)
