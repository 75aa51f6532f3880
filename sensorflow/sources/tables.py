"""Readers for the consumer and broker bookkeeping tables that sit beside the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITTED_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("leader_epoch", T.IntegerType()),
        T.StructField("metadata", T.StringType()),
    ]
)

PARTITION_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("log_start_offset", T.LongType()),
        T.StructField("log_end_offset", T.LongType()),
        T.StructField("leader_broker", T.IntegerType()),
        T.StructField("isr_count", T.IntegerType()),
    ]
)

STREAM_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("application_id", T.StringType()),
        T.StructField("bootstrap_servers", T.StringType()),
        T.StructField("security_protocol", T.StringType()),
        T.StructField("truststore_location", T.StringType()),
        T.StructField("window_minutes", T.IntegerType()),
        T.StructField("grace_minutes", T.IntegerType()),
        T.StructField("threshold", T.IntegerType()),
    ]
)

WINDOW_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("temp_sum", T.LongType()),
        T.StructField("temp_count", T.LongType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_committed_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Consumer position commits: one row per commit of a group in a partition."""
    return read_table(spark, path, COMMITTED_OFFSETS_SCHEMA)


def read_partition_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Broker view of each partition (log start and end) at regular times."""
    return read_table(spark, path, PARTITION_SNAPSHOTS_SCHEMA)


def read_stream_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Run settings of the averaging job, one row per profile."""
    return read_table(spark, path, STREAM_PROFILES_SCHEMA)


def read_window_history(spark: SparkSession, path: str) -> DataFrame:
    """Windows stored by earlier runs of the averaging job, one row per sensor and window."""
    return read_table(spark, path, WINDOW_HISTORY_SCHEMA)
