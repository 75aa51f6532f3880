"""Readers for the topic (live or archived) and the bookkeeping tables."""

from sensorflow.sources.tables import (
    read_committed_offsets,
    read_partition_snapshots,
    read_stream_profiles,
    read_table,
)
from sensorflow.sources.topic import (
    OFFSET_BLOCK,
    TOPIC_RECORD_SCHEMA,
    kafka_options,
    partitioned_records,
    read_kafka,
    read_topic_archive,
    read_topic_archive_stream,
    topic_records,
)

__all__ = [
    "OFFSET_BLOCK",
    "TOPIC_RECORD_SCHEMA",
    "kafka_options",
    "partitioned_records",
    "read_committed_offsets",
    "read_kafka",
    "read_partition_snapshots",
    "read_stream_profiles",
    "read_table",
    "read_topic_archive",
    "read_topic_archive_stream",
    "topic_records",
]
