"""Jobs over consumer commits and broker snapshots, alone or against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import offsets as O
from sensorflow.plans import stages
from sensorflow.plans.stages import DEFAULT
from sensorflow.settings import JobSettings
from sensorflow.sources.topic import topic_rows

# Consumer group of the averaging job.
AVERAGING_GROUP = "window-averager"
# Consumer group of the job that archives the raw topics.
ARCHIVE_GROUP = "archive-sink"


def latest_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group's latest committed offset in every partition."""
    return O.latest_commits(stages.committed_offsets(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's latest commit trails the broker's latest log end."""
    return O.consumer_lag(stages.committed_offsets(spark, tables_dir), stages.partition_snapshots(spark, tables_dir))


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return O.commit_rewinds(stages.committed_offsets(spark, tables_dir))


def lag_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer lag at every broker snapshot."""
    return O.lag_over_time(stages.committed_offsets(spark, tables_dir), stages.partition_snapshots(spark, tables_dir))


def partition_write_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written per second between consecutive snapshots."""
    return O.partition_write_rate(stages.partition_snapshots(spark, tables_dir))


def archive_completeness(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Offsets the broker holds that the archive lacks, per partition."""
    offsets = stages.all_records(spark, tables_dir, s).select("topic", "partition", "offset")
    return O.archive_completeness(offsets, stages.partition_snapshots(spark, tables_dir))


def commits_behind_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits pointing below the broker's oldest kept offset."""
    return O.commits_behind_retention(
        stages.committed_offsets(spark, tables_dir), stages.partition_snapshots(spark, tables_dir)
    )


def averaging_positions(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per partition of the job's topic, the averaging group's committed position."""
    return O.group_positions(stages.committed_offsets(spark, tables_dir), AVERAGING_GROUP, s.topic)


def backlog_records(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The records a restarted averaging job reads next."""
    rows = topic_rows(stages.archive(spark, tables_dir), s.topic, s.offsets_per_block)
    return O.backlog(rows, averaging_positions(spark, tables_dir, s))
