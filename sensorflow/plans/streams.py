"""Streaming jobs run over an archived topic, returning their final sink content.

Each job lands the archive in a scratch folder below the checkpoint root in
arrival order, runs the streaming job on each slice as it arrives, and reads
back what its sinks hold.  The same job functions run unchanged against a live
topic.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import utc_instant
from sensorflow.operators.incremental import merge_increment, merged_windows
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.operators.offsets import group_positions
from sensorflow.plans import stages
from sensorflow.plans.bookkeeping import ARCHIVE_GROUP, averaging_positions
from sensorflow.plans.readings import PARTITION_WINDOW_COLUMNS, WINDOW_COLUMNS
from sensorflow.settings import DEFAULT_TOPIC, scratch_folder
from sensorflow.sources.topic import topic_rows
from sensorflow.streaming import jobs as J
from sensorflow.streaming.exact import open_windows
from sensorflow.streaming.replay import REPLAY_SLICES, land_slices, landing_glob

# A streaming job, given its input stream and checkpoint.
Job = Callable[[DataFrame, str], object]


def _replay(spark: SparkSession, tables_dir: str, root: str, job: Job) -> None:
    """Run ``job`` over the archive, a slice at a time."""
    _land(spark, stages.archive(spark, tables_dir), root, job)


def _land(spark: SparkSession, records: DataFrame, root: str, job: Job, slices: int = REPLAY_SLICES, first_slice: int = 0) -> None:
    landing = os.path.join(root, "landing")

    def run() -> None:
        job(J.topic_stream(spark, landing_glob(landing)), os.path.join(root, "checkpoint"))

    land_slices(records, landing, slices, first_slice, after_each=run)


def stream_window_average_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous per-partition window averages with exact lateness."""
    root = scratch_folder(spark, "stream-exact")
    sink = os.path.join(root, "averages")
    _replay(spark, tables_dir, root, lambda stream, checkpoint: J.run_exact_averages(spark, stream, checkpoint, sink))
    return J.latest_updates(spark, sink).select(*PARTITION_WINDOW_COLUMNS)


def stream_window_average_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous window averages with a one-minute event-time watermark."""
    root = scratch_folder(spark, "stream-watermark")
    sink = os.path.join(root, "averages")
    _replay(spark, tables_dir, root, lambda stream, checkpoint: J.run_watermark_averages(spark, stream, checkpoint, sink))
    return J.latest_watermark_windows(spark, sink).select(*WINDOW_COLUMNS)


def _split_at_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records marked ``_first_run`` below the averaging group's
    committed position (partitions without a commit belong to the second run)."""
    return _split_at(spark, tables_dir, averaging_positions(spark, tables_dir))


def _split_at(spark: SparkSession, tables_dir: str, positions: DataFrame) -> DataFrame:
    records = stages.archive(spark, tables_dir).where(F.col("topic") == F.lit(DEFAULT_TOPIC))
    return records.join(broadcast_if_small(positions), "partition", "left").withColumn(
        "_first_run", F.coalesce(F.col("offset") < F.col("position"), F.lit(False))
    )


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the averaging job up to the averaging group's committed offsets, stop,
    and resume on the same checkpoint for the rest; return the final windows."""
    root = scratch_folder(spark, "stream-resume")
    sink = os.path.join(root, "averages")
    marked = _split_at_commits(spark, tables_dir)

    def job(stream: DataFrame, checkpoint: str) -> None:
        J.run_exact_averages(spark, stream, checkpoint, sink)

    _land(spark, marked.where("_first_run"), root, job, slices=2)
    _land(spark, marked.where("NOT _first_run"), root, job, slices=2, first_slice=1)
    return J.combine_partitions(J.latest_updates(spark, sink)).select(*WINDOW_COLUMNS)


def stream_final_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's average, sent once when the window closes."""
    root = scratch_folder(spark, "final-windows")
    sink = os.path.join(root, "final")
    _replay(spark, tables_dir, root, lambda stream, checkpoint: J.run_final_windows(spark, stream, checkpoint, sink))
    return J.final_windows(spark, sink).select(*PARTITION_WINDOW_COLUMNS, "alert", "closing_offset")


# The history that a batch run takes in ends at the position committed by then.
BACKFILLED_UNTIL = "2026-03-16 03:00:00"


def stream_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average the history below the archive writer's position in one batch run, and
    go on with the rest as a stream; returns the final windows."""
    root = scratch_folder(spark, "after-backfill")
    sink, checkpoint = os.path.join(root, "averages"), os.path.join(root, "checkpoint")
    commits = stages.committed_offsets(spark, tables_dir).where(F.col("commit_time") <= utc_instant(BACKFILLED_UNTIL))
    marked = _split_at(spark, tables_dir, group_positions(commits, ARCHIVE_GROUP, DEFAULT_TOPIC))
    J.backfill_exact_averages(marked.where("_first_run"), checkpoint, sink)
    _land(spark, marked.where("NOT _first_run"), root, lambda stream, path: J.run_exact_averages(spark, stream, path, sink), slices=2)
    return J.latest_updates(spark, sink).select(*PARTITION_WINDOW_COLUMNS)


def stopped_job_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the averaging job up to its group's committed offsets, stop it, and list
    the windows it still holds."""
    root = scratch_folder(spark, "stopped-job")
    sink, checkpoint = os.path.join(root, "averages"), os.path.join(root, "checkpoint")
    done = _split_at_commits(spark, tables_dir).where("_first_run")
    _land(spark, done, root, lambda stream, path: J.run_exact_averages(spark, stream, path, sink), slices=2)
    return open_windows(spark, J.state_folder(checkpoint))


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One average stream feeding the averages, alerts and alert message sinks."""
    root = scratch_folder(spark, "stream-fanout")
    _replay(spark, tables_dir, root, lambda stream, checkpoint: J.run_fan_out(spark, stream, checkpoint, root))
    return J.latest_updates(spark, os.path.join(root, "averages")).select(*PARTITION_WINDOW_COLUMNS)


def stream_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous decode split with a stop and restart; returns the dead-letter sink."""
    root = scratch_folder(spark, "stream-quarantine")
    readings, dead = os.path.join(root, "readings"), os.path.join(root, "dead_letter")
    marked = _split_at_commits(spark, tables_dir)

    def job(stream: DataFrame, checkpoint: str) -> None:
        J.run_quarantine(spark, stream, checkpoint, readings, dead)

    _land(spark, marked.where("_first_run"), root, job, slices=2)
    _land(spark, marked.where("NOT _first_run"), root, job, slices=2, first_slice=1)
    return J.sink_records(spark, dead, J.REJECT_SCHEMA)


def stream_job_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous log of the whole job: a line per record, temperature, reading, average and alert."""
    root = scratch_folder(spark, "job-log")
    log = os.path.join(root, "log")
    _replay(spark, tables_dir, root, lambda stream, checkpoint: J.run_job_log(spark, stream, checkpoint, log))
    return J.read_job_log(spark, log)


def stream_late_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous per-partition counts of accepted and late readings."""
    root = scratch_folder(spark, "stream-late-counts")
    sink = os.path.join(root, "counts")
    _replay(spark, tables_dir, root, lambda stream, checkpoint: J.run_lateness_counts(spark, stream, checkpoint, sink))
    return J.latest_counts(spark, sink)


def topic_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the raw topic into a Parquet archive partitioned by topic and event date."""
    root = scratch_folder(spark, "archive-ingest")
    archive = os.path.join(root, "archive")
    _replay(spark, tables_dir, root, lambda stream, checkpoint: J.run_archive_ingest(spark, stream, checkpoint, archive))
    return J.read_archive(spark, archive)


def window_average_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two incremental runs, split at the averaging group's committed offsets,
    merged into a stored window table; returns the table after the second run."""
    table = scratch_folder(spark, "window-upsert")
    marked = _split_at_commits(spark, tables_dir)
    for run, part in enumerate(("_first_run", "NOT _first_run")):
        merge_increment(spark, topic_rows(marked.where(part).drop("position", "_first_run")), table, run)
    return merged_windows(spark, table).select(*WINDOW_COLUMNS)
