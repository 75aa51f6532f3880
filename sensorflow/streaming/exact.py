"""Continuous window averages with exact per-partition lateness.

A watermark is global and moves between micro-batches, so its late-record
decisions depend on how the input is batched.  Here every micro-batch is judged
like a batch job: the running maximum of the event time is taken over blocks of
offsets, so a topic partition that holds most of the input spreads over many
tasks, and it goes on from the stream time that the batch before it reached.

What a batch leaves for the next one is a table, versioned by batch: each
partition's stream time, last offset and counts (``progress``), and the windows
that were open or changed (``windows``).  A batch reads the version before its own
and writes its own anew, so one that runs again after a failure changes nothing.
The version before the first batch is empty, or comes from a batch run over the
history (see :func:`backfill`).
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow import sinks
from sensorflow.functions.arithmetic import int_div, truncated_average
from sensorflow.operators.incremental import PROGRESS_SCHEMA, fresh_readings, judge_fresh, reached
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.operators.running import running_aggregates
from sensorflow.settings import JobSettings
from sensorflow.sources.topic import with_offset_block

WINDOW = ["partition", "key", "window_start"]
UPDATE_SCHEMA = "partition INT, key STRING, window_start TIMESTAMP, temp_sum BIGINT, temp_count BIGINT, last_offset BIGINT"
# The version that a stream starts from.
START = -1


@dataclass(frozen=True)
class Step:
    """What one micro-batch did.

    ``judged`` has its new readings with window, stream time and acceptance;
    ``held`` the windows that were open before it; ``windows`` those and the changed
    ones, with ``last_offset`` null where nothing changed; ``progress`` how far each
    partition has come.
    """

    judged: DataFrame
    held: DataFrame
    windows: DataFrame
    progress: DataFrame
    settings: JobSettings

    def updates(self) -> DataFrame:
        """The new sum and count of every window that changed."""
        return self.windows.where("last_offset is not null")

    def every_update(self) -> DataFrame:
        """For each accepted reading its window's sum and count up to it."""
        accepted = self.judged.where("accepted").withColumn("_t", F.col("temperature").cast("bigint"))
        running = running_aggregates(accepted, WINDOW, [("_sum", "sum", "_t"), ("_count", "count", F.lit(1))])
        before = self.held.select(*WINDOW, "temp_sum", "temp_count")
        return running.join(before, WINDOW, "left").select(
            *WINDOW,
            (F.col("_sum") + F.coalesce("temp_sum", F.lit(0))).alias("temp_sum"),
            (F.col("_count") + F.coalesce("temp_count", F.lit(0))).alias("temp_count"),
            F.col("offset").alias("last_offset"),
        )

    def closed(self) -> DataFrame:
        """The windows that this batch closed, with the offset of the reading that did.

        A reading closes every window up to a number that never falls within a
        partition, so the first reading for each number is all that is compared.
        """
        size, grace = F.lit(self.settings.window_micros), F.lit(self.settings.grace_micros)
        done = _split_open(self.windows, broadcast_if_small(self.progress), self.settings, still_open=False)
        number = int_div(F.unix_micros("window_start"), size) + 1
        numbered = done.drop("last_offset").withColumn("_closes_at", number)
        time = F.unix_micros("stream_time") - grace
        reach = int_div(time - F.pmod(time, size), size)
        readings = self.judged.groupBy("partition", reach.alias("_closes_at")).agg(F.min("offset").alias("_first"))
        asked = numbered.select("partition", "_closes_at").distinct().withColumn("_first", F.lit(None).cast("bigint"))
        later = Window.partitionBy("partition").orderBy(F.desc("_closes_at"))
        first = readings.unionByName(asked).withColumn("closing_offset", F.min("_first").over(later))
        offsets = first.groupBy("partition", "_closes_at").agg(F.min("closing_offset").alias("closing_offset"))
        return numbered.join(offsets, ["partition", "_closes_at"]).drop("_closes_at")


Emit = Callable[[Step, int], None]


def _split_open(windows: DataFrame, progress: DataFrame, s: JobSettings, still_open: bool) -> DataFrame:
    reach = progress.select("partition", "stream_time")
    closes = F.unix_micros("window_start") + F.lit(s.window_micros + s.grace_micros)
    is_open = closes > F.unix_micros("stream_time")
    return windows.join(reach, "partition").where(is_open if still_open else ~is_open).drop("stream_time")


def _tables(state: str) -> tuple[str, str]:
    return os.path.join(state, "windows"), os.path.join(state, "progress")


def start_empty(spark: SparkSession, state: str) -> None:
    """Give a new job's state its first version; an existing one stays as it is."""
    for table, schema in zip(_tables(state), (UPDATE_SCHEMA, PROGRESS_SCHEMA), strict=True):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(sinks.batch_folder(table, START))


def _read(spark: SparkSession, state: str, version: int) -> tuple[DataFrame, DataFrame]:
    windows, progress = (sinks.batch_folder(table, version) for table in _tables(state))
    return spark.read.schema(UPDATE_SCHEMA).parquet(windows), spark.read.schema(PROGRESS_SCHEMA).parquet(progress)


def _advance(readings: DataFrame, state: str, version: int, s: JobSettings, emit: Emit, first: bool = False) -> None:
    """Judge keyed readings from where the version before left off, write this
    version and pass on what changed."""
    spark = readings.sparkSession
    if first:
        held, progress = spark.createDataFrame([], UPDATE_SCHEMA), spark.createDataFrame([], PROGRESS_SCHEMA)
    else:
        held, progress = _read(spark, state, version - 1)
        progress = broadcast_if_small(progress)
        held = _split_open(held, progress, s, still_open=True)
    # Kept, because judging reads them twice and would decode and shuffle them again.
    fresh = fresh_readings(with_offset_block(readings, s.offsets_per_block), progress).persist()
    judged = judge_fresh(fresh, s).persist()
    try:
        new = judged.where("accepted").select(
            *WINDOW, F.col("temperature").cast("bigint").alias("temp_sum"), F.lit(1).cast("bigint").alias("temp_count"), F.col("offset").alias("last_offset")
        )
        merged = held.withColumn("last_offset", F.lit(None).cast("bigint")).unionByName(new).groupBy(*WINDOW).agg(
            *[f(c).alias(c) for f, c in ((F.sum, "temp_sum"), (F.sum, "temp_count"), (F.max, "last_offset"))]
        )
        windows_table, progress_table = _tables(state)
        sinks.write_batch(merged, windows_table, version)
        sinks.write_batch(reached(judged, progress), progress_table, version)
        emit(Step(judged, held, *_read(spark, state, version), s), version)
    finally:
        judged.unpersist()
        fresh.unpersist()


def exact_handler(state: str, s: JobSettings, emit: Emit) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler for a stream of keyed readings.

    They arrive in offset order within each partition; an offset that was seen
    before is ignored.  ``state`` is the job's own folder, next to its checkpoint.
    """
    return lambda batch, batch_id: _advance(batch, state, batch_id, s, emit)


def backfill(readings: DataFrame, state: str, s: JobSettings, emit: Emit) -> None:
    """Judge the keyed readings of the history in one batch run, as the version that
    a stream starts from."""
    _advance(readings, state, START, s, emit, first=True)


def open_windows(spark: SparkSession, state: str, s: JobSettings = JobSettings()) -> DataFrame:
    """The open windows of a stopped job with their partial sums and their
    partition's stream time.  Only reads the state."""
    windows, progress = _tables(state)
    # A version is complete once its progress is written.
    last = spark.read.schema(PROGRESS_SCHEMA + ", batch_id BIGINT").parquet(progress).agg(F.max("batch_id")).first()[0]
    held, reach = _read(spark, state, START if last is None else last)
    reach = broadcast_if_small(reach)
    rows = _split_open(held, reach, s, still_open=True).join(reach.select("partition", "stream_time"), "partition")
    return rows.select(*WINDOW, "temp_sum", "temp_count", "stream_time")


def with_window_columns(updates: DataFrame, window_minutes: int) -> DataFrame:
    """Update rows with their window's end and truncated average."""
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(JobSettings(window_minutes=window_minutes).window_micros))
    rest = [c for c in updates.columns if c not in (*WINDOW, "temp_sum", "temp_count")]
    average = truncated_average("temp_sum", "temp_count").alias("avg_temperature")
    return updates.select(*WINDOW, end.alias("window_end"), "temp_sum", "temp_count", average, *rest)
