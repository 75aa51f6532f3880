"""Incremental window table: merge each new offset range into stored sums.

The table holds, per key and window, the sum and count of accepted temperatures,
stored by day, and, per topic partition, the stream time reached and the last
offset merged.  A run over new records carries each partition's stream time
forward (so lateness continues exactly where the last run stopped), skips offsets
already merged (so running a range again changes nothing) and writes its sums to
the days they fall in; the files of other days stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import sinks
from sensorflow.functions.time import micros_between
from sensorflow.operators import decode as D
from sensorflow.operators import windows as W
from sensorflow.operators.history import load_windows, stored_windows
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.operators.running import running_aggregates
from sensorflow.settings import JobSettings
from sensorflow.sources.topic import OFFSET_BLOCK

PROGRESS_SCHEMA = "partition INT, stream_time TIMESTAMP, last_offset BIGINT, accepted BIGINT, late BIGINT"


def _paths(table: str) -> tuple[str, str]:
    return os.path.join(table, "windows"), os.path.join(table, "progress")


def fresh_readings(keyed: DataFrame, progress: DataFrame) -> DataFrame:
    """The keyed readings that no earlier run merged, each once, with the stream time
    that ``progress`` had reached.  It is joined as it is (see :func:`broadcast_if_small`)."""
    carried = progress.select(
        "partition", F.col("stream_time").alias("_carried_time"), F.col("last_offset").alias("_merged_to")
    )
    fresh = keyed.join(carried, "partition", "left").where(
        F.col("_merged_to").isNull() | (F.col("offset") > F.col("_merged_to"))
    )
    return fresh.repartition("partition", OFFSET_BLOCK).dropDuplicates(["partition", OFFSET_BLOCK, "offset"])


def judge_fresh(fresh: DataFrame, s: JobSettings) -> DataFrame:
    """Fresh readings with their window, stream time and acceptance.  Reads them twice,
    with different columns."""
    timed = running_aggregates(fresh, ["partition"], [("_run_max", "max", "event_time")])
    timed = timed.withColumn("stream_time", F.greatest("_run_max", "_carried_time"))
    assigned = W.tumbling_assign(timed.drop("_run_max", "_carried_time", "_merged_to"), s.window_minutes)
    return assigned.withColumn("accepted", micros_between("window_end", "stream_time") > F.lit(-s.grace_micros))


def reached(judged: DataFrame, progress: DataFrame) -> DataFrame:
    """How far each partition has come after the judged readings."""
    accepted = F.col("accepted").cast("bigint")
    now = judged.select("partition", "stream_time", F.col("offset").alias("last_offset"), accepted.alias("accepted"), (1 - accepted).alias("late"))
    merge = {"stream_time": F.max, "last_offset": F.max, "accepted": F.sum, "late": F.sum}
    return progress.unionByName(now).groupBy("partition").agg(*[f(c).alias(c) for c, f in merge.items()])


def merge_increment(spark: SparkSession, records: DataFrame, table: str, run: int, s: JobSettings = JobSettings()) -> None:
    """Merge the topic rows ``records`` (with their offset block, copies allowed) into
    ``table`` as run number ``run``, counted from 0.  A run that failed can be
    repeated under its number."""
    windows, stored = _paths(table)
    if run:
        progress = spark.read.schema(PROGRESS_SCHEMA).parquet(sinks.batch_folder(stored, run - 1))
    else:
        progress = spark.createDataFrame([], PROGRESS_SCHEMA)
    keyed = D.keyed_readings(D.temperature_projection(D.payload_decode(D.record_decode(records))))
    judged = judge_fresh(fresh_readings(keyed, broadcast_if_small(progress)), s)
    load_windows(W.window_sum_count(W.accepted_readings(judged)), windows, f"run-{run}")
    sinks.write_batch(reached(judged, progress), stored, run)


def merged_windows(spark: SparkSession, table: str, s: JobSettings = JobSettings()) -> DataFrame:
    """The window averages of all runs."""
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(s.window_micros))
    return W.with_average(stored_windows(spark, _paths(table)[0]).withColumn("window_end", end))
