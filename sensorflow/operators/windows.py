"""Tumbling windows, per-partition lateness and the window aggregates.

Lateness follows the per-partition rule of a record-at-a-time stream
processor.  The *stream time* of a keyed reading is the highest event time of
the keyed readings of the same topic partition up to and including it, in
offset order.  A reading is accepted exactly when

    window_end > stream_time - grace

so a window closes once stream time reaches ``window_end + grace``; a reading
of one key can close another key's window, and a reading is judged by its
window rather than by its own age.  Rejected payloads and keyless records do
not move stream time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.arithmetic import truncated_average
from sensorflow.functions.time import micros_between, window_bounds
from sensorflow.operators.running import running_aggregates
from sensorflow.settings import (
    DEFAULT_GRACE_MINUTES,
    DEFAULT_THRESHOLD,
    DEFAULT_WINDOW_MINUTES,
    MICROS_PER_MINUTE,
)
from sensorflow.sources.topic import OFFSET_BLOCK

WINDOW_KEY = ["key", "window_start", "window_end"]


def tumbling_assign(keyed: DataFrame, window_minutes: float = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Put each keyed reading into its epoch-aligned window ``[start, end)``."""
    start, end = window_bounds("event_time", int(window_minutes * MICROS_PER_MINUTE))
    return keyed.withColumn("window_start", start).withColumn("window_end", end)


def with_stream_time(keyed: DataFrame) -> DataFrame:
    """Add ``stream_time``: the running maximum event time of the partition's keyed readings.

    Exact for any layout; see :mod:`sensorflow.operators.running` for how one
    partition is spread over many tasks.
    """
    return running_aggregates(keyed, ["partition"], [("stream_time", "max", "event_time")])


def judge_lateness(assigned: DataFrame, grace_minutes: float = DEFAULT_GRACE_MINUTES) -> DataFrame:
    """Add ``stream_time`` and ``accepted`` to windowed keyed readings."""
    grace = F.lit(int(grace_minutes * MICROS_PER_MINUTE))
    timed = with_stream_time(assigned)
    accepted = micros_between("window_end", "stream_time") > -grace
    return timed.withColumn("accepted", accepted)


def accepted_readings(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("accepted")).drop("accepted")


def late_readings(judged: DataFrame) -> DataFrame:
    """Readings dropped as late, with how far (ms) they are behind stream time."""
    return (
        judged.where(~F.col("accepted"))
        .drop("accepted")
        .withColumn("behind_ms", F.unix_millis("stream_time") - F.unix_millis("event_time"))
    )


def window_sum_count(readings: DataFrame, by_partition: bool = False) -> DataFrame:
    """Sum (64-bit) and count of temperatures per key and window.

    Partial aggregation runs before the shuffle, so a hot key costs one
    partial row per task and window rather than one row per reading.
    """
    keys = (["partition"] if by_partition else []) + WINDOW_KEY
    return readings.groupBy(*keys).agg(
        F.sum(F.col("temperature").cast("bigint")).alias("temp_sum"),
        F.count(F.lit(1)).alias("temp_count"),
    )


def with_average(sums: DataFrame) -> DataFrame:
    """Add the truncated integer average as a double."""
    return sums.withColumn("avg_temperature", truncated_average("temp_sum", "temp_count"))


def above_threshold(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return df.where(F.col("avg_temperature") > F.lit(threshold))


def with_alert(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return df.withColumn("alert", F.col("avg_temperature") > F.lit(threshold))


def average_updates(accepted: DataFrame) -> DataFrame:
    """One update per accepted reading: the running sum, count and average of
    its partition, key and window in offset order."""
    running = running_aggregates(
        accepted.withColumn("_t", F.col("temperature").cast("bigint")),
        ["partition", "key", "window_start"],
        [("temp_sum", "sum", "_t"), ("temp_count", "count", F.lit(1))],
    )
    return with_average(running).select(
        "partition",
        "offset",
        "key",
        "window_start",
        "window_end",
        "temp_sum",
        "temp_count",
        "avg_temperature",
        *([OFFSET_BLOCK] if OFFSET_BLOCK in accepted.columns else []),
    )
