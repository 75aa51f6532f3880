"""Batch jobs of the averaging chain: scan, decode, windows, lateness, averages.

Every job takes a Spark session and the folder of tables and returns a lazy
DataFrame with the job's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import sinks
from sensorflow.operators import decode as D
from sensorflow.operators import windows as W
from sensorflow.plans import stages
from sensorflow.plans.stages import DEFAULT
from sensorflow.settings import JobSettings, scratch_folder

WINDOW_COLUMNS = ["key", "window_start", "window_end", "temp_sum", "temp_count", "avg_temperature"]
PARTITION_WINDOW_COLUMNS = ["partition", *WINDOW_COLUMNS]
UPDATE_COLUMNS = [
    "partition",
    "offset",
    "key",
    "window_start",
    "window_end",
    "temp_sum",
    "temp_count",
    "avg_temperature",
]
ACCEPTED_COLUMNS = [
    "partition",
    "offset",
    "key",
    "event_time",
    "temperature",
    "window_start",
    "window_end",
    "stream_time",
]


def topic_scan(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The records of one topic, each (partition, offset) once, bytes unchanged."""
    return stages.records(spark, tables_dir, s).select(
        "key", "value", "partition", "offset", "timestamp", "timestampType"
    )


def record_decode(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Key and value as UTF-8 text, the record timestamp as event time."""
    return D.record_decode(stages.records(spark, tables_dir, s)).select(
        "key", "value", "event_time", "partition", "offset"
    )


def payload_decode(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Each record's bound temperature and humidity, or its reject reason."""
    return stages.bound(spark, tables_dir, s).select("partition", "offset", "temperature", "humidity", "reason")


def reject_feed(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Dead-letter table: records whose payload fails to decode, with the reason."""
    rejects = D.rejects(stages.rejected(spark, tables_dir, s)).drop("offset_block")
    return stages.appended(rejects, "dead-letter")


def temperature_projection(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Valid readings as key, event time, temperature and position."""
    return D.temperature_projection(stages.bound(spark, tables_dir, s)).select(
        "key", "event_time", "temperature", "partition", "offset"
    )


def keyed_readings(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Valid readings that have a key."""
    return stages.keyed(spark, tables_dir, s).select("key", "event_time", "temperature", "partition", "offset")


def tumbling_assign(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Keyed readings with their epoch-aligned tumbling window."""
    return stages.assigned(spark, tables_dir, s).select(
        "partition", "offset", "key", "event_time", "temperature", "window_start", "window_end"
    )


def grace_accepted(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Keyed readings accepted by the per-partition lateness rule, with their stream time."""
    return stages.accepted(spark, tables_dir, s).select(*ACCEPTED_COLUMNS)


def exact_grace_at_scale(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The lateness rule over a large archive with a dominant partition.

    Identical to :func:`grace_accepted`: stream time is computed per offset
    block with a carried maximum, so one partition never sits in one task.
    """
    return grace_accepted(spark, tables_dir, s)


def late_records(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Keyed readings dropped as late, with how far behind stream time they are."""
    return W.late_readings(stages.judged(spark, tables_dir, s)).select(*ACCEPTED_COLUMNS, "behind_ms")


def window_sum_count(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Sum and count of accepted temperatures per key and window."""
    return W.window_sum_count(stages.accepted(spark, tables_dir, s)).select(
        "key", "window_start", "window_end", "temp_sum", "temp_count"
    )


def window_average(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The final truncated average per key and window."""
    return stages.window_averages(spark, tables_dir, s).select(*WINDOW_COLUMNS)


def high_temperature_windows(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Windows whose final truncated average is above the threshold."""
    return W.above_threshold(stages.window_averages(spark, tables_dir, s), s.threshold).select(*WINDOW_COLUMNS)


def window_average_no_grace(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Window averages over every keyed reading, late or not."""
    return W.with_average(W.window_sum_count(stages.assigned(spark, tables_dir, s))).select(*WINDOW_COLUMNS)


def per_partition_window_average(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Window averages kept separately for each topic partition."""
    return stages.partition_window_averages(spark, tables_dir, s).select(*PARTITION_WINDOW_COLUMNS)


def average_updates(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Every update of a window's running average, one per accepted reading."""
    return stages.updates(spark, tables_dir, s).select(*UPDATE_COLUMNS)


def alert_updates(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The average updates above the threshold; never retracted."""
    return W.above_threshold(stages.updates(spark, tables_dir, s), s.threshold).select(*UPDATE_COLUMNS)


def _tap(spark: SparkSession, tables_dir: str, s: JobSettings) -> DataFrame:
    return D.tap_lines(D.record_decode(stages.records(spark, tables_dir, s)))


def stream_tap(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Debug tap: every record of the topic as ``key => value``, written to a text sink."""
    lines = stages.appended(_tap(spark, tables_dir, s), "tap")
    sinks.write_text_feed(lines, scratch_folder(spark, "tap-text"))
    return lines


def _readings(spark: SparkSession, tables_dir: str, s: JobSettings) -> DataFrame:
    return D.reading_lines(D.valid_readings(stages.bound(spark, tables_dir, s)))


def reading_feed(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Every valid reading as ``Temperature = T - Humidity = H``, appended to its sink."""
    return stages.appended(_readings(spark, tables_dir, s), "readings")


def average_feed(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The averages sink after appending every average update to it."""
    return stages.appended(_averages(spark, tables_dir, s), "averages")


def alert_feed(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The alert sink after appending every alerting update to it."""
    return stages.appended(_alerts(spark, tables_dir, s), "alerts")


def _averages(spark: SparkSession, tables_dir: str, s: JobSettings) -> DataFrame:
    """Every average update with a log message naming key, window and average."""
    return stages.updates(spark, tables_dir, s).select(
        "partition",
        "offset",
        "key",
        "window_start",
        "window_end",
        "avg_temperature",
        sinks.average_message().alias("message"),
    )


def _alerts(spark: SparkSession, tables_dir: str, s: JobSettings) -> DataFrame:
    """Every alerting update with a message naming the average and the threshold."""
    alerts = W.above_threshold(stages.updates(spark, tables_dir, s), s.threshold)
    return alerts.withColumn("threshold", F.lit(int(s.threshold))).select(
        "partition",
        "offset",
        "key",
        "window_start",
        "window_end",
        "avg_temperature",
        "threshold",
        sinks.alert_message().alias("message"),
    )


def decode_and_quarantine_tables(
    spark: SparkSession,
    tables_dir: str,
    readings_path: str,
    dead_letter_path: str,
    s: JobSettings = DEFAULT,
    fail_on_error: bool = False,
) -> None:
    """Split the topic into a readings table and a dead-letter table.

    Every record goes to exactly one of them.  With ``fail_on_error`` the job
    stops at the first reject instead, and writes nothing.
    """
    rejected = stages.rejected(spark, tables_dir, s)
    if fail_on_error:
        first = rejected.select("partition", "offset", "reason").first()
        if first is not None:
            raise RuntimeError(
                f"payload rejected ({first['reason']}) at partition {first['partition']}, offset {first['offset']}"
            )
    # Each table selects its own records before the shuffle; nothing is cached.
    valid = stages.selected(spark, tables_dir, F.col("temperature").isNotNull(), s)
    sinks.write_table(D.valid_readings(valid).drop("offset_block"), readings_path)
    sinks.write_table(D.rejects(rejected).drop("offset_block"), dead_letter_path)


def decode_and_quarantine(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The readings side of the decode split, after writing both tables."""
    root = scratch_folder(spark, "decode-split")
    readings, dead = f"{root}/readings", f"{root}/dead_letter"
    decode_and_quarantine_tables(spark, tables_dir, readings, dead, s)
    return spark.read.parquet(readings).select(
        "partition", "offset", "key", "event_time", "temperature", "humidity"
    )


def run_alert_job(spark: SparkSession, tables_dir: str, output_dir: str, s: JobSettings = DEFAULT) -> dict[str, str]:
    """The whole averaging job in batch, writing its three tables.

    ``dead_letter`` holds rejected payloads with their reason, ``windows`` the
    final window averages with an alert flag, and ``alerts`` the alerting
    windows with a message naming average and threshold.
    """
    paths = {name: f"{output_dir}/{name}" for name in ("dead_letter", "windows", "alerts")}
    # Each table decodes the topic on its own: the rejects are selected before
    # the shuffle, so neither write needs the other's rows kept in memory.
    sinks.write_table(D.rejects(stages.rejected(spark, tables_dir, s)).drop("offset_block"), paths["dead_letter"])
    windows = W.with_alert(stages.window_averages(spark, tables_dir, s), s.threshold).select(*WINDOW_COLUMNS, "alert")
    sinks.write_table(windows, paths["windows"])
    stored = spark.read.parquet(paths["windows"])
    alerts = (
        stored.where(F.col("alert"))
        .withColumn("threshold", F.lit(int(s.threshold)))
        .withColumn("message", sinks.alert_message())
        .drop("alert")
    )
    sinks.write_table(alerts, paths["alerts"])
    return paths


def temperature_alert_job(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Run the whole job and return its window table (key, window, sums, average, alert)."""
    paths = run_alert_job(spark, tables_dir, scratch_folder(spark, "alert-job"), s)
    return spark.read.parquet(paths["windows"]).select(*WINDOW_COLUMNS, "alert")


def publish_feeds(spark: SparkSession, tables_dir: str, output_dir: str, s: JobSettings = DEFAULT) -> dict[str, str]:
    """Append to the four feeds of the averaging job.

    ``tap`` and ``readings`` are text sinks (one line per record, values kept
    whole, newlines included); ``averages`` and ``alerts`` are append-only
    tables carrying key, window, average and the message.
    """
    paths = {name: f"{output_dir}/{name}" for name in ("tap", "readings", "averages", "alerts")}
    sinks.write_text_feed(_tap(spark, tables_dir, s), paths["tap"])
    sinks.write_text_feed(_readings(spark, tables_dir, s), paths["readings"])
    sinks.append_table(_averages(spark, tables_dir, s), paths["averages"])
    sinks.append_table(_alerts(spark, tables_dir, s), paths["alerts"])
    return paths

