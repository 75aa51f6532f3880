"""Monitoring jobs over the archived topic, its heartbeats and the stored windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import sinks
from sensorflow.functions.text import utf8_text
from sensorflow.operators import decode as D
from sensorflow.operators import fleet as G
from sensorflow.operators import monitoring as M
from sensorflow.operators import windows as W
from sensorflow.operators.history import load_windows, stored_windows
from sensorflow.operators.replay import add_rejects, corrected_windows, recovered_readings, replay_rejects
from sensorflow.plans import bookkeeping, reports, stages
from sensorflow.plans.stages import DEFAULT
from sensorflow.settings import JobSettings, scratch_folder, table_path
from sensorflow.sources.by_sensor import sensor_records, store_by_sensor
from sensorflow.sources.tables import read_window_history
from sensorflow.sources.topic import topic_records, topic_rows

HEARTBEAT_TOPIC = "device-heartbeats"


def _heartbeats(spark: SparkSession, tables_dir: str, s: JobSettings) -> DataFrame:
    beats = topic_records(stages.archive(spark, tables_dir), HEARTBEAT_TOPIC, s.offsets_per_block)
    return beats.where("key is not null").withColumn("key", utf8_text("key"))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_window_history(spark, table_path(tables_dir, "window_history"))


def firmware_quality(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Rejected and late records per firmware version, to find a release that sends bad data."""
    rows = topic_rows(stages.archive(spark, tables_dir), s.topic, s.offsets_per_block)
    bound = D.bind_records(rows.withColumn("firmware", M.firmware_version()), ["firmware"])
    keyed = bound.where("temperature is not null and key is not null")
    judged = W.judge_lateness(W.tumbling_assign(keyed, s.window_minutes), s.grace_minutes)
    return M.firmware_quality(bound, judged.where("not accepted"))


def late_alert_corrections(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Alerts to raise or withdraw once late readings are counted."""
    return M.late_alert_corrections(stages.judged(spark, tables_dir, s), s.threshold)


def reject_replay(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Recover readings rejected for fields that producers added, and correct the windows that missed them."""
    table = scratch_folder(spark, "dead-letter")
    add_rejects(D.rejects(stages.rejected(spark, tables_dir, s)), table)
    replay_rejects(spark, table)
    return corrected_windows(stages.keyed(spark, tables_dir, s), recovered_readings(spark, table), s)


def restart_double_counts(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Windows that counting records again after the averaging group's rewinds would distort."""
    rewinds = bookkeeping.commit_rewinds(spark, tables_dir).where(
        (F.col("group_id") == bookkeeping.AVERAGING_GROUP) & (F.col("topic") == s.topic)
    )
    return M.restart_double_counts(stages.accepted(spark, tables_dir, s), rewinds, s.offsets_per_block, s.threshold)


def sensor_gap_heartbeats(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Whether a silent sensor's device still sent heartbeats: a failed sensor or a failed device."""
    return M.gap_heartbeats(reports.sensor_gaps(spark, tables_dir, s), _heartbeats(spark, tables_dir, s))


def sensor_status(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The current state of every sensor, for a dashboard."""
    return M.sensor_status(stages.judged(spark, tables_dir, s), _heartbeats(spark, tables_dir, s), s.threshold)


def site_heat_report(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Which places ran hot on which day, with subtotals."""
    return M.site_heat_report(_history(spark, tables_dir), s.threshold)


def unusual_windows(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Averages far from what the sensor usually shows at that hour of the day."""
    return M.unusual_windows(stages.window_averages(spark, tables_dir, s), _history(spark, tables_dir))


def alert_notifications(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The alerts that page someone, at most one per sensor in 30 minutes."""
    return G.alert_notifications(W.above_threshold(stages.window_averages(spark, tables_dir, s), s.threshold))


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that creep away from their usual level over days."""
    return G.sensor_drift(_history(spark, tables_dir))


def fleet_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active sensors and typical temperatures per day and week, from stored hourly summaries."""
    stored = scratch_folder(spark, "hourly-summaries")
    sinks.write_table(G.hourly_summaries(_history(spark, tables_dir)), stored)
    return G.fleet_digest(spark.read.parquet(stored))


def sensor_key_repair(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Misspelt sensor names in the topic and the known sensor each belongs to."""
    records = stages.records(spark, tables_dir, s).select(utf8_text("key").alias("key"), "timestamp")
    return G.key_repairs(records, _history(spark, tables_dir))


def sensor_calibration_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each sensor reads above or below the others in its room."""
    return G.calibration_offsets(_history(spark, tables_dir))


def nightly_history_load(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Store the window history by day, add the topic's windows, and return the table."""
    table = scratch_folder(spark, "window-history")
    load_windows(_history(spark, tables_dir), table, "history")
    load_windows(stages.window_averages(spark, tables_dir, s), table, "nightly")
    return stored_windows(spark, table)


# A sensor that sends a few percent of all records.
LOOKED_UP = "roof.gw-09.t001"


def sensor_record_lookup(spark: SparkSession, tables_dir: str, sensor: str = LOOKED_UP) -> DataFrame:
    """Everything one sensor ever sent, from an archive arranged by sensor."""
    stored = scratch_folder(spark, "by-sensor")
    store_by_sensor(stages.archive(spark, tables_dir), stored)
    return sensor_records(spark, stored, sensor)
