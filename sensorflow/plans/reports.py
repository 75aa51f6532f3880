"""Report jobs over the window averages, the update stream and the lateness decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.functions.time import utc_instant
from sensorflow.operators import approx as X
from sensorflow.operators import models as M
from sensorflow.operators import reports as R
from sensorflow.operators import windows as W
from sensorflow.plans import stages
from sensorflow.plans.readings import WINDOW_COLUMNS
from sensorflow.plans.stages import DEFAULT
from sensorflow.settings import JobSettings, materialize

# Windows before this instant come from devices whose clock was reset.
VALID_CLOCK_FROM = "2000-01-01 00:00:00"
# Time origin of the per-sensor trend lines (the start of the archived span).
TREND_ORIGIN = "2026-03-16 00:00:00"


def _valid_windows(spark: SparkSession, tables_dir: str, s: JobSettings):
    windows = stages.window_averages(spark, tables_dir, s)
    return windows.where(windows.window_start >= utc_instant(VALID_CLOCK_FROM))


def hourly_rollup(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per key and UTC hour, the minute windows rolled up with the truncated average."""
    return R.hourly_rollup(stages.window_averages(spark, tables_dir, s), s.threshold)


def alert_episodes(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Consecutive alerting windows of a key merged into one incident."""
    return R.alert_episodes(W.above_threshold(stages.window_averages(spark, tables_dir, s), s.threshold))


def sensor_gaps(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Five minutes or more without an accepted reading between a key's windows."""
    return R.sensor_gaps(stages.window_averages(spark, tables_dir, s), utc_instant(VALID_CLOCK_FROM))


def key_alert_summary(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per key: accepted and late readings, windows, alerting windows, first and last alert."""
    judged = stages.judged(spark, tables_dir, s)
    windows = W.with_average(W.window_sum_count(W.accepted_readings(judged)))
    return R.key_alert_summary(judged, windows, s.threshold)


def threshold_sweep(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Alerting windows and keys at every threshold from 18 to 28."""
    return R.threshold_sweep(spark, stages.window_averages(spark, tables_dir, s))


def grace_sensitivity(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Readings and alerts the lateness rule costs at graces of 0, 1, 2 and 5 minutes."""
    return R.grace_sensitivity(stages.judged(spark, tables_dir, s), threshold=s.threshold)


def repeated_alerts(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Windows that alerted more than once in the update stream."""
    return R.repeated_alerts(W.above_threshold(stages.updates(spark, tables_dir, s), s.threshold))


def retracted_alerts(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Windows that alerted but ended at or below the threshold."""
    return R.retracted_alerts(stages.updates(spark, tables_dir, s), s.threshold)


def final_window_emission(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Each per-partition window once, after it has closed, with its alert flag, appended to its table."""
    judged = stages.judged(spark, tables_dir, s)
    windows = W.with_average(W.window_sum_count(W.accepted_readings(judged), by_partition=True))
    ends = materialize(R.final_stream_times(judged))
    closed = R.closed_windows(windows, ends, s.grace_minutes, s.threshold)
    return stages.appended(closed, "closed-windows")


def peak_open_windows(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The most windows a continuous job holds open at once, per partition."""
    return R.peak_open_windows(stages.accepted(spark, tables_dir, s), s.grace_minutes)


def custom_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The averaging job with a five-minute window and two minutes of grace."""
    s = JobSettings(window_minutes=5, grace_minutes=2)
    return W.with_alert(stages.window_averages(spark, tables_dir, s), s.threshold).select(*WINDOW_COLUMNS, "alert")


def approx_active_sensors(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Estimated number of distinct sensors reporting in each minute."""
    return X.approx_active_sensors(stages.assigned(spark, tables_dir, s), utc_instant(VALID_CLOCK_FROM))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Approximate median and 95th percentile of each sensor's accepted temperatures."""
    return X.approx_temperature_quantiles(stages.accepted(spark, tables_dir, s))


def approx_heavy_keys(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Keys sending at least one percent of keyed records, found in one pass."""
    from sensorflow.operators import decode as D

    decoded = D.record_decode(stages.records(spark, tables_dir, s))
    return X.approx_heavy_keys(decoded.where(decoded.key.isNotNull()))


def approx_window_average_distribution(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Deciles of the final window averages and the share above the threshold."""
    return X.approx_window_average_distribution(stages.window_averages(spark, tables_dir, s), s.threshold)


def next_window_forecast(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per-sensor least-squares trend and the forecast of the next window's average."""
    return M.next_window_forecast(_valid_windows(spark, tables_dir, s), utc_instant(TREND_ORIGIN), s.window_minutes)


def sensor_profile_clusters(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Sensors clustered by their hourly temperature profile."""
    return M.sensor_profile_clusters(_valid_windows(spark, tables_dir, s))


def alert_forecast_model(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """A classifier of next-window alerts from recent windows, scored on every window."""
    return M.alert_forecast_model(_valid_windows(spark, tables_dir, s), s.threshold)


def window_alert_transitions(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Alert onsets and recoveries between each key's consecutive windows."""
    return R.alert_transitions(stages.window_averages(spark, tables_dir, s), s.threshold)


def late_reading_delay_histogram(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """How far late readings were behind stream time, per partition, in whole minutes."""
    return R.late_delay_histogram(W.late_readings(stages.judged(spark, tables_dir, s)))

