"""Every job with reference SQL returns exactly what the SQL returns (DuckDB)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from conftest import tables
from sensorflow.plans import bookkeeping, monitoring, profiles, quality, readings, reports, streams
from sensorflow.plans.reference_sql import ORACLE_SQL

JOBS = {
    "temperature_alert_job": readings.temperature_alert_job,
    "topic_scan": readings.topic_scan,
    "record_decode": readings.record_decode,
    "payload_decode": readings.payload_decode,
    "reject_feed": readings.reject_feed,
    "temperature_projection": readings.temperature_projection,
    "keyed_readings": readings.keyed_readings,
    "tumbling_assign": readings.tumbling_assign,
    "grace_accepted": readings.grace_accepted,
    "exact_grace_at_scale": readings.exact_grace_at_scale,
    "late_records": readings.late_records,
    "window_sum_count": readings.window_sum_count,
    "window_average": readings.window_average,
    "high_temperature_windows": readings.high_temperature_windows,
    "window_average_no_grace": readings.window_average_no_grace,
    "per_partition_window_average": readings.per_partition_window_average,
    "average_updates": readings.average_updates,
    "alert_updates": readings.alert_updates,
    "stream_tap": readings.stream_tap,
    "average_feed": readings.average_feed,
    "alert_feed": readings.alert_feed,
    "reading_feed": readings.reading_feed,
    "decode_and_quarantine": readings.decode_and_quarantine,
    "latest_commits": bookkeeping.latest_commits,
    "consumer_lag": bookkeeping.consumer_lag,
    "commit_rewinds": bookkeeping.commit_rewinds,
    "lag_over_time": bookkeeping.lag_over_time,
    "partition_write_rate": bookkeeping.partition_write_rate,
    "archive_completeness": bookkeeping.archive_completeness,
    "commits_behind_retention": bookkeeping.commits_behind_retention,
    "backlog_records": bookkeeping.backlog_records,
    "duplicate_deliveries": quality.duplicate_deliveries,
    "producer_retry_duplicates": quality.producer_retry_duplicates,
    "offset_gaps": quality.offset_gaps,
    "topic_partition_summary": quality.topic_partition_summary,
    "invalid_utf8_records": quality.invalid_utf8_records,
    "unknown_field_census": quality.unknown_field_census,
    "reject_reason_counts": quality.reject_reason_counts,
    "key_partition_spread": quality.key_partition_spread,
    "key_volume_top": quality.key_volume_top,
    "clock_jump_records": quality.clock_jump_records,
    "partition_health": quality.partition_health,
    "hourly_rollup": reports.hourly_rollup,
    "alert_episodes": reports.alert_episodes,
    "sensor_gaps": reports.sensor_gaps,
    "key_alert_summary": reports.key_alert_summary,
    "threshold_sweep": reports.threshold_sweep,
    "grace_sensitivity": reports.grace_sensitivity,
    "repeated_alerts": reports.repeated_alerts,
    "retracted_alerts": reports.retracted_alerts,
    "final_window_emission": reports.final_window_emission,
    "custom_window_average": reports.custom_window_average,
    "next_window_forecast": reports.next_window_forecast,
    "window_alert_transitions": reports.window_alert_transitions,
    "late_reading_delay_histogram": reports.late_reading_delay_histogram,
    "profile_validation": profiles.profile_validation,
    "profile_window_averages": profiles.profile_window_averages,
    "deduplicated_window_average": quality.deduplicated_window_average,
    "peak_open_windows": reports.peak_open_windows,
    "firmware_quality": monitoring.firmware_quality,
    "late_alert_corrections": monitoring.late_alert_corrections,
    "reject_replay": monitoring.reject_replay,
    "restart_double_counts": monitoring.restart_double_counts,
    "sensor_gap_heartbeats": monitoring.sensor_gap_heartbeats,
    "sensor_status": monitoring.sensor_status,
    "site_heat_report": monitoring.site_heat_report,
    "unusual_windows": monitoring.unusual_windows,
    "alert_notifications": monitoring.alert_notifications,
    "sensor_key_repair": monitoring.sensor_key_repair,
    "sensor_calibration_offsets": monitoring.sensor_calibration_offsets,
    "nightly_history_load": monitoring.nightly_history_load,
    "sensor_record_lookup": monitoring.sensor_record_lookup,
    "stream_final_windows": streams.stream_final_windows,
    "stream_after_backfill": streams.stream_after_backfill,
    "stopped_job_windows": streams.stopped_job_windows,
    "stream_window_average_exact": streams.stream_window_average_exact,
    "stream_resume": streams.stream_resume,
    "stream_fanout": streams.stream_fanout,
    "stream_reject_quarantine": streams.stream_reject_quarantine,
    "stream_job_log": streams.stream_job_log,
    "stream_late_counts": streams.stream_late_counts,
    "topic_archive_ingest": streams.topic_archive_ingest,
    "window_average_upsert": streams.window_average_upsert,
}

def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("topic_records", "committed_offsets", "partition_snapshots", "stream_profiles", "window_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_reference_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


def _compare(spark, name, folder):
    df = JOBS[name](spark, folder)
    rel = _duck(folder).sql(ORACLE_SQL[name])
    assert df.columns == rel.columns
    assert _rows(df.collect()) == _rows(rel.fetchall())


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name):
    _compare(spark, name, tables("sf0.001"))


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql_on_odd_tables(spark, name):
    _compare(spark, name, tables("odd"))
