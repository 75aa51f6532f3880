"""Streaming jobs: any split into micro-batches, restarts, replayed batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from records import at, lateness_table, payload, topic_table
from sensorflow.streaming import jobs as J
from sensorflow.streaming.replay import land_slices, landing_glob


def _final(spark, sink):
    rows = J.latest_updates(spark, sink).collect()
    base = int(at(0).timestamp())
    return {(r.partition, r.key, int(r.window_start.timestamp()) - base): (r.temp_sum, r.temp_count) for r in rows}


EXPECTED = {(0, "a", 0): (75, 3), (0, "a", 60): (40, 2), (0, "b", 60): (10, 1), (0, "b", 120): (-7, 2)}


@pytest.mark.parametrize("slices", [1, 4, 11])
def test_exact_stream_is_the_same_for_any_batching(spark, tmp_path, slices):
    landing, checkpoint, sink = (str(tmp_path / n) for n in ("landing", "checkpoint", "sink"))
    land_slices(lateness_table(spark), landing, slices, after_each=lambda: J.run_exact_averages(
        spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink))
    assert _final(spark, sink) == EXPECTED


def test_restart_carries_partial_sums(spark, tmp_path):
    landing, checkpoint, sink = (str(tmp_path / n) for n in ("landing", "checkpoint", "sink"))
    table = lateness_table(spark)
    land_slices(table.where("offset <= 1"), landing, 1, first_slice=0)
    J.run_exact_averages(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink)
    assert _final(spark, sink)[(0, "a", 0)] == (47, 2)
    land_slices(table.where("offset BETWEEN 2 AND 4"), landing, 1, first_slice=1)
    J.run_exact_averages(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink)
    assert _final(spark, sink)[(0, "a", 0)] == (75, 3)
    land_slices(table.where("offset > 4"), landing, 2, first_slice=2)
    J.run_exact_averages(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink)
    assert _final(spark, sink) == EXPECTED


def test_replayed_batch_adds_nothing(spark, tmp_path):
    landing, checkpoint, sink = (str(tmp_path / n) for n in ("landing", "checkpoint", "sink"))
    land_slices(lateness_table(spark), landing, 3)
    J.run_exact_averages(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink)
    before = spark.read.parquet(sink).count()
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))  # as if the job died before committing
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    J.run_exact_averages(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink)
    assert spark.read.parquet(sink).count() == before
    assert _final(spark, sink) == EXPECTED


def test_redelivered_records_count_once(spark, tmp_path):
    landing, checkpoint, sink = (str(tmp_path / n) for n in ("landing", "checkpoint", "sink"))
    table = lateness_table(spark)
    land_slices(table, landing, 2, first_slice=0)
    land_slices(table.where("offset <= 4"), landing, 1, first_slice=2)  # a replayed archive block
    J.run_exact_averages(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink)
    assert _final(spark, sink) == EXPECTED


def test_lateness_counts(spark, tmp_path):
    landing, checkpoint, sink = (str(tmp_path / n) for n in ("landing", "checkpoint", "sink"))
    land_slices(lateness_table(spark), landing, 5)
    J.run_lateness_counts(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink)
    assert [tuple(r) for r in J.latest_counts(spark, sink).collect()] == [(0, 8, 2)]


def test_fan_out_sinks(spark, tmp_path):
    landing, checkpoint, root = (str(tmp_path / n) for n in ("landing", "checkpoint", "out"))
    land_slices(lateness_table(spark), landing, 1, max_offsets=1, after_each=lambda: J.run_fan_out(
        spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, root))
    assert _final(spark, os.path.join(root, "averages")) == EXPECTED
    alerts = spark.read.parquet(os.path.join(root, "alerts")).collect()
    assert sorted((r.key, r.avg_temperature, r.threshold) for r in alerts) == [("a", 25.0, 23), ("a", 30.0, 23)]
    lines = [r.value for r in spark.read.text(os.path.join(root, "alert_messages")).collect()]
    assert len(lines) == 2 and all("23" in line for line in lines)
    assert any("25.0" in line for line in lines)


def test_watermark_job_counts_late_readings_in_one_batch(spark, tmp_path):
    landing, checkpoint, sink = (str(tmp_path / n) for n in ("landing", "checkpoint", "sink"))
    land_slices(lateness_table(spark), landing, 1)
    J.run_watermark_averages(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, sink)
    rows = {r.key + str(int(r.window_start.timestamp()) - int(at(0).timestamp())): (r.temp_sum, r.temp_count)
            for r in J.latest_watermark_windows(spark, sink).collect()}
    assert rows["a0"] == (275, 5)  # in one batch nothing is late for a watermark


def test_quarantine_splits_every_record_once(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    readings, dead = str(tmp_path / "readings"), str(tmp_path / "dead")
    rows = [(0, i, "k", at(i * 1000), payload(i) if i % 3 else b"{broken") for i in range(12)]
    table = topic_table(spark, rows)
    land_slices(table.where("offset < 6"), landing, 2, first_slice=0)
    J.run_quarantine(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, readings, dead)
    land_slices(table, landing, 2, first_slice=2)  # the first half arrives again
    J.run_quarantine(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, readings, dead)
    rejects = J.sink_records(spark, dead, J.REJECT_SCHEMA)
    assert sorted(r.offset for r in rejects.collect()) == [0, 3, 6, 9]
    valid = J.sink_records(spark, readings, J.READING_SCHEMA)
    assert spark.read.parquet(dead).count() == 4 and spark.read.parquet(readings).count() == 8
    assert valid.count() == 8 and valid.where(F.col("offset") % 3 == 0).count() == 0


def test_archive_ingest_is_exactly_once(spark, tmp_path):
    landing, checkpoint, archive = (str(tmp_path / n) for n in ("landing", "checkpoint", "archive"))
    rows = [(p, i, f"k{p}", at(i * 1000), payload(i)) for p in (0, 1) for i in range(10)]
    table = topic_table(spark, rows)
    land_slices(table, landing, 2, first_slice=0)
    J.run_archive_ingest(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, archive)
    land_slices(table.where("offset >= 5"), landing, 1, first_slice=2)  # replayed block
    J.run_archive_ingest(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, archive)
    stored = J.read_archive(spark, archive)
    assert stored.count() == 20
    assert stored.select("topic", "partition", "offset").distinct().count() == 20
    assert {r.event_date.isoformat() for r in stored.select("event_date").distinct().collect()} == {"2024-01-01"}


def test_quarantine_can_stop_at_the_first_reject(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    rows = [(0, i, "k", at(i * 1000), payload(i) if i != 4 else b"[1]") for i in range(8)]
    land_slices(topic_table(spark, rows), landing, 1)
    with pytest.raises(Exception, match="payload rejected"):
        J.run_quarantine(
            spark, J.topic_stream(spark, landing_glob(landing)), checkpoint,
            str(tmp_path / "readings"), str(tmp_path / "dead"), fail_on_error=True,
        )


def test_job_log_goes_on_after_a_restart_without_repeating_lines(spark, tmp_path):
    landing, checkpoint, log = (str(tmp_path / n) for n in ("landing", "checkpoint", "log"))
    table = lateness_table(spark)
    for first_slice, part in ((0, "offset <= 4"), (1, "offset >= 2")):  # the second run gets three records again
        land_slices(table.where(part), landing, 1, first_slice)
        J.run_job_log(spark, J.topic_stream(spark, landing_glob(landing)), checkpoint, log)
    lines = J.read_job_log(spark, log).collect()
    assert len(lines) == len({(r.partition, r.offset, r.stage) for r in lines})
    counts = {s: sum(r.stage == s for r in lines) for s in ("record", "temperature", "reading", "average", "alert")}
    assert counts == {"record": 11, "temperature": 11, "reading": 11, "average": 8, "alert": 2}  # averages 25 and 30
    start = int(at(0).timestamp()) * 1000
    assert f"[a@{start}/{start + 60000}] => 25.0" in {r.line for r in lines}
