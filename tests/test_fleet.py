"""Reports on sensors over days, the daily history and lookups by sensor, against
plain Python on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from conftest import tables
from records import at, payload, topic_table
from sensorflow.operators import fleet
from sensorflow.operators.history import load_windows, stored_windows
from sensorflow.sources.by_sensor import sensor_records, store_by_sensor

HISTORY = "key string, window_start timestamp, temp_sum long, temp_count long"
DAY0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_notifications_silence_half_an_hour_each(spark):
    rng = np.random.default_rng(4)
    rows = [(f"k{k}", at(int(m) * 60_000), float(rng.integers(24, 40))) for k in range(7) for m in np.unique(rng.integers(0, 400, 90))]
    want = []
    for key in {r[0] for r in rows}:
        page = None
        for _, start, average in sorted(r for r in rows if r[0] == key):
            if page is None or start - page[1] >= dt.timedelta(minutes=30):
                page = [key, start, average, 0, average]
                want.append(page)
            else:
                page[3:] = [page[3] + 1, max(page[4], average)]
    alerting = spark.createDataFrame(rows, "key string, window_start timestamp, avg_temperature double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)  # a silence may span batches
    try:
        got = fleet.alert_notifications(alerting).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.key, r.window_start.timestamp(), *r[2:]) for r in got) == sorted((w[0], w[1].timestamp(), *w[2:]) for w in want)


def test_drift_adds_up_deviations_from_the_first_days(spark):
    rng = np.random.default_rng(2)
    creeping = {"up": 0.3, "down": -0.3, "steady": 0.0}
    rows = []
    for key, step in creeping.items():
        for day in range(20):
            if day != 8:  # a day without windows is skipped
                rows += [(key, DAY0 + dt.timedelta(days=day, hours=h), int(40 + 2 * step * day + rng.integers(-1, 2)), 2) for h in range(24)]
    rows.append(("steady", DAY0 + dt.timedelta(days=3), 99999, 0))
    got = {(r.key, r.day): r for r in fleet.sensor_drift(spark.createDataFrame(rows, HISTORY)).collect()}
    checked = 0
    for key in creeping:
        days = {}
        for k, start, total, count in rows:
            if k == key and count:
                days.setdefault(start.date(), []).append((total, count))
        means = [(d, sum(t for t, _ in v) / sum(c for _, c in v)) for d, v in sorted(days.items())]
        usual, rise, fall = sum(m for _, m in means[:5]) / 5, 0.0, 0.0
        for day, mean in means[5:]:
            rise, fall = max(0, rise + mean - usual - 0.25), max(0, fall + usual - mean - 0.25)
            row = got[key, day]
            assert math.isclose(row.rise, rise, abs_tol=1e-5) and math.isclose(row.fall, fall, abs_tol=1e-5)
            assert row.drifting == (rise > 2 or fall > 2)
            checked += 1
    assert checked == len(got)
    last = max(day for _, day in got)
    assert [got[k, last].drifting for k in ("up", "down", "steady")] == [True, True, False]


def test_digest_of_summaries_is_close_to_the_exact_figures(spark):
    history = spark.read.parquet(os.path.join(tables("sf0.001"), "window_history.parquet"))
    rows = [(r.key, r.window_start, int(r.temp_sum / r.temp_count)) for r in history.where("temp_count >= 1").collect()]
    got = {(r.period, r.period_start): r for r in fleet.fleet_digest(fleet.hourly_summaries(history)).collect()}
    exact = {}
    for key, start, average in rows:
        day = start.date()
        for period in (("day", day), ("week", day - dt.timedelta(days=day.weekday()))):
            exact.setdefault(period, []).append((key, average))
    assert set(got) == set(exact)
    for period, windows in exact.items():
        row, n, averages = got[period], len(windows), np.sort([a for _, a in windows])
        sensors = len({k for k, _ in windows})
        assert row.windows == n and abs(row.sensors - sensors) <= max(2, 0.05 * sensors)
        for value, share in ((row.p50, 0.5), (row.p95, 0.95)):
            low, high = np.searchsorted(averages, value, "left") + 1, np.searchsorted(averages, value, "right")
            rank, slack = math.ceil(share * n), max(1, 0.02 * n)
            assert low <= high and low - slack <= rank <= high + slack


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_a_load_touches_only_its_days_and_counts_once(spark, tmp_path):
    table = str(tmp_path / "history")
    old = [("a", DAY0 + dt.timedelta(days=d), 10 + d, 1) for d in range(4)] + [("b", DAY0, 5, 0)]
    new = [("a", DAY0 + dt.timedelta(days=2), 100, 3), ("c", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), 7, 1)]
    load_windows(spark.createDataFrame(old, HISTORY), table, "history")
    before = _files(table)
    for _ in range(2):
        load_windows(spark.createDataFrame(new, HISTORY), table, "night 1")
        rows = {(r.key, r.day.isoformat()): (r.temp_sum, r.temp_count) for r in stored_windows(spark, table).collect()}
        assert rows == {
            ("a", "2024-01-01"): (10, 1), ("a", "2024-01-02"): (11, 1), ("a", "2024-01-03"): (112, 4), ("a", "2024-01-04"): (13, 1),
            ("b", "2024-01-01"): (5, 0), ("c", "1970-01-01"): (7, 1),
        }
        after = _files(table)
        assert before.items() <= after.items() and len(after) == len(before) + 2


def test_a_lookup_equals_a_full_search_and_reads_less(spark, tmp_path):
    names = [f"site-{i:03d}" for i in range(200)] + ["hall", "Hall", "hall ", b"hall\xff", None]
    rows = [(i % 3, i, names[i % len(names)], at(i), None if i % 7 == 0 else payload(i)) for i in range(4000)]
    table = topic_table(spark, rows)
    path = str(tmp_path / "by-sensor")
    store_by_sensor(table.unionByName(table.where("offset < 50")), path, files=10)
    for name in ("hall", "site-042", "site-999"):
        got = sorted((r.partition, r.offset, r.value) for r in sensor_records(spark, path, name).collect())
        assert got == sorted((p, o, None if v is None else bytearray(v)) for p, o, k, _, v in rows if k == name)
    holding = spark.read.parquet(path).where(F.col("key") == F.lit(bytearray(b"hall"))).select(F.input_file_name()).distinct().count()
    plan = sensor_records(spark, path, "hall")._jdf.queryExecution().toString()
    assert holding <= 2 and "EqualTo(key" in plan


def test_keys_are_repaired_only_to_a_single_known_sensor(spark):
    known = spark.createDataFrame([(k, DAY0, 1, 1) for k in ("a.b", "A.c", "a.C", "é")], HISTORY)
    seen = ["a.b", " A.B\t", "a.c", "É\n", "a. b", "x", "", None]
    records = spark.createDataFrame([(k, at(i)) for i, k in enumerate(seen * 2)], "key string, timestamp timestamp")
    got = {r.key: (r.sensor, r.records) for r in fleet.key_repairs(records, known).collect()}
    assert got == {" A.B\t": ("a.b", 2), "a.c": (None, 2), "É\n": ("é", 2), "a. b": (None, 2), "x": (None, 2), "": (None, 2)}
