"""Approximate reports within their bounds, and the model jobs against exact computations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from conftest import tables
from sensorflow.plans import readings, reports


@pytest.fixture(scope="module")
def folder():
    return tables("sf0.01")


def test_heavy_keys_bounds(spark, folder):
    decoded = readings.record_decode(spark, folder).where("key IS NOT NULL")
    counts = Counter(r.key for r in decoded.select("key").collect())
    n = sum(counts.values())
    got = {r.key: r.est_records for r in reports.approx_heavy_keys(spark, folder).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= 0.009 * n
        assert abs(est - counts[key]) <= 0.001 * n


def test_active_sensors_error(spark, folder):
    assigned = readings.tumbling_assign(spark, folder).where("window_start >= timestamp'2000-01-01 00:00:00'")
    exact = {}
    for r in assigned.select("window_start", "key").distinct().collect():
        exact[r.window_start] = exact.get(r.window_start, 0) + 1
    got = {r.window_start: r.active_sensors for r in reports.approx_active_sensors(spark, folder).collect()}
    assert set(got) == set(exact)
    for w, c in exact.items():
        assert abs(got[w] - c) <= (2 if c < 40 else 0.05 * c)


def test_quantile_ranks(spark, folder):
    temps = {}
    for r in readings.grace_accepted(spark, folder).select("key", "temperature").collect():
        temps.setdefault(r.key, []).append(r.temperature)
    for r in reports.approx_temperature_quantiles(spark, folder).collect():
        values = sorted(temps[r.key])
        n = len(values)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - tol <= target <= hi + tol


def test_window_average_deciles(spark, folder):
    avgs = sorted(r.avg_temperature for r in readings.window_average(spark, folder).collect())
    n = len(avgs)
    share = sum(a > 23 for a in avgs) / n
    rows = reports.approx_window_average_distribution(spark, folder).collect()
    assert [r.decile for r in rows] == list(range(1, 10))
    for r in rows:
        assert r.share_above_threshold == pytest.approx(share)
        target = math.ceil(r.decile / 10 * n)
        lo, hi = avgs.index(r.value) + 1, n - avgs[::-1].index(r.value)
        assert lo - 0.005 * n - 1 <= target <= hi + 0.005 * n + 1


def test_forecast_matches_least_squares(spark, folder):
    windows = readings.window_average(spark, folder).where("window_start >= timestamp'2000-01-01 00:00:00'")
    origin = np.datetime64("2026-03-16T00:00:00")
    series = {}
    for r in windows.collect():
        x = (np.datetime64(r.window_start.replace(tzinfo=None)) - origin) / np.timedelta64(1, "m")
        series.setdefault(r.key, []).append((float(x), r.avg_temperature))
    got = {r.key: r for r in reports.next_window_forecast(spark, folder).collect()}
    for key, pts in series.items():
        xs = np.array([p[0] for p in pts])
        ys = np.array([p[1] for p in pts])
        if len(set(xs)) < 2:
            assert key not in got
            continue
        slope, intercept = np.polyfit(xs, ys, 1)
        assert got[key].slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert got[key].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        assert got[key].forecast == pytest.approx(intercept + slope * (xs.max() + 1), rel=1e-6, abs=1e-6)


def test_profile_clusters_cover_every_sensor(spark, folder):
    keys = {r.key for r in readings.window_average(spark, folder).where(
        "window_start >= timestamp'2000-01-01 00:00:00'").select("key").distinct().collect()}
    rows = reports.sensor_profile_clusters(spark, folder).collect()
    assert {r.key for r in rows} == keys
    assert all(0 <= r.cluster < 4 and len(r.hourly_profile) == 24 for r in rows)
    # Sensors of a cluster are alike: far less spread than over all of them.
    values = np.array([[r.mean_avg_temperature if v is None else v for v in r.hourly_profile] for r in rows])
    cluster = np.array([r.cluster for r in rows])

    def spread(groups):
        return sum(((values[groups == g] - values[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))

    shuffled = np.random.default_rng(1).permutation(cluster)
    assert spread(cluster) < 0.5 * spread(np.zeros(len(rows))) and spread(cluster) < 0.6 * spread(shuffled)


def test_alert_model_beats_guessing_on_held_out_windows(spark):
    folder = tables("sf0.01")
    every = reports.alert_forecast_model(spark, folder).collect()
    assert len(every) == readings.window_average(spark, folder).where(
        "window_start >= timestamp'2000-01-01 00:00:00'").count()
    assert all(0.0 <= r.alert_probability <= 1.0 for r in every)
    assert sum(r.next_alert is None for r in every) == len({r.key for r in every})
    rows = [r for r in every if not r.in_training and r.next_alert is not None]
    accuracy = sum(r.predicted_alert == r.next_alert for r in rows) / len(rows)
    share = sum(r.next_alert for r in rows) / len(rows)
    assert accuracy > max(share, 1 - share), (accuracy, share)
