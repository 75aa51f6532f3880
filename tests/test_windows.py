"""Windows, truncated averages and per-partition lateness on built tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import model
from records import LATENESS_SCENARIO, at, lateness_table, payload, topic_table
from sensorflow.functions.arithmetic import truncated_average
from sensorflow.operators import decode as D
from sensorflow.operators import windows as W
from sensorflow.sources.topic import topic_records


def _judged(df, block=1 << 17, window=1, grace=1):
    records = topic_records(df, "temperatures", block)
    keyed = D.keyed_readings(D.temperature_projection(D.payload_decode(D.record_decode(records))))
    return W.judge_lateness(W.tumbling_assign(keyed, window), grace)


@pytest.mark.parametrize(
    "temps, expected",
    [
        ([23], 23.0),
        ([24], 24.0),
        ([23, 24, 24, 24], 23.0),
        ([-3, -4], -3.0),
        ([-1, 0], 0.0),
        ([40, 0], 20.0),
        ([2147483647, 1], 1073741824.0),
        ([47 - 20, 20], 23.0),
    ],
)
def test_truncated_average(spark, temps, expected):
    df = spark.createDataFrame([(t,) for t in temps], "t INT")
    row = df.agg(F.sum(F.col("t").cast("bigint")).alias("s"), F.count("t").alias("c")).select(
        truncated_average("s", "c").alias("a")
    ).first()
    assert row.a == expected
    assert str(row.a) != "-0.0"


def test_empty_accumulator_is_zero(spark):
    row = spark.createDataFrame([(0, 0)], "s BIGINT, c BIGINT").select(truncated_average("s", "c").alias("a")).first()
    assert row.a == 0.0


def test_lateness_scenario(spark):
    judged = _judged(lateness_table(spark)).collect()
    accepted = sorted(r.offset for r in judged if r.accepted)
    assert accepted == [0, 1, 2, 3, 4, 5, 8, 9]
    late = sorted(r.offset for r in judged if not r.accepted)
    assert late == [6, 10]  # the keyless record at offset 7 is not a reading


def test_lateness_scenario_averages(spark):
    judged = _judged(lateness_table(spark))
    windows = W.with_average(W.window_sum_count(W.accepted_readings(judged))).collect()
    got = {(r.key, int(r.window_start.timestamp()) - int(at(0).timestamp())): r.avg_temperature for r in windows}
    assert got == {("a", 0): 25.0, ("a", 60): 20.0, ("b", 60): 10.0, ("b", 120): -3.0}


def test_lateness_scenario_updates(spark):
    updates = W.average_updates(W.accepted_readings(_judged(lateness_table(spark)))).collect()
    by_offset = {r.offset: (r.temp_sum, r.temp_count, r.avg_temperature) for r in updates}
    assert by_offset == {
        0: (20, 1, 20.0),
        1: (47, 2, 23.0),
        2: (30, 1, 30.0),
        3: (10, 1, 10.0),
        4: (75, 3, 25.0),
        5: (-3, 1, -3.0),
        8: (40, 2, 20.0),
        9: (-7, 2, -3.0),
    }
    alerts = sorted(o for o, v in by_offset.items() if v[2] > 23)
    assert alerts == [2, 4]


def test_window_edges(spark):
    rows = [
        (0, 0, "k", at(59_999), payload(1)),
        (0, 1, "k", at(60_000), payload(2)),
        (0, 2, "k", dt.datetime(1969, 12, 31, 23, 59, 30, tzinfo=dt.timezone.utc), payload(3)),
    ]
    assigned = W.tumbling_assign(
        D.keyed_readings(D.temperature_projection(D.payload_decode(D.record_decode(topic_table(spark, rows)))))
    ).collect()
    starts = {r.offset: r.window_start.replace(tzinfo=None) for r in assigned}
    assert starts[0] == dt.datetime(2024, 1, 1, 0, 0)
    assert starts[1] == dt.datetime(2024, 1, 1, 0, 1)
    assert starts[2] == dt.datetime(1969, 12, 31, 23, 59)


def _random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows, offsets = [], {0: 100, 1: 5_000, 2: 0}
    for _ in range(n):
        p = rnd.choice([0, 0, 0, 1, 2])  # partition 0 is hot
        offsets[p] += rnd.choice([1, 1, 1, 2])
        key = rnd.choice(["a", "b", "c", "A", "a ", None])
        ms = rnd.randint(0, 600_000) if rnd.random() < 0.8 else rnd.randint(0, 60_000)
        value = payload(rnd.randint(-30, 60)) if rnd.random() > 0.05 else b"{bad"
        rows.append((p, offsets[p], key, at(ms), value))
        if rnd.random() < 0.05:  # a replayed copy of the same record
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("seed, block", [(1, 7), (2, 64), (3, 1 << 17)])
def test_random_lateness_matches_model(spark, seed, block):
    rows = _random_rows(seed)
    df = topic_table(spark, rows)
    judged = _judged(df, block=block).collect()
    got = {(r.partition, r.offset): (model.micros(r.stream_time), r.accepted) for r in judged}
    as_dicts = [
        {"topic": "temperatures", "partition": p, "offset": o, "key": k if k is None else k.encode(), "value": v,
         "timestamp": ts}
        for p, o, k, ts, v in rows
    ]
    expected = {(r["partition"], r["offset"]): (r["stream_us"], r["accepted"]) for r in model.judge(as_dicts)}
    assert got == expected

    updates = W.average_updates(W.accepted_readings(_judged(df, block=block))).collect()
    got_updates = {(r.partition, r.offset): (r.temp_sum, r.temp_count, r.avg_temperature) for r in updates}
    assert got_updates == model.average_updates(model.judge(as_dicts))


def test_keys_compare_exactly(spark):
    rows = [
        (0, 0, "", at(1_000), payload(30)),  # an empty key is a key
        (0, 1, "k", at(2_000), payload(30)),
        (0, 2, "K", at(3_000), payload(10)),
        (0, 3, "k ", at(4_000), payload(20)),
        (0, 4, b"k\xc3", at(5_000), payload(40)),  # ends in an invalid byte
        (0, 5, None, at(6_000), payload(99)),
    ]
    judged = _judged(topic_table(spark, rows))
    windows = W.with_average(W.window_sum_count(W.accepted_readings(judged))).collect()
    got = {r.key: r.avg_temperature for r in windows}
    assert got == {"": 30.0, "k": 30.0, "K": 10.0, "k ": 20.0, "k\ufffd": 40.0}


def test_average_text_is_a_whole_number_with_point_zero(spark):
    from sensorflow.sinks import average_text

    df = spark.createDataFrame([(24.0,), (-3.0,), (0.0,), (1073741824.0,)], "a DOUBLE")
    got = [r.t for r in df.select(average_text("a").alias("t")).collect()]
    assert got == ["24.0", "-3.0", "0.0", "1073741824.0"]

