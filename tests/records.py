"""Small topic tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorflow.sources.topic import TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    """``T0`` plus ``ms`` milliseconds."""
    return T0 + dt.timedelta(milliseconds=ms)


def payload(temperature, humidity=40) -> bytes:
    return f'{{"temperature":{temperature},"humidity":{humidity}}}'.encode()


def topic_table(spark: SparkSession, rows: list[tuple], topic: str = "temperatures") -> DataFrame:
    """Records from ``(partition, offset, key, time, value)`` tuples; key and value
    may be str, bytes or None, and time is a datetime."""

    def as_bytes(v):
        if v is None or isinstance(v, (bytes, bytearray)):
            return None if v is None else bytearray(v)
        return bytearray(v.encode())

    data = [
        (as_bytes(key), as_bytes(value), topic, part, off, ts, 0, None)
        for part, off, key, ts, value in rows
    ]
    return spark.createDataFrame(data, TOPIC_RECORD_SCHEMA)


# A made-up scenario in one partition, in arrival order: grace edges, a key
# closing another key's window, a keyless record, and an alert that is never
# retracted.  (offset, key, ms after T0, temperature)
LATENESS_SCENARIO = [
    (0, "a", 10_000, 20),
    (1, "a", 50_000, 27),
    (2, "a", 60_000, 30),
    (3, "b", 119_999, 10),
    (4, "a", 30_000, 28),
    (5, "b", 120_000, -3),
    (6, "a", 40_000, 100),
    (7, None, 600_000, 50),
    (8, "a", 61_000, 10),
    (9, "b", 121_000, -4),
    (10, "a", 59_000, 100),
]


def lateness_table(spark: SparkSession) -> DataFrame:
    return topic_table(spark, [(0, off, key, at(ms), payload(t)) for off, key, ms, t in LATENESS_SCENARIO])
