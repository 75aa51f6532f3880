"""Readings recovered from the dead-letter table.

A producer that adds a field to its payload has all its records rejected.  Once
the new fields are known to be harmless, a replay decodes those records again
without regard to unknown fields.

The table only grows.  A replay adds the readings it recovered beside the
rejects, under their record positions, and a reject with such a reading is no
longer open.  So a replay that runs again recovers nothing twice, and what can't
be recovered stays open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.arithmetic import truncated_average
from sensorflow.functions.payload import decode_payload
from sensorflow.functions.time import micros_between
from sensorflow.operators.running import running_aggregates
from sensorflow.operators.windows import tumbling_assign
from sensorflow.settings import JobSettings
from sensorflow.sources.topic import OFFSET_BLOCK, with_offset_block

DEAD_LETTER_SCHEMA = (
    "key STRING, value STRING, event_time TIMESTAMP, partition INT, offset BIGINT, reason STRING, temperature INT, state STRING"
)
POSITION = ["partition", "offset"]


def _rows(spark: SparkSession, table: str, state: str) -> DataFrame:
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(table).where(F.col("state") == state)


def _add(rows: DataFrame, table: str, state: str) -> None:
    rows.withColumn("state", F.lit(state)).write.mode("append").partitionBy("state").parquet(table)


def add_rejects(rejects: DataFrame, table: str) -> None:
    """Append rejected records, with their text and reason, to a dead-letter table."""
    _add(rejects.select("key", "value", "event_time", *POSITION, "reason"), table, "rejected")


def open_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The rejects that no replay has recovered."""
    recovered = _rows(spark, table, "recovered").select(*POSITION)
    return _rows(spark, table, "rejected").drop("temperature", "state").join(recovered, POSITION, "left_anti")


def replay_rejects(spark: SparkSession, table: str) -> None:
    """Recover the open rejects that have a key and only failed for an unknown field.

    A record without a field named exactly ``temperature``, or with a value that
    can't be bound, stays open.
    """
    again = open_rejects(spark, table).where("reason = 'unknown_field' and key is not null")
    decoded = again.withColumn("payload", decode_payload("value", ignore_unknown=True))
    readings = decoded.where("payload.reason is null").select("key", "event_time", *POSITION, "payload.temperature")
    _add(readings, table, "recovered")


def recovered_readings(spark: SparkSession, table: str) -> DataFrame:
    """The readings of all replays: ``partition``, ``offset``, ``key``, ``event_time``, ``temperature``."""
    return _rows(spark, table, "recovered").select(*POSITION, "key", "event_time", "temperature").dropDuplicates(POSITION)


def corrected_windows(keyed: DataFrame, recovered: DataFrame, s: JobSettings) -> DataFrame:
    """The windows that gain a recovered reading, with their average before and after.

    A recovered reading is late or not by the stream time at its own place in the
    partition, which it doesn't move itself.
    """
    block = ["partition", OFFSET_BLOCK]
    columns = [*block, "offset", "key", "event_time", "temperature"]
    old = keyed.select(*columns, F.col("event_time").alias("moves_to"))
    new = with_offset_block(recovered, s.offsets_per_block).repartition(*block)
    both = old.unionByName(new.select(*columns, F.lit(None).cast("timestamp").alias("moves_to")))
    timed = running_aggregates(tumbling_assign(both, s.window_minutes), ["partition"], [("stream_time", "max", "moves_to")])
    in_time = F.col("stream_time").isNull() | (micros_between("window_end", "stream_time") > -s.grace_micros)
    temperature, was_in = F.col("temperature").cast("bigint"), F.col("moves_to").isNotNull()
    sums = timed.where(in_time).groupBy("key", "window_start").agg(
        F.sum(temperature).alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(was_in, temperature)).alias("old_total"),
        F.count(F.when(was_in, 1)).alias("old_n"),
    )
    averages = sums.where("n > old_n").select(
        "key",
        "window_start",
        (F.col("n") - F.col("old_n")).alias("recovered"),
        F.when(F.col("old_n") > 0, truncated_average("old_total", "old_n")).alias("reported_avg"),
        truncated_average("total", "n").alias("corrected_avg"),
    )
    was = F.coalesce(F.col("reported_avg") > s.threshold, F.lit(False))
    now = F.col("corrected_avg") > s.threshold
    return averages.withColumn("correction", F.when(now & ~was, "raise").when(was & ~now, "withdraw"))
