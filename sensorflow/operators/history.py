"""A table of window sums, stored by day, that repeated loads leave unchanged.

Each load writes its own part of every day it touches (``day=.../load=...``) and
replaces that part when it runs again, so nothing is counted twice and no other
day's files change.  A window's sums are those of all parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import utc_date

PART_SCHEMA = "key STRING, window_start TIMESTAMP, temp_sum BIGINT, temp_count BIGINT, day DATE, load STRING"


def load_windows(windows: DataFrame, table: str, load: str) -> None:
    """Add window sums (``key``, ``window_start``, ``temp_sum``, ``temp_count``) to a
    table as the part named ``load``."""
    rows = windows.select("key", "window_start", "temp_sum", "temp_count", utc_date("window_start").alias("day"), F.lit(load).alias("load"))
    # A few files for each day, and more for a day that holds most windows.
    spread = rows.hint("rebalance", "day")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "load").parquet(table)


def stored_windows(spark: SparkSession, table: str) -> DataFrame:
    """One row per key and window: ``day``, ``key``, ``window_start`` and the sums of all loads."""
    parts = spark.read.schema(PART_SCHEMA).parquet(table)
    return parts.groupBy("day", "key", "window_start").agg(F.sum("temp_sum").alias("temp_sum"), F.sum("temp_count").alias("temp_count"))
