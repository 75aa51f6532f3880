"""An archive of the topic arranged for finding one sensor's records.

Records are sorted by key across the whole table, so a sensor's records lie
together: the key ranges of files, row groups and pages rule out the rest, and a
Bloom filter rules out row groups whose range holds the name by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sources.topic import TOPIC_RECORD_SCHEMA

POSITION = ["topic", "partition", "offset"]
# Small row groups, so that a lookup reads little around the sensor's records.
ROW_GROUP_BYTES = 16 << 20


def store_by_sensor(archive: DataFrame, path: str, files: int | None = None) -> None:
    """Write an archive's records, each once, sorted by key and position.

    The sensor that sends most of the topic is spread over several files by its
    positions.  ``files`` sets their number; by default Spark chooses it.
    """
    order = ["key", *POSITION]
    once = archive.dropDuplicates(POSITION)
    ranged = once.repartitionByRange(files, *order) if files else once.repartitionByRange(*order)
    writer = ranged.sortWithinPartitions(*order).write.option("parquet.block.size", ROW_GROUP_BYTES)
    writer.option("parquet.bloom.filter.enabled#key", "true").parquet(path)


def sensor_records(spark: SparkSession, path: str, sensor: str) -> DataFrame:
    """Every record whose key is exactly ``sensor`` in UTF-8, as it was sent."""
    rows = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
    return rows.where(F.col("key") == F.lit(bytearray(sensor.encode()))).select(*POSITION, "timestamp", "value")
