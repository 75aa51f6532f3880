"""From raw topic records to keyed temperature readings.

record_decode -> payload_decode -> temperature_projection -> keyed_readings,
with rejects set aside on the way.  Every step is a column expression, so the
chain compiles into one generated stage after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.payload import decode_payload
from sensorflow.functions.text import utf8_text
from sensorflow.sources.topic import OFFSET_BLOCK

_PAYLOAD = "_payload"


def _keep_block(df: DataFrame) -> list[str]:
    return [OFFSET_BLOCK] if OFFSET_BLOCK in df.columns else []


def record_decode(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Key and value bytes as UTF-8 text and the record timestamp as event time.

    Invalid byte sequences become U+FFFD; NULL stays NULL; nothing is trimmed.
    Columns named in ``extra`` are carried along.
    """
    return records.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        F.col("timestamp").alias("event_time"),
        "partition",
        "offset",
        *extra,
        *_keep_block(records),
    )


def payload_decode(decoded: DataFrame) -> DataFrame:
    """Add ``temperature``, ``humidity`` and ``reason`` to decoded records.

    ``reason`` is NULL for a valid payload; otherwise the fields are NULL.
    """
    with_payload = decoded.withColumn(_PAYLOAD, decode_payload(F.col("value")))
    return with_payload.select(
        *[c for c in decoded.columns],
        F.col(f"{_PAYLOAD}.temperature").alias("temperature"),
        F.col(f"{_PAYLOAD}.humidity").alias("humidity"),
        F.col(f"{_PAYLOAD}.reason").alias("reason"),
    )


def bind_records(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Decode and bind raw rows of one topic, then keep each record once.

    ``rows`` are topic rows with their offset block, before any shuffle.
    Decoding runs right after the scan, spread over all input splits, and the
    shuffle carries the decoded columns.  Every later branch of a job reuses
    that one shuffle instead of decoding again, and the de-duplication stands
    between the decode and any filter on its results, so a payload is parsed
    once.
    """
    bound = payload_decode(record_decode(rows, extra))
    return bound.repartition("partition", OFFSET_BLOCK).dropDuplicates(["partition", OFFSET_BLOCK, "offset"])


def bind_selected(rows: DataFrame, keep: Column) -> DataFrame:
    """Decode raw rows, keep those meeting ``keep``, then keep each record once.

    Copies of a record are identical, so they all pass or fail ``keep``
    together; filtering before the shuffle means only the kept rows (rejects,
    say, a small share of the topic) are moved and de-duplicated.
    """
    bound = payload_decode(record_decode(rows)).where(keep)
    return bound.repartition("partition", OFFSET_BLOCK).dropDuplicates(["partition", OFFSET_BLOCK, "offset"])


def rejects(bound: DataFrame) -> DataFrame:
    """Records whose payload failed to decode, with the raw text and the reason.

    Keyless records are included: decoding comes before the key filter.
    """
    return bound.where(F.col("reason").isNotNull()).select(
        "key", "value", "event_time", "partition", "offset", "reason", *_keep_block(bound)
    )


def valid_readings(bound: DataFrame) -> DataFrame:
    """Records whose payload decoded, keyless ones included."""
    return bound.where(F.col("reason").isNull()).select(
        "partition", "offset", "key", "event_time", "temperature", "humidity", *_keep_block(bound)
    )


def temperature_projection(bound: DataFrame) -> DataFrame:
    """Valid readings with the payload replaced by its temperature (humidity dropped).

    A payload is valid exactly when its bound temperature is not NULL.  Testing
    the temperature rather than the reason keeps every later branch of a job on
    the same columns, so Spark reuses one shuffle of the readings for all of
    them.
    """
    return bound.where(F.col("temperature").isNotNull()).select(
        "key", "event_time", "temperature", "partition", "offset", *_keep_block(bound)
    )


def keyed_readings(projected: DataFrame) -> DataFrame:
    """Readings that have a key.

    Keyless readings are never aggregated and do not move stream time.  An
    empty key is a key.
    """
    return projected.where(F.col("key").isNotNull())


def reading_lines(valid: DataFrame) -> DataFrame:
    """The reading feed: ``Temperature = T - Humidity = H`` for every valid reading."""
    return valid.select(
        "partition",
        "offset",
        "temperature",
        "humidity",
        F.format_string("Temperature = %d - Humidity = %d", "temperature", "humidity").alias("line"),
    )


def tap_lines(decoded: DataFrame) -> DataFrame:
    """The debug tap: ``key => value`` for every record, NULL printed as ``null``."""
    return decoded.select(
        "partition",
        "offset",
        F.concat(
            F.coalesce(F.col("key"), F.lit("null")),
            F.lit(" => "),
            F.coalesce(F.col("value"), F.lit("null")),
        ).alias("line"),
    )
