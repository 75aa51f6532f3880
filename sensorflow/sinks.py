"""Sinks: text feeds, dead-letter tables and the window and alert tables.

The per-record log lines of a stream processor become append-only tables
here, so that every feed can be queried and checked.  Batch tables go to a
new folder and feeds grow; neither replaces what is there.  Streaming writes go through ``foreachBatch`` and write one
folder per batch id, so a replayed batch overwrites itself instead of adding
rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def windowed_key_text(key: Column | str = "key", start: str = "window_start", end: str = "window_end") -> Column:
    """A windowed key as ``[key@startMs/endMs]``; a NULL key prints as ``null``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(
        F.lit("["),
        F.coalesce(k, F.lit("null")),
        F.lit("@"),
        F.unix_millis(start).cast("string"),
        F.lit("/"),
        F.unix_millis(end).cast("string"),
        F.lit("]"),
    )


def average_text(avg: Column | str = "avg_temperature") -> Column:
    """A truncated average as text: the whole number followed by ``.0`` (``24.0``,
    ``-3.0``), also where a double would print in scientific notation."""
    a = F.col(avg) if isinstance(avg, str) else avg
    return F.concat(a.cast("bigint").cast("string"), F.lit(".0"))


def average_message() -> Column:
    """Log text of one average update, naming the windowed key and the average."""
    return F.concat(
        F.lit("Average temperature of "),
        windowed_key_text(),
        F.lit(" is now "),
        average_text(),
    )


def alert_message(threshold: Column | str = "threshold") -> Column:
    """Log text of one alert, naming the average and the threshold."""
    t = F.col(threshold) if isinstance(threshold, str) else threshold
    return F.concat(
        F.lit("High temperature alert for "),
        windowed_key_text(),
        F.lit(": average "),
        average_text(),
        F.lit(" is above the threshold of "),
        t.cast("string"),
    )


def write_text_feed(lines: DataFrame, path: str, column: str = "line") -> None:
    """Append one line per row to a text sink (values may contain newlines)."""
    lines.select(column).write.mode("append").text(path)


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to a Parquet table, leaving what it holds."""
    df.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table; fails if the folder exists."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    """The folder one streaming batch writes to; rewriting it makes replays harmless."""
    return os.path.join(root, f"batch_id={int(batch_id)}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch idempotently into its own folder below ``root``."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))
