"""Land an archived topic in a folder as a stream of files, in arrival order.

Streaming jobs read the live topic, or a landing folder of Parquet files with
the topic record schema.  Replaying an archive through the streaming code
path (a backfill, or a rehearsal of a restart) needs the archive cut into
slices that arrive in offset order.  Each slice holds, for every topic
partition, one contiguous range of offsets, in as many files as its size asks
for.  A job takes in one slice per run, since a micro-batch ending inside a slice
would see offsets out of order.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.joins import broadcast_if_small
from sensorflow.sources.topic import TOPIC_RECORD_SCHEMA

# Slices a replayed archive is cut into at least.
REPLAY_SLICES = 4
# Offsets of one partition in a slice at most; a longer archive takes more slices.
SLICE_OFFSETS = 1 << 20


def slice_numbers(records: DataFrame, slices: int, max_offsets: int = SLICE_OFFSETS) -> tuple[DataFrame, int]:
    """Add ``slice`` by offset position within each topic partition; also returns
    the number of slices, ``slices`` or as many as ``max_offsets`` asks for."""
    bounds = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), (F.max("offset") - F.min("offset") + F.lit(1)).alias("_span")
    )
    longest = bounds.agg(F.max("_span")).first()[0] or 1
    slices = max(int(slices), math.ceil(longest / max_offsets))
    position = F.call_function("div", (F.col("offset") - F.col("_lo")) * F.lit(slices), F.col("_span"))
    numbered = records.join(broadcast_if_small(bounds), ["topic", "partition"])
    return numbered.withColumn("slice", position.cast("int")).drop("_lo", "_span"), slices


def land_slices(
    records: DataFrame,
    folder: str,
    slices: int = REPLAY_SLICES,
    first_slice: int = 0,
    after_each: Callable[[], object] | None = None,
    max_offsets: int = SLICE_OFFSETS,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Write ``records`` into ``folder`` slice by slice in offset order, calling
    ``after_each`` (a run of the job) once a slice has landed.  ``prepare`` changes
    the rows first, all at once; it keeps their ``slice``.

    Returns the slice folders written.  Call again with a higher
    ``first_slice`` to land more records later (a second run of a job).
    """
    columns = [f.name for f in TOPIC_RECORD_SCHEMA.fields]
    numbered, slices = slice_numbers(records.select(*columns), slices, max_offsets)
    if prepare:
        numbered = prepare(numbered)
    # Sorted into slices once, rather than scanning the archive for each of them.
    staged = f"{folder}-staged-{first_slice:06d}"
    numbered.write.partitionBy("slice").parquet(staged)
    written = []
    for k in range(slices):
        path = os.path.join(folder, f"slice-{first_slice:06d}-{k:06d}")
        rows = records.sparkSession.read.schema(numbered.schema).parquet(staged).where(F.col("slice") == k)
        rows.drop("slice").write.parquet(path)
        written.append(path)
        if after_each:
            after_each()
    return written


def landing_glob(folder: str) -> str:
    """The path a file stream reads to see every landed slice."""
    return os.path.join(folder, "slice-*")
