"""Running totals over a sorted table of any size.

A window function over a whole table, or over a group that holds a third of
it, runs in one task.  Here the table is range-partitioned and sorted, each
partition reports one summary row, and the totals carried into each partition
are added in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)


def running_total(rows: DataFrame, group: str, order: list[str | Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its
    ``group`` (a string column), in the given order.  Equal rows count one
    after the other.  ``value`` must not be null."""
    laid = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    return carry_totals(materialize(laid), group, value, name)


def carry_totals(laid: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """The second half of :func:`running_total`, for a checkpointed table that
    is already range-partitioned and sorted by group and order."""
    placed = laid.withColumn("_part", F.spark_partition_id())
    narrow = placed.select("_part", F.col(group).alias("g"), F.col(value).cast("long").alias("v"))
    summaries = narrow.mapInArrow(_summary, "part int, first string, last string, total long").collect()
    carried: dict[int, int] = {}
    open_group, total = None, 0
    for part in sorted(summaries, key=lambda r: r.part):
        carried[part.part] = total if part.first == open_group else 0
        total = part.total + (carried[part.part] if part.first == part.last else 0)
        open_group = part.last

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group).to_numpy(zero_copy_only=False)
            values = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            if last is None:
                last, before = groups[0], carried[batch.column("_part")[0].as_py()]
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            sums = np.cumsum(values) - values
            base = sums[starts]
            base[0] -= before if groups[0] == last else 0
            out = sums - np.repeat(base, np.diff(np.r_[starts, len(groups)]))
            last, before = groups[-1], int(out[-1] + values[-1])
            columns = [batch.column(c) for c in batch.schema.names if c != "_part"]
            names = [c for c in batch.schema.names if c != "_part"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out)], names=[*names, name])

    schema = laid.withColumn(name, F.lit(0).cast("long")).schema
    return placed.mapInArrow(add, schema)


def _summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = first = last = None
    total = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column("g").to_numpy(zero_copy_only=False)
        values = batch.column("v").to_numpy(zero_copy_only=False)
        if first is None:
            part, first = batch.column("_part")[0].as_py(), groups[0]
        total = int(values[groups == groups[-1]].sum()) + (total if groups[-1] == last else 0)
        last = groups[-1]
    if first is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([first]), pa.array([last]), pa.array([total], pa.int64())],
            names=["part", "first", "last", "total"],
        )
