"""Comparing the rows that share a bucket, without a group per bucket.

Candidate search ends in buckets: rows with the same key may be near each
other.  Most buckets hold a row or two and a few hold very many, so neither a
Python call per bucket nor a task per bucket works.  Here rows are partitioned
and sorted by bucket, tasks stream through whole runs of equal keys with
numpy, and a bucket above a size limit is cut into blocks whose pairs of blocks
are separate runs, so a task never holds more than two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.joins import broadcast_if_small
from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

RUN = ["bucket", "block_a", "block_b"]


def into_runs(rows: DataFrame, limit: int = 8192) -> DataFrame:
    """Partition and sort ``rows`` (``bucket``, ``node``, ...) into runs.

    Adds ``block`` (the row's block of its bucket) and ``block_a <= block_b``
    (the pair of blocks a run compares).  Buckets of up to ``limit`` rows are
    one run.
    """
    hot = materialize(
        rows.groupBy("bucket").count().where(F.col("count") > limit)
        .select("bucket", F.ceil(F.col("count") / limit).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        rows.join(broadcast_if_small(hot), "bucket", "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .drop("blocks", "other")
        .repartition(*RUN)
        .sortWithinPartitions(*RUN)
    )


def whole_runs(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup a partition's sorted batches so that no run is cut in two."""
    held: pd.DataFrame | None = None
    for frame in frames:
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        if frame.empty:
            continue
        keys = frame[RUN].to_numpy()
        start = len(frame) - int((keys == keys[-1]).all(axis=1).sum())
        if start:
            yield frame.iloc[:start].reset_index(drop=True)
        held = frame.iloc[start:]
    if held is not None and len(held):
        yield held.reset_index(drop=True)


def run_ends(frame: pd.DataFrame) -> np.ndarray:
    """For each row, the position after the last row of its run."""
    keys = frame[RUN].to_numpy()
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    return np.repeat(np.r_[starts[1:], len(frame)], np.diff(np.r_[starts, len(frame)]))


def pairs_in_runs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same run, one distance between rows at a time."""
    left, distance = np.arange(len(ends)), 1
    while (left := left[ends[left] - left > distance]).size:
        yield left, left + distance
        distance += 1


def compared_here(frame: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether a run of two blocks is the one that compares these rows: rows of
    one block meet in every run of that block and are compared in its own."""
    block = frame["block"].to_numpy()
    own = (frame["block_a"] == frame["block_b"]).to_numpy()
    return own[left] | (block[left] != block[right])


class Forest:
    """Connected rows of one batch; keeps the links that joined two trees."""

    def __init__(self, rows: int) -> None:
        self.root = np.arange(rows)
        self.links: list[tuple[int, int]] = []

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.root[left] != self.root[right]

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self.root
        apart = self.apart(left, right)
        if not apart.any():
            return
        for i, j in zip(left[apart].tolist(), right[apart].tolist(), strict=True):
            a, b = i, j
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                self.links.append((i, j))
        while (up := root[root]).tolist() != root.tolist():
            root = up
        self.root = root

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        links = np.array(self.links, dtype=np.int64).reshape(-1, 2)
        return links[:, 0], links[:, 1]
