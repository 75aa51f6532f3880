"""Job parameters and session helpers shared by batch and streaming jobs."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Defaults of the averaging job: a one-minute tumbling window, one minute of
# grace for late readings, and an alert when the truncated average is above 23.
DEFAULT_TOPIC = "temperatures"
DEFAULT_WINDOW_MINUTES = 1
DEFAULT_GRACE_MINUTES = 1
DEFAULT_THRESHOLD = 23

# Offsets per block when running maxima and sums are computed in parallel
# inside one topic partition.  A block bounds the work of one window task, so
# a partition holding most of the topic still spreads over many tasks.
DEFAULT_OFFSETS_PER_BLOCK = 1 << 14

MICROS_PER_MINUTE = 60_000_000


@dataclass(frozen=True)
class JobSettings:
    """Parameters of one run of the averaging job."""

    topic: str = DEFAULT_TOPIC
    window_minutes: int = DEFAULT_WINDOW_MINUTES
    grace_minutes: int = DEFAULT_GRACE_MINUTES
    threshold: int = DEFAULT_THRESHOLD
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK

    @property
    def window_micros(self) -> int:
        return int(self.window_minutes * MICROS_PER_MINUTE)

    @property
    def grace_micros(self) -> int:
        return int(self.grace_minutes * MICROS_PER_MINUTE)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and intermediate tables go below it, so that they
    survive the loss of any executor.  A local session without the setting
    (such as a test) is given a fresh folder under the system temporary
    directory; on a cluster the setting is required.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor and the driver share")
    import tempfile

    local = tempfile.mkdtemp(prefix="sensorflow-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Iterative algorithms read their input many times; without this, every
    iteration would recompute the whole job that produced it, and a lost
    executor would do so again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
