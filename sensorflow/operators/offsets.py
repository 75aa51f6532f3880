"""Consumer positions, broker log ranges and the archive measured against them.

Commits and snapshots are small next to the topic, but they grow with it, so
everything here is grouped and windowed per topic partition rather than
collected.  "Latest" always means by time, then by the larger offset, so a
rewind that happens later wins over an earlier, higher commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.text import utf8_text
from sensorflow.functions.time import micros_between
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.sources.topic import OFFSET_BLOCK

PARTITION_KEY = ["topic", "partition"]
GROUP_KEY = ["group_id", "topic", "partition"]


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Commits with identical repeated rows counted once."""
    return commits.distinct()


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per group and partition: the latest commit (by time, then offset, then
    metadata with NULL lowest) and the number of distinct commits."""
    latest = F.max(F.struct("commit_time", "committed_offset", "metadata")).alias("_latest")
    return (
        distinct_commits(commits)
        .groupBy(*GROUP_KEY)
        .agg(latest, F.count(F.lit(1)).alias("commits"))
        .select(
            *GROUP_KEY,
            F.col("_latest.committed_offset").alias("committed_offset"),
            F.col("_latest.commit_time").alias("commit_time"),
            F.col("_latest.metadata").alias("metadata"),
            "commits",
        )
    )


def group_positions(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """The committed position of one group in each partition of one topic."""
    mine = commits.where((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic)))
    return mine.groupBy("partition").agg(
        F.max(F.struct("commit_time", "committed_offset"))["committed_offset"].alias("position")
    )


def latest_log_ends(snapshots: DataFrame) -> DataFrame:
    """Per partition: the latest snapshot that knows the log end (leader elections leave it NULL)."""
    known = snapshots.where(F.col("log_end_offset").isNotNull())
    latest = F.max(F.struct("snapshot_time", "log_end_offset", "log_start_offset")).alias("_s")
    return known.groupBy(*PARTITION_KEY).agg(latest).select(
        *PARTITION_KEY,
        F.col("_s.snapshot_time").alias("snapshot_time"),
        F.col("_s.log_start_offset").alias("log_start_offset"),
        F.col("_s.log_end_offset").alias("log_end_offset"),
    )


def consumer_lag(commits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How far each group's latest commit trails the broker's latest known log end."""
    positions = latest_commits(commits).select(*GROUP_KEY, "committed_offset")
    ends = latest_log_ends(snapshots).select(*PARTITION_KEY, "log_end_offset")
    return positions.join(ends, PARTITION_KEY, "left").select(
        *GROUP_KEY,
        "committed_offset",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, with how much is re-read."""
    ordered = Window.partitionBy(*GROUP_KEY).orderBy("commit_time", "committed_offset")
    distinct = commits.select(*GROUP_KEY, "commit_time", "committed_offset").distinct()
    with_prev = distinct.withColumn("previous_offset", F.lag("committed_offset").over(ordered))
    return with_prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        *GROUP_KEY,
        "commit_time",
        "committed_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("reread"),
    )


def lag_over_time(commits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each snapshot matched, per group, to the group's latest commit at or before it.

    An as-of join written as a union and a running ``last``: per group and
    partition, commits and snapshots are ordered by time with commits first at
    equal times, and each snapshot takes the last commit offset seen so far.
    """
    distinct = commits.select(*GROUP_KEY, "commit_time", "committed_offset").distinct()
    groups = distinct.select(*GROUP_KEY).distinct()
    snaps = snapshots.select(*PARTITION_KEY, "snapshot_time", "log_end_offset").join(groups, PARTITION_KEY)
    events = distinct.select(
        *GROUP_KEY,
        F.col("commit_time").alias("time"),
        F.lit(0).alias("kind"),
        "committed_offset",
        F.lit(None).cast("bigint").alias("log_end_offset"),
    ).unionByName(
        snaps.select(
            *GROUP_KEY,
            F.col("snapshot_time").alias("time"),
            F.lit(1).alias("kind"),
            F.lit(None).cast("bigint").alias("committed_offset"),
            "log_end_offset",
        )
    )
    upto = (
        Window.partitionBy(*GROUP_KEY)
        .orderBy("time", "kind", "committed_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = events.withColumn("_position", F.last("committed_offset", ignorenulls=True).over(upto))
    return matched.where((F.col("kind") == 1) & F.col("_position").isNotNull()).select(
        *GROUP_KEY,
        F.col("time").alias("snapshot_time"),
        "log_end_offset",
        F.col("_position").alias("committed_offset"),
        (F.col("log_end_offset") - F.col("_position")).alias("lag"),
    )


def partition_write_rate(snapshots: DataFrame) -> DataFrame:
    """Records written per second to each partition between consecutive snapshots."""
    known = snapshots.where(F.col("log_end_offset").isNotNull())
    ordered = Window.partitionBy(*PARTITION_KEY).orderBy("snapshot_time")
    pairs = known.select(
        *PARTITION_KEY,
        F.col("snapshot_time").alias("from_time"),
        F.lead("snapshot_time").over(ordered).alias("to_time"),
        "log_end_offset",
        F.lead("log_end_offset").over(ordered).alias("_next_end"),
    ).where(F.col("to_time").isNotNull())
    seconds = micros_between("to_time", "from_time") / F.lit(1_000_000.0)
    written = F.col("_next_end") - F.col("log_end_offset")
    return pairs.select(
        *PARTITION_KEY,
        "from_time",
        "to_time",
        written.alias("written"),
        seconds.alias("seconds"),
        F.try_divide(written.cast("double"), seconds).alias("rate"),
    )


def archive_completeness(record_offsets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per partition: offsets the broker holds that the archive lacks, and archive
    offsets beyond the broker's latest known log end.

    ``record_offsets`` holds distinct (topic, partition, offset).  The
    per-partition log range is one row per partition and is joined to the
    offsets, which are then counted with partial aggregation.
    """
    ranges = latest_log_ends(snapshots).select(*PARTITION_KEY, "log_start_offset", "log_end_offset")
    joined = record_offsets.select(*PARTITION_KEY, "offset").join(broadcast_if_small(ranges), PARTITION_KEY)
    inside = (F.col("offset") >= F.col("log_start_offset")) & (F.col("offset") < F.col("log_end_offset"))
    counts = joined.groupBy(*PARTITION_KEY).agg(
        F.count(F.when(inside, 1)).alias("archived"),
        F.count(F.when(F.col("offset") >= F.col("log_end_offset"), 1)).alias("beyond"),
    )
    return ranges.join(counts, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        "log_start_offset",
        "log_end_offset",
        F.coalesce("archived", F.lit(0)).alias("archived"),
        (F.col("log_end_offset") - F.col("log_start_offset") - F.coalesce("archived", F.lit(0))).alias("missing"),
        F.coalesce("beyond", F.lit(0)).alias("beyond"),
    )


def commits_behind_retention(commits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Commits pointing below the log start of the latest snapshot at or before them."""
    distinct = commits.select(*GROUP_KEY, "commit_time", "committed_offset").distinct()
    events = distinct.select(
        *PARTITION_KEY,
        "group_id",
        F.col("commit_time").alias("time"),
        F.lit(1).alias("kind"),
        "committed_offset",
        F.lit(None).cast("bigint").alias("log_start_offset"),
    ).unionByName(
        snapshots.select(
            *PARTITION_KEY,
            F.lit(None).cast("string").alias("group_id"),
            F.col("snapshot_time").alias("time"),
            F.lit(0).alias("kind"),
            F.lit(None).cast("bigint").alias("committed_offset"),
            "log_start_offset",
        )
    )
    upto = (
        Window.partitionBy(*PARTITION_KEY)
        .orderBy("time", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = events.withColumn("_start", F.last("log_start_offset", ignorenulls=True).over(upto))
    return matched.where(
        (F.col("kind") == 1) & (F.col("committed_offset") < F.col("_start"))
    ).select(
        "group_id",
        *PARTITION_KEY,
        F.col("time").alias("commit_time"),
        "committed_offset",
        F.col("_start").alias("log_start_offset"),
        (F.col("_start") - F.col("committed_offset")).alias("skipped"),
    )


def backlog(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's committed position (all records of
    partitions without a commit).

    ``rows`` are raw topic rows with their offset block.  The position test
    runs before the shuffle against the broadcast positions, so only the
    backlog itself is moved and de-duplicated.
    """
    joined = rows.join(broadcast_if_small(positions), "partition", "left")
    pending = joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
    distinct = pending.repartition("partition", OFFSET_BLOCK).dropDuplicates(["partition", OFFSET_BLOCK, "offset"])
    return distinct.select(
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "timestamp",
    )
