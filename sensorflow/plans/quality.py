"""Archive quality jobs: copies, retries, gaps, bad bytes, schema drift, per-partition health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.functions.time import utc_instant
from sensorflow.operators import archive as A
from sensorflow.operators import decode as D
from sensorflow.operators import windows as W
from sensorflow.operators.running import running_aggregates
from sensorflow.plans import stages
from sensorflow.plans.readings import WINDOW_COLUMNS
from sensorflow.plans.stages import DEFAULT
from sensorflow.settings import JobSettings
from sensorflow.sources.topic import partitioned_records, topic_rows


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records archived more than once, and whether the copies are identical."""
    return A.duplicate_deliveries(partitioned_records(stages.archive(spark, tables_dir), None))


def producer_retry_duplicates(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Readings that a producer retry wrote again at the next offset."""
    return A.producer_retry_duplicates(stages.records(spark, tables_dir, s))


def deduplicated_window_average(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Window averages with producer retry copies removed before decoding."""
    kept = A.without_retry_copies(stages.records(spark, tables_dir, s))
    bound = D.payload_decode(D.record_decode(kept))
    keyed = D.keyed_readings(D.temperature_projection(bound))
    judged = W.judge_lateness(W.tumbling_assign(keyed, s.window_minutes), s.grace_minutes)
    return W.with_average(W.window_sum_count(W.accepted_readings(judged))).select(*WINDOW_COLUMNS)


def offset_gaps(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return A.offset_gaps(stages.all_records(spark, tables_dir, s).select("topic", "partition", "offset", "offset_block"))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: rows, records, offset and time ranges, keyless and tombstones."""
    return A.topic_partition_summary(stages.archive(spark, tables_dir))


def invalid_utf8_records(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Records whose key or value bytes are not valid UTF-8."""
    return A.invalid_utf8_records(topic_rows(stages.archive(spark, tables_dir), None, s.offsets_per_block))


def unknown_field_census(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Unexpected payload field names and how often they appear."""
    # A payload object with a name other than the two fields is rejected as
    # unknown_field (that test comes before the value checks), so the census
    # needs only those records.
    return A.unknown_field_census(stages.with_reason(spark, tables_dir, "unknown_field", s))


def reject_reason_counts(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Rejected payloads per partition, reason and hour."""
    return A.reject_reason_counts(D.rejects(stages.rejected(spark, tables_dir, s)))


def key_partition_spread(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Keys whose records land in more than one partition."""
    return A.key_partition_spread(D.record_decode(stages.records(spark, tables_dir, s)))


def key_volume_top(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The ten keys with the most records and their share."""
    return A.key_volume_top(D.record_decode(stages.records(spark, tables_dir, s)))


def clock_jump_records(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Readings with a reset clock or far ahead of their partition's earlier readings."""
    keyed = stages.keyed(spark, tables_dir, s)
    prior = running_aggregates(keyed, ["partition"], [("prior_time", "max", "event_time")], inclusive=False)
    return A.clock_jump_records(prior, utc_instant("2000-01-01 00:00:00"))


def partition_health(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per partition: records, rejects, keyless, late, accepted and out-of-order readings."""
    bound = stages.bound(spark, tables_dir, s)
    keyed = D.keyed_readings(D.temperature_projection(bound))
    judged = W.judge_lateness(W.tumbling_assign(keyed, s.window_minutes), s.grace_minutes)
    return A.partition_health(bound, judged)

