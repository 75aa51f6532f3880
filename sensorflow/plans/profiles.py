"""Run profiles: validate them, and run the averaging job once per profile."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.arithmetic import truncated_average
from sensorflow.functions.time import micros_between, window_bounds
from sensorflow.operators import decode as D
from sensorflow.operators import windows as W
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.plans import stages
from sensorflow.plans.stages import DEFAULT
from sensorflow.settings import MICROS_PER_MINUTE, JobSettings, scratch_folder
from sensorflow.sources.topic import SECURITY_PROTOCOLS, kafka_options, read_kafka, topic_rows
from sensorflow.streaming import jobs
from sensorflow.streaming.replay import land_slices, landing_glob


def _trimmed(column: str) -> Column:
    """Text without the white space around it, tabs and line ends included."""
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def profile_problems(profiles: DataFrame) -> DataFrame:
    """Per profile: the normalised protocol and the first problem, NULL when usable."""
    protocol = F.upper(_trimmed("security_protocol"))
    no_store = F.col("truststore_location").isNull() | (_trimmed("truststore_location") == F.lit(""))
    problem = (
        F.when(~protocol.isin(*SECURITY_PROTOCOLS), F.lit("unknown_protocol"))
        .when((protocol == F.lit("SSL")) & no_store, F.lit("missing_truststore"))
        .when(F.col("window_minutes") < 1, F.lit("bad_window"))
        .when(F.col("grace_minutes") < 0, F.lit("bad_grace"))
    )
    return profiles.select("profile", protocol.alias("protocol"), problem.alias("problem"))


def profile_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every stored run profile before a job uses it."""
    return profile_problems(stages.stream_profiles(spark, tables_dir))


# Environment variable holding the password of the profiles' trust stores.
TRUSTSTORE_PASSWORD = "TRUSTSTORE_PASSWORD"
# Environment variables with the login of profiles that use SASL.
SASL_USERNAME, SASL_PASSWORD, SASL_MECHANISM = "SASL_USERNAME", "SASL_PASSWORD", "SASL_MECHANISM"


# Profiles whose streams run at the same time, and the offsets of a partition that
# each of them takes in at once at most.
STREAMS_AT_ONCE = 4
REPLAY_OFFSETS = 1 << 22


@dataclass(frozen=True)
class ProfileRun:
    """What a job needs to run as one profile.  Options may hold a password, so they are not shown."""

    settings: JobSettings
    source_options: dict[str, str] = field(repr=False)


def usable_run(row: Row) -> ProfileRun:
    """Settings and source options of a profile row with its ``problem``; refuses one that has a problem."""
    if row["problem"] is not None:
        raise ValueError(f"profile {row['profile']!r} cannot be used: {row['problem']}")
    settings = JobSettings(row["topic"], row["window_minutes"], row["grace_minutes"], row["threshold"])
    options = kafka_options(
        row["bootstrap_servers"],
        row["topic"],
        row["protocol"],
        row["truststore_location"],
        os.environ.get(TRUSTSTORE_PASSWORD),
        os.environ.get(SASL_USERNAME),
        os.environ.get(SASL_PASSWORD),
        os.environ.get(SASL_MECHANISM, "PLAIN"),
        extra={"groupIdPrefix": row["application_id"]},
    )
    return ProfileRun(settings, options)


def _checked_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = stages.stream_profiles(spark, tables_dir)
    return profiles.join(profile_problems(profiles), "profile")


def require_usable_profile(spark: SparkSession, tables_dir: str, profile: str) -> ProfileRun:
    """How to run one stored profile; refuses a profile that is missing or has a problem."""
    rows = _checked_profiles(spark, tables_dir).where(F.col("profile") == F.lit(profile)).take(2)
    if len(rows) != 1:
        raise ValueError(f"no single profile named {profile!r}")
    return usable_run(rows[0])


def start_profile(spark: SparkSession, tables_dir: str, profile: str, root: str, stream: DataFrame | None = None, available_now: bool = False):
    """Start the averaging and alert stream of a stored profile, with its own checkpoint below ``root``.

    It reads the profile's brokers, or ``stream`` in their place.
    """
    run = require_usable_profile(spark, tables_dir, profile)
    return _start(spark, run, root, read_kafka(spark, run.source_options) if stream is None else stream, available_now)


def _start(spark: SparkSession, run: ProfileRun, root: str, stream: DataFrame, available_now: bool):
    s = run.settings
    return jobs.run_fan_out(
        spark, stream, f"{root}/checkpoint", root, s.threshold, s.window_minutes, s.grace_minutes, available_now, s.topic
    )


def profile_stream_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the averaging stream of every stored profile over the archived topic; report what each produced.

    Profiles with a problem are refused before anything starts.  The others
    share one replay of the archive, decoded once, and have their own sinks and
    checkpoint.
    """
    rows = _checked_profiles(spark, tables_dir).orderBy("profile").collect()
    usable = [(row["profile"], usable_run(row)) for row in rows if row["problem"] is None]
    root = scratch_folder(spark, "profile-runs")
    landing = f"{root}/landing"

    def run_one(number: int) -> None:
        stream = jobs.decoded_topic_stream(spark, landing_glob(landing))
        _start(spark, usable[number][1], f"{root}/{number}", stream, available_now=True)

    topics = {run.settings.topic for _, run in usable}
    records = stages.archive(spark, tables_dir).where(F.col("topic").isin(*topics))
    with ThreadPoolExecutor(STREAMS_AT_ONCE) as pool:
        land_slices(
            records, landing, after_each=lambda: list(pool.map(run_one, range(len(usable)))),
            max_offsets=REPLAY_OFFSETS, prepare=jobs.decode_slices,
        )
    schema = "profile STRING, windows BIGINT, alert_windows BIGINT"
    counts = spark.createDataFrame([], schema)
    for number, (profile, run) in enumerate(usable):
        windows = jobs.latest_updates(spark, f"{root}/{number}/averages", run.settings.window_minutes)
        alerts = F.count(F.when(F.col("avg_temperature") > run.settings.threshold, 1))
        counts = counts.unionByName(
            windows.agg(F.count(F.lit(1)).alias("windows"), alerts.alias("alert_windows")).withColumn("profile", F.lit(profile))
        )
    status = F.when(F.col("problem").isNull(), "finished").otherwise("refused")
    return (
        profile_validation(spark, tables_dir)
        .join(counts, "profile", "left")
        .select("profile", "protocol", status.alias("status"), "problem", "windows", "alert_windows")
    )


def profile_window_averages(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The averaging job once per stored profile, with its own window, grace and threshold.

    The archive is read once for the topics of all profiles.  Stream time does
    not depend on the profile, so it is computed once per topic and partition;
    each reading is then windowed and judged under every profile of its topic.
    """
    profiles = stages.stream_profiles(spark, tables_dir).select(
        "profile", "topic", "window_minutes", "grace_minutes", "threshold"
    )
    rows = topic_rows(stages.archive(spark, tables_dir), None, s.offsets_per_block)
    rows = rows.join(broadcast_if_small(profiles.select("topic").distinct()), "topic", "left_semi")
    # Partitions of different topics share numbers, so the topic is part of theirs here.
    numbered = rows.withColumn("partition", F.struct("topic", "partition"))
    timed = W.with_stream_time(D.keyed_readings(D.temperature_projection(D.bind_records(numbered))))
    joined = timed.withColumn("topic", F.col("partition.topic")).join(broadcast_if_small(profiles), "topic")
    size = F.col("window_minutes").cast("bigint") * F.lit(MICROS_PER_MINUTE)
    start, end = window_bounds("event_time", size)
    windowed = joined.withColumn("window_start", start).withColumn("window_end", end)
    grace = F.col("grace_minutes").cast("bigint") * F.lit(MICROS_PER_MINUTE)
    accepted = windowed.where(micros_between("window_end", "stream_time") > -grace)
    sums = accepted.groupBy("profile", "threshold", "key", "window_start", "window_end").agg(
        F.sum(F.col("temperature").cast("bigint")).alias("temp_sum"), F.count(F.lit(1)).alias("temp_count")
    )
    avg = truncated_average("temp_sum", "temp_count")
    return sums.select(
        "profile",
        "key",
        "window_start",
        "window_end",
        "temp_sum",
        "temp_count",
        avg.alias("avg_temperature"),
        (avg > F.col("threshold")).alias("alert"),
    )

