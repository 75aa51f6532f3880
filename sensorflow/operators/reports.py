"""Reports built on the window averages and the update stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.arithmetic import truncated_average
from sensorflow.functions.time import micros_between, utc_hour
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.operators.running import running_aggregates
from sensorflow.settings import DEFAULT_GRACE_MINUTES, DEFAULT_THRESHOLD, MICROS_PER_MINUTE, materialize
from sensorflow.sources.topic import with_offset_block

UPDATE_GROUP = ["partition", "key", "window_start"]


def hourly_rollup(windows: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Minute windows rolled up per key and UTC hour, with the same truncated average."""
    return (
        windows.withColumn("hour_start", utc_hour("window_start"))
        .groupBy("key", "hour_start")
        .agg(
            F.sum("temp_sum").alias("temp_sum"),
            F.sum("temp_count").alias("temp_count"),
            F.count(F.lit(1)).alias("windows"),
            F.count(F.when(F.col("avg_temperature") > F.lit(threshold), 1)).alias("alert_windows"),
        )
        .withColumn("avg_temperature", truncated_average("temp_sum", "temp_count"))
        .select("key", "hour_start", "temp_sum", "temp_count", "avg_temperature", "windows", "alert_windows")
    )


def alert_episodes(alerting: DataFrame) -> DataFrame:
    """Consecutive alerting windows of a key merged into episodes (gaps and islands)."""
    ordered = Window.partitionBy("key").orderBy("window_start")
    flagged = alerting.withColumn(
        "_new", F.coalesce(F.lag("window_end").over(ordered) != F.col("window_start"), F.lit(True)).cast("int")
    ).withColumn("_episode", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return flagged.groupBy("key", "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("avg_temperature").alias("peak_avg"),
        F.sum("temp_count").alias("readings"),
    ).drop("_episode")


def sensor_gaps(windows: DataFrame, since: Column, min_gap_minutes: int = 5) -> DataFrame:
    """Stretches of ``min_gap_minutes`` or more without a window between a key's windows."""
    ordered = Window.partitionBy("key").orderBy("window_start")
    recent = windows.where(F.col("window_start") >= since)
    pairs = recent.select(
        "key",
        F.lag("window_end").over(ordered).alias("gap_start"),
        F.col("window_start").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    gap = micros_between("gap_end", "gap_start")
    return pairs.where(gap >= F.lit(min_gap_minutes * MICROS_PER_MINUTE)).select(
        "key",
        "gap_start",
        "gap_end",
        F.call_function("div", gap, F.lit(MICROS_PER_MINUTE)).alias("missing_minutes"),
    )


def key_alert_summary(judged: DataFrame, windows: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per key: accepted and late readings, windows, alerting windows, first and last alert."""
    readings = judged.groupBy("key").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("late"),
    )
    alert = F.col("avg_temperature") > F.lit(threshold)
    per_key = windows.groupBy("key").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(alert, 1)).alias("alert_windows"),
        F.min(F.when(alert, F.col("window_start"))).alias("first_alert"),
        F.max(F.when(alert, F.col("window_start"))).alias("last_alert"),
    )
    return readings.join(per_key, "key", "left").select(
        "key",
        "accepted",
        "late",
        F.coalesce("windows", F.lit(0)).alias("windows"),
        F.coalesce("alert_windows", F.lit(0)).alias("alert_windows"),
        "first_alert",
        "last_alert",
    )


def threshold_sweep(spark: SparkSession, windows: DataFrame, low: int = 18, high: int = 28) -> DataFrame:
    """Alerting windows and keys at every integer threshold from ``low`` to ``high``."""
    candidates = F.filter(F.sequence(F.lit(low), F.lit(high)), lambda t: F.col("avg_temperature") > t)
    hits = (
        windows.select("key", F.explode(candidates).alias("threshold"))
        .groupBy("threshold")
        .agg(F.count(F.lit(1)).alias("alert_windows"), F.count_distinct("key").alias("alert_keys"))
    )
    levels = spark.range(low, high + 1).select(F.col("id").cast("int").alias("threshold"))
    return levels.join(hits, "threshold", "left").select(
        "threshold",
        F.coalesce("alert_windows", F.lit(0)).alias("alert_windows"),
        F.coalesce("alert_keys", F.lit(0)).alias("alert_keys"),
    )


def grace_sensitivity(
    judged: DataFrame, graces_minutes: tuple[int, ...] = (0, 1, 2, 5), threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Readings accepted and late, windows and alerting windows at several graces.

    Stream time does not depend on the grace, so it is computed once; each
    reading is then judged against every grace.
    """
    behind = micros_between("stream_time", "window_end")
    graces = F.array(*[F.lit(int(g)) for g in graces_minutes])
    per_grace = judged.select(
        "key", "window_start", "temperature", behind.alias("_behind"), F.explode(graces).alias("grace_minutes")
    ).withColumn("_ok", F.col("grace_minutes").cast("bigint") * F.lit(MICROS_PER_MINUTE) > F.col("_behind"))
    counts = per_grace.groupBy("grace_minutes").agg(
        F.count(F.when(F.col("_ok"), 1)).alias("accepted"),
        F.count(F.when(~F.col("_ok"), 1)).alias("late"),
    )
    windows = (
        per_grace.where("_ok")
        .groupBy("grace_minutes", "key", "window_start")
        .agg(F.sum(F.col("temperature").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("c"))
        .withColumn("_avg", truncated_average("s", "c"))
        .groupBy("grace_minutes")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count(F.when(F.col("_avg") > F.lit(threshold), 1)).alias("alert_windows"),
        )
    )
    return counts.join(windows, "grace_minutes", "left").select(
        F.col("grace_minutes").cast("int").alias("grace_minutes"),
        "accepted",
        "late",
        F.coalesce("windows", F.lit(0)).alias("windows"),
        F.coalesce("alert_windows", F.lit(0)).alias("alert_windows"),
    )


def repeated_alerts(alerts: DataFrame) -> DataFrame:
    """Windows that alerted more than once in the update stream."""
    return (
        alerts.groupBy(*UPDATE_GROUP)
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("alert_count") >= 2)
    )


def retracted_alerts(updates: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Windows that alerted at least once but whose final average is at or below the threshold.

    The final average is the update with the highest offset, so one grouped
    pass over the updates gives both the alerts and the final value.
    """
    alert = F.col("avg_temperature") > F.lit(threshold)
    per_window = updates.groupBy(*UPDATE_GROUP).agg(
        F.count(F.when(alert, 1)).alias("alert_count"),
        F.max(F.when(alert, F.col("avg_temperature"))).alias("max_alert_avg"),
        F.max_by("avg_temperature", "offset").alias("final_avg"),
    )
    return per_window.where(
        (F.col("alert_count") > 0) & (F.col("final_avg") <= F.lit(float(threshold)))
    ).select(*UPDATE_GROUP, "alert_count", "max_alert_avg", "final_avg")


def final_stream_times(judged: DataFrame) -> DataFrame:
    """Each partition's final stream time: the largest event time of its keyed readings."""
    return judged.groupBy("partition").agg(F.max("stream_time").alias("final_stream_time"))


def closed_windows(
    partition_windows: DataFrame,
    stream_ends: DataFrame,
    grace_minutes: float = DEFAULT_GRACE_MINUTES,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per-partition windows that have closed by the end of the input, each once, with alert."""
    grace = F.lit(int(grace_minutes * MICROS_PER_MINUTE))
    closed = F.unix_micros("window_end") + grace <= F.unix_micros("final_stream_time")
    return (
        partition_windows.join(broadcast_if_small(stream_ends), "partition")
        .where(closed)
        .select(
            "partition",
            "key",
            "window_start",
            "window_end",
            "temp_sum",
            "temp_count",
            "avg_temperature",
            (F.col("avg_temperature") > F.lit(threshold)).alias("alert"),
        )
    )


def _whole_minute(micros: Column) -> Column:
    """Minutes since the epoch, rounded down for times before it too."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)), F.lit(MICROS_PER_MINUTE))


def peak_open_windows(accepted: DataFrame, grace_minutes: int = DEFAULT_GRACE_MINUTES) -> DataFrame:
    """The most windows open at once in each partition, and the first offset where it happens.

    A window opens at its first accepted reading and closes at the first
    accepted reading of its partition whose stream time reaches
    ``window_end + grace``.  Stream time never decreases with the offset, and
    window ends and grace are whole minutes, so that closing reading is the
    first one in the earliest stream-time minute at or after the closing
    time.  Windows are therefore counted by closing minute before the closing
    offsets are looked up, in a table with a row per partition and minute.  A
    running sum of openings and closings over offset blocks then gives the
    number of open windows.
    """
    grace = int(grace_minutes * MICROS_PER_MINUTE)
    opens = accepted.groupBy(*UPDATE_GROUP).agg(
        F.min("offset").alias("open_offset"), F.first("window_end").alias("window_end")
    )
    close_minute = _whole_minute(F.unix_micros("window_end") + F.lit(grace))
    closing = opens.groupBy("partition", close_minute.alias("minute")).agg(F.count(F.lit(1)).alias("windows"))
    minute = _whole_minute(F.unix_micros("stream_time"))
    minutes = accepted.groupBy("partition", minute.alias("minute")).agg(F.min("offset").alias("first_offset"))
    # Stream time never decreases, so the earliest minute at or after a closing
    # minute is the one with the smallest first offset.
    later = Window.partitionBy("partition").orderBy(F.col("minute").desc())
    later = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_minute = closing.join(minutes, ["partition", "minute"], "full")
    closes = (
        by_minute.withColumn("offset", F.min("first_offset").over(later))
        .where(F.col("windows").isNotNull() & F.col("offset").isNotNull())
        .select("partition", "offset", (-F.col("windows")).alias("delta"))
    )
    events = (
        opens.select("partition", F.col("open_offset").alias("offset"), F.lit(1).cast("bigint").alias("delta"))
        .unionByName(closes)
        .groupBy("partition", "offset")
        .agg(F.sum("delta").alias("delta"))
    )
    # The running sum reads the events twice; they are few and dear to compute.
    counted = running_aggregates(materialize(with_offset_block(events)), ["partition"], [("open", "sum", "delta")])
    return counted.groupBy("partition").agg(
        F.max("open").alias("peak_open"),
        F.min_by("offset", F.struct(-F.col("open"), F.col("offset"))).alias("peak_offset"),
    )


def alert_transitions(windows: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per key, the windows whose alert state differs from the key's previous window.

    ``onset``: the window alerts and the previous one did not (or there is
    none); ``recovery``: it does not alert and the previous one did.  These are
    the events an on-call rota pages on, instead of one alert per minute.
    """
    ordered = Window.partitionBy("key").orderBy("window_start")
    alert = F.col("avg_temperature") > F.lit(threshold)
    flagged = windows.select(
        "key",
        "window_start",
        "avg_temperature",
        alert.alias("alert"),
        F.lag("window_start").over(ordered).alias("previous_window_start"),
        F.lag(alert).over(ordered).alias("_was"),
    )
    changed = F.col("alert") != F.coalesce(F.col("_was"), F.lit(False))
    return flagged.where(changed).select(
        "key",
        "window_start",
        "avg_temperature",
        "alert",
        "previous_window_start",
        F.when(F.col("alert"), F.lit("onset")).otherwise(F.lit("recovery")).alias("transition"),
    )


def late_delay_histogram(late: DataFrame) -> DataFrame:
    """Late readings per partition by whole minutes behind stream time."""
    minutes = F.call_function("div", F.col("behind_ms"), F.lit(60_000))
    return late.groupBy("partition", minutes.alias("minutes_behind")).agg(F.count(F.lit(1)).alias("late"))

