"""What an operations team asks about sensors, devices and places.

Firmware that sends bad data, alerts to correct after late readings, the damage
of a restart, silent sensors and their devices, current states, heat per place,
and averages unusual for a sensor's time of day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.arithmetic import truncated_average
from sensorflow.functions.text import utf8_text
from sensorflow.functions.time import floor_to_micros, micros_between, utc_date
from sensorflow.settings import DEFAULT_OFFSETS_PER_BLOCK, DEFAULT_THRESHOLD, MICROS_PER_MINUTE
from sensorflow.sources.topic import OFFSET_BLOCK, offset_block

FIRMWARE_HEADER = "fw"


def firmware_version() -> Column:
    """The record's first firmware header as text; NULL without headers or value."""
    return utf8_text(F.get(F.filter("headers", lambda h: h["key"] == FIRMWARE_HEADER), 0)["value"])


def firmware_quality(bound: DataFrame, late: DataFrame) -> DataFrame:
    """Per ``firmware``: records, sensors, rejected and late records, and their share.

    Both inputs carry ``firmware``; they are counted per firmware and key first,
    so that distinct sensors cost one row each.
    """
    counted = bound.groupBy("firmware", "key").agg(F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"))
    delayed = late.groupBy("firmware", "key").agg(F.count(F.lit(1)).alias("late"))
    return (
        counted.unionByName(delayed, allowMissingColumns=True)
        .groupBy("firmware")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("key").alias("sensors"),
            F.sum("rejected").alias("rejected"),
            F.coalesce(F.sum("late"), F.lit(0)).alias("late"),
        )
        .withColumn("bad_share", (F.col("rejected") + F.col("late")) / F.col("records"))
    )


def late_alert_corrections(judged: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Windows whose alert state changes once their late readings are counted."""
    temperature = F.col("temperature").cast("bigint")
    sums = judged.groupBy("key", "window_start").agg(
        F.sum(temperature).alias("full_sum"),
        F.count(F.lit(1)).alias("full_count"),
        F.sum(F.when(F.col("accepted"), temperature)).alias("reported_sum"),
        F.count(F.when(F.col("accepted"), 1)).alias("reported_count"),
    )
    reported = F.when(F.col("reported_count") > 0, truncated_average("reported_sum", "reported_count"))
    averages = sums.withColumn("reported_avg", reported).withColumn("full_avg", truncated_average("full_sum", "full_count"))
    was = F.coalesce(F.col("reported_avg") > threshold, F.lit(False))
    return averages.where(was != (F.col("full_avg") > threshold)).select(
        "key",
        "window_start",
        F.when(was, "withdraw").otherwise("raise").alias("correction"),
        "reported_avg",
        "full_avg",
        (F.col("full_count") - F.col("reported_count")).alias("late_readings"),
    )


def restart_double_counts(
    accepted: DataFrame,
    rewinds: DataFrame,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Windows distorted by readings that a restarted consumer counts again.

    Each of ``rewinds`` reads the offsets from ``committed_offset`` up to
    ``previous_offset`` again.  A rewind is cut into the offset blocks it
    touches, so it meets the readings block by block and a busy partition
    stays spread over many tasks.
    """
    first, last = (offset_block(o, offsets_per_block) for o in (F.col("committed_offset"), F.col("previous_offset") - 1))
    ranges = rewinds.select(
        "partition", "committed_offset", "previous_offset", F.explode(F.sequence(first, last)).alias(OFFSET_BLOCK)
    )
    again = accepted.join(ranges, ["partition", OFFSET_BLOCK]).where("offset >= committed_offset and offset < previous_offset")
    window = ["partition", "key", "window_start"]
    temperature = F.col("temperature").cast("bigint")
    extra = again.groupBy(*window).agg(F.count(F.lit(1)).alias("extra_readings"), F.sum(temperature).alias("extra_sum"))
    correct = accepted.groupBy(*window).agg(F.count(F.lit(1)).alias("count"), F.sum(temperature).alias("sum"))
    distorted = truncated_average(F.col("sum") + F.col("extra_sum"), F.col("count") + F.col("extra_readings"))
    averages = correct.join(extra, window).select(
        *window, "extra_readings", truncated_average("sum", "count").alias("avg_temperature"), distorted.alias("distorted_avg")
    )
    changed = (F.col("avg_temperature") > threshold) != (F.col("distorted_avg") > threshold)
    return averages.withColumn("alert_changed", changed)


def gap_heartbeats(gaps: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Each silent stretch of a sensor with the heartbeats its device sent meanwhile.

    Gaps of a sensor do not overlap and start and end on whole minutes, so
    heartbeats are summed up per minute and each minute belongs to the last gap
    that started before it, if that one has not ended.
    """
    minutes = heartbeats.groupBy("key", floor_to_micros("timestamp", MICROS_PER_MINUTE).alias("time")).agg(
        F.count(F.lit(1)).alias("heartbeats"), F.max("timestamp").alias("last_heartbeat")
    )
    starts = gaps.select("key", F.col("gap_start").alias("time"), F.struct("gap_start", "gap_end").alias("gap"))
    order = Window.partitionBy("key").orderBy("time", F.col("gap").isNull())
    latest = F.last("gap", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = starts.unionByName(minutes, allowMissingColumns=True).withColumn("gap", latest)
    return (
        events.where(F.col("time") < F.col("gap.gap_end"))
        .groupBy("key", "gap.gap_start", "gap.gap_end")
        .agg(F.coalesce(F.sum("heartbeats"), F.lit(0)).alias("heartbeats"), F.max("last_heartbeat").alias("last_heartbeat"))
    )


def sensor_status(judged: DataFrame, heartbeats: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Every sensor's last accepted reading, latest average, alert, silence and heartbeat.

    The last reading lies in the sensor's latest window, so both come from one
    aggregation by window.  Silence runs up to the latest reading of any sensor.
    """
    accepted = F.col("accepted")
    windows = judged.groupBy("key", "window_start").agg(
        F.sum(F.when(accepted, F.col("temperature").cast("bigint"))).alias("sum"),
        F.count(F.when(accepted, 1)).alias("count"),
        F.max(F.when(accepted, F.struct("event_time", "partition", "offset", "temperature"))).alias("last"),
    )
    latest = F.struct("window_start", "last", truncated_average("sum", "count").alias("average"))
    readings = windows.groupBy("key").agg(F.max(F.when(F.col("count") > 0, latest)).alias("latest"))
    beats = heartbeats.groupBy("key").agg(F.max(F.struct("timestamp", "partition", "offset", "value")).alias("beat"))
    now = judged.agg(F.max("event_time")).scalar()
    silence = micros_between(now, "latest.last.event_time")
    return readings.join(beats, "key", "full").select(
        "key",
        F.col("latest.last.event_time").alias("last_reading"),
        F.col("latest.last.temperature").alias("temperature"),
        F.col("latest.average").alias("avg_temperature"),
        (F.col("latest.average") > threshold).alias("alert"),
        F.call_function("div", silence, F.lit(MICROS_PER_MINUTE)).alias("silent_minutes"),
        F.col("beat.timestamp").alias("last_heartbeat"),
        F.from_json(utf8_text("beat.value"), "rssi INT")["rssi"].alias("rssi"),
    )


def history_averages(history: DataFrame) -> DataFrame:
    """Stored windows that hold a reading, with their truncated average."""
    return history.where("temp_count >= 1").withColumn("average", truncated_average("temp_sum", "temp_count"))


def site_heat_report(history: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Stored windows per UTC day, site and zone, with subtotals per site and day.

    A sensor's name starts with its site and zone, separated by dots.  Windows
    are summed up per sensor and day first, so sensors need no distinct count.
    """
    place = F.split("key", r"\.")
    sensors = history_averages(history).groupBy(utc_date("window_start").alias("day"), "key").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("average") > threshold, 1)).alias("alert_windows"),
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_count").alias("temp_count"),
    )
    placed = sensors.withColumn("site", F.get(place, 0)).withColumn("zone", F.get(place, 1))
    day, site, zone = (F.col(c) for c in ("day", "site", "zone"))
    totals = placed.groupingSets([[day, site, zone], [day, site], [day]], day, site, zone).agg(
        F.grouping_id().alias("level"),
        F.count("key").alias("sensors"),
        F.sum("windows").alias("windows"),
        F.sum("alert_windows").alias("alert_windows"),
        truncated_average(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temperature"),
    )
    level = F.when(F.col("level") == 0, "zone").when(F.col("level") == 1, "site").otherwise("all")
    return totals.select("day", level.alias("level"), "site", "zone", "sensors", "windows", "alert_windows", "avg_temperature")


def unusual_windows(windows: DataFrame, history: DataFrame, least: int = 10, deviations: float = 3.0) -> DataFrame:
    """Windows far from the sensor's usual average at that UTC hour of the day.

    Usual is the mean of at least ``least`` stored windows; far is more than
    ``deviations`` sample standard deviations from it.
    """
    hour = F.pmod(F.call_function("div", F.unix_seconds(floor_to_micros("window_start", 3_600_000_000)), F.lit(3600)), F.lit(24))
    usual = (
        history_averages(history)
        .groupBy("key", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("average").alias("usual"), F.stddev_samp("average").alias("spread"))
        .where(F.col("n") >= least)
    )
    return (
        windows.withColumn("hour", hour)
        .join(usual, ["key", "hour"])
        .where(F.abs(F.col("avg_temperature") - F.col("usual")) > deviations * F.col("spread"))
        .select("key", "window_start", "avg_temperature", "usual", "spread")
    )
