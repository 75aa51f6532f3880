"""Reports on sensors over days: who is paged, who drifts, who needs calibration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.arithmetic import truncated_average
from sensorflow.functions.time import utc_date, utc_hour
from sensorflow.settings import MICROS_PER_MINUTE
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

NOTIFICATION = "key string, start_us long, avg_temperature double, silenced long, peak_avg double"

# Days that show a sensor's usual level, the deviation a day may have, and the
# summed excess that counts as drift.
USUAL_DAYS = 5
DAILY_SLACK = 0.25
DRIFT_LIMIT = 2.0

# Sizes of an hour's sketches: distinct keys within about 1%, ranks within 0.3%.
KEY_SKETCH_LOG = 14
AVERAGE_SKETCH_SIZE = 1000


def alert_notifications(alerting: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """The alerting windows that page someone: each silences its key's windows that
    start less than ``quiet_minutes`` after it.

    Which window pages depends on the one that paged before, so a key's windows are
    read in order; nothing but the last page is kept in memory.
    """
    quiet = quiet_minutes * MICROS_PER_MINUTE

    def notify(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "start_us", "avg_temperature", "silenced", "peak_avg"]
        page = None
        for batch in batches:
            done = []
            for key, start, average in batch.itertuples(index=False, name=None):
                if page and key == page[0] and start - page[1] < quiet:
                    page[3] += 1
                    page[4] = max(page[4], average)
                else:
                    done.append(page)
                    page = [key, start, average, 0, average]
            yield pd.DataFrame([p for p in done if p], columns=columns)
        if page:
            yield pd.DataFrame([page], columns=columns)

    windows = alerting.select("key", F.unix_micros("window_start").alias("start_us"), "avg_temperature")
    ordered = windows.repartition("key").sortWithinPartitions("key", "start_us")
    return ordered.mapInPandas(notify, NOTIFICATION).select(
        "key", F.timestamp_micros("start_us").alias("window_start"), "avg_temperature", "silenced", "peak_avg"
    )


def counted_windows(history: DataFrame) -> DataFrame:
    """Stored windows that hold a reading."""
    return history.where("temp_count >= 1")


def sensor_drift(history: DataFrame) -> DataFrame:
    """Days on which a sensor has crept away from its usual level.

    Each day's deviation beyond the slack is added up and never falls below zero.
    Such a sum is the running sum less its lowest value so far (or zero).
    """
    mean = F.sum("temp_sum") / F.sum("temp_count")
    days = counted_windows(history).groupBy("key", utc_date("window_start").alias("day")).agg(mean.alias("day_mean"))
    ordered = Window.partitionBy("key").orderBy("day")
    numbered = days.withColumn("_n", F.row_number().over(ordered))
    usual = F.avg(F.when(F.col("_n") <= USUAL_DAYS, F.col("day_mean"))).over(Window.partitionBy("key"))
    later = numbered.withColumn("usual", usual).where(F.col("_n") > USUAL_DAYS)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    off = F.col("day_mean") - F.col("usual")
    for name, step in (("rise", off - DAILY_SLACK), ("fall", -off - DAILY_SLACK)):
        later = later.withColumn(f"_{name}", F.sum(step).over(so_far))
        later = later.withColumn(name, F.col(f"_{name}") - F.least(F.lit(0.0), F.min(f"_{name}").over(so_far)))
    drifting = (F.col("rise") > DRIFT_LIMIT) | (F.col("fall") > DRIFT_LIMIT)
    sums = [F.round(name, 6).alias(name) for name in ("rise", "fall")]
    return later.select("key", "day", "day_mean", "usual", *sums, drifting.alias("drifting"))


def hourly_summaries(history: DataFrame) -> DataFrame:
    """One small row per UTC hour: its number of windows, and sketches of its
    different keys and of its window averages."""
    average = truncated_average("temp_sum", "temp_count")
    return counted_windows(history).groupBy(utc_hour("window_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.hll_sketch_agg("key", KEY_SKETCH_LOG).alias("keys"),
        F.kll_sketch_agg_double(average, AVERAGE_SKETCH_SIZE).alias("averages"),
    )


def fleet_digest(summaries: DataFrame) -> DataFrame:
    """Days and weeks (from Monday) merged from the hourly summaries alone."""
    day = utc_date("hour")
    periods = F.array(*[F.struct(F.lit(n).alias("period"), d.alias("period_start")) for n, d in (("day", day), ("week", F.trunc(day, "week").cast("date")))])
    merged = summaries.withColumn("p", F.explode(periods)).groupBy("p.period", "p.period_start").agg(
        F.sum("windows").alias("windows"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("sensors"),
        F.kll_merge_agg_double("averages", AVERAGE_SKETCH_SIZE).alias("_averages"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("_averages", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95))]
    return merged.select("period", "period_start", "windows", "sensors", *quantiles)


def _plain_name(key: Column) -> Column:
    return F.lower(F.btrim(key, F.lit(" \t\n\r\x0b\x0c")))


def key_repairs(records: DataFrame, history: DataFrame) -> DataFrame:
    """Keys that are no known sensor's name, with the one sensor whose name they are
    but for case and white space at the ends.

    ``records`` has ``key`` (text) and ``timestamp``.
    """
    seen = records.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"))
    known = history.select("key").distinct()
    names = known.groupBy(_plain_name(F.col("key")).alias("_name")).agg(F.count(F.lit(1)).alias("_fits"), F.min("key").alias("_sensor"))
    strange = seen.join(known, "key", "left_anti").withColumn("_name", _plain_name(F.col("key")))
    sensor = F.when(F.col("_fits") == 1, F.col("_sensor"))
    return strange.join(names, "_name", "left").select("key", sensor.alias("sensor"), "records", "first_seen")


def calibration_offsets(history: DataFrame, least_sensors: int = 3) -> DataFrame:
    """How far each sensor usually reads above or below its room.

    A room's level in an hour is the median of its sensors' means; hours with
    fewer than ``least_sensors`` of them say nothing.
    """
    dotted = counted_windows(history).where(F.instr("key", ".") > 0)
    name = F.char_length("key") - F.char_length(F.substring_index("key", ".", -1)) - 1
    mean = F.sum("temp_sum") / F.sum("temp_count")
    hours = dotted.groupBy("key", utc_hour("window_start").alias("hour")).agg(mean.alias("mean"))
    room = Window.partitionBy("room", "hour")
    level = hours.withColumn("room", F.substring(F.col("key"), F.lit(1), name)).select(
        "key", "room", (F.col("mean") - F.median("mean").over(room)).alias("off"), F.count(F.lit(1)).over(room).alias("sensors")
    )
    off = F.round(F.median("off"), 6)
    return level.where(F.col("sensors") >= least_sensors).groupBy("key", "room").agg(
        F.count(F.lit(1)).alias("hours"), off.alias("deviation")
    ).select("key", "room", "hours", "deviation")
