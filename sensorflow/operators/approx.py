"""Approximate aggregates: cheap at any scale, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.settings import DEFAULT_THRESHOLD

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
ACTIVE_SENSORS_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_active_sensors(assigned: DataFrame, since: Column) -> DataFrame:
    """Estimated distinct keys with a reading in each minute from ``since`` on."""
    return (
        assigned.where(F.col("window_start") >= since)
        .groupBy("window_start")
        .agg(F.approx_count_distinct("key", ACTIVE_SENSORS_RSD).alias("active_sensors"))
    )


def approx_temperature_quantiles(accepted: DataFrame) -> DataFrame:
    """Exact count and approximate median and 95th percentile of each key's temperatures."""
    q = F.percentile_approx("temperature", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        accepted.groupBy("key")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("key", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_window_average_distribution(windows: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Deciles of the final window averages and the exact share above the threshold."""
    deciles = [d / 10 for d in range(1, 10)]
    summary = windows.agg(
        F.percentile_approx("avg_temperature", deciles, QUANTILE_ACCURACY).alias("_q"),
        (F.count(F.when(F.col("avg_temperature") > F.lit(threshold), 1)) / F.count(F.lit(1))).alias(
            "share_above_threshold"
        ),
    )
    return summary.select(
        F.posexplode("_q").alias("_i", "value"), "share_above_threshold"
    ).select((F.col("_i") + 1).cast("int").alias("decile"), "value", "share_above_threshold")


# Keys tracked by each frequent-items sketch.  A count is off by at most
# 3.5 / HEAVY_ITEMS of all rows, 0.02% here.
HEAVY_ITEMS = 16_384


def approx_heavy_keys(keys: DataFrame, share: float = 0.01, merges: int = 64) -> DataFrame:
    """Keys holding at least ``share`` of all keyed records, with estimated counts.

    One pass: every task fills a sketch, ``merges`` tasks join them, and the last
    step combines those.  Keys just below ``share`` may be reported as well,
    within the sketch's error.
    """
    sketches = (
        keys.select("key", F.pmod(F.spark_partition_id(), F.lit(merges)).alias("part"))
        .groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(key, {HEAVY_ITEMS})").alias("sketch"), F.count("key").alias("records"))
    )
    whole = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {HEAVY_ITEMS})").alias("sketch"), F.sum("records").alias("records"))
    top = F.expr(f"approx_top_k_estimate(sketch, {int(1 / share) + 1})")
    return (
        whole.where("records > 0").select(F.explode(top).alias("top"), "records")
        .where(F.col("top.count") >= F.lit(share) * F.col("records"))
        .select(F.col("top.item").alias("key"), F.col("top.count").alias("est_records"))
    )
