"""Per-sensor trends, behaviour clusters and an alert classifier on window averages."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.time import micros_between
from sensorflow.settings import DEFAULT_THRESHOLD, MICROS_PER_MINUTE, materialize


def next_window_forecast(windows: DataFrame, origin: Column, window_minutes: int = 1) -> DataFrame:
    """Least-squares line through each key's window averages, and its forecast one window on.

    x is minutes since ``origin`` of the window start, y the average.  The fit
    uses only sums (n, Σx, Σy, Σxy, Σx²), so it is one grouped aggregation
    with partial aggregation, whatever the number of windows per key.
    """
    x = (micros_between("window_start", origin) / F.lit(float(MICROS_PER_MINUTE))).alias("x")
    pts = windows.select("key", x, F.col("avg_temperature").alias("y"))
    sums = pts.groupBy("key").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("x").alias("x_last"),
    )
    n = F.col("windows").cast("double")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    fitted = sums.where(F.col("windows") >= 2).withColumn("slope", slope)
    fitted = fitted.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / n)
    return fitted.select(
        "key",
        "windows",
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * (F.col("x_last") + F.lit(float(window_minutes)))).alias("forecast"),
    )


# Hours of the day in a daily profile.
HOURS = 24


def hourly_profiles(windows: DataFrame) -> DataFrame:
    """Per key: the mean window average in each UTC hour of the day (NULL without
    data), the overall mean, and ``profile``, the values to compare sensors by.

    The profile holds the hours in which any sensor has data; an hour that only
    this one lacks takes its overall mean.
    """
    hour = F.call_function(
        "div", F.pmod(F.unix_micros("window_start"), F.lit(86_400_000_000)), F.lit(3_600_000_000)
    ).cast("int")
    per_hour = materialize(
        windows.groupBy("key", hour.alias("hour")).agg(
            F.sum("avg_temperature").alias("s"), F.count(F.lit(1)).alias("c")
        )
    )
    per_key = per_hour.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", (F.col("s") / F.col("c")).alias("m")))).alias("by_hour"),
        (F.sum("s") / F.sum("c")).alias("overall"),
    )
    used = [r["hour"] for r in per_hour.select("hour").distinct().orderBy("hour").collect()]
    profile = F.array(*[F.coalesce(F.try_element_at("by_hour", F.lit(h)), "overall") for h in used])
    values = F.array(*[F.try_element_at("by_hour", F.lit(h)) for h in range(HOURS)])
    return per_key.select("key", array_to_vector(profile).alias("profile"), values.alias("hourly_profile"), "overall")


def sensor_profile_clusters(windows: DataFrame, clusters: int = 4, seed: int = 7) -> DataFrame:
    """Sensors grouped by their daily temperature profile (k-means over the per-sensor rows)."""
    profiles = materialize(hourly_profiles(windows))
    kmeans = KMeans(featuresCol="profile", predictionCol="cluster", k=clusters, seed=seed, maxIter=50)
    return kmeans.fit(profiles).transform(profiles).select(
        "key", F.col("cluster").cast("int").alias("cluster"), F.col("overall").alias("mean_avg_temperature"), "hourly_profile"
    )


# Windows of a key, the current one included, whose values the classifier sees.
RECENT = 3
FEATURES = ["mean_so_far", "alerts_so_far", *[f"{name}_{i}" for i in range(RECENT) for name in ("avg", "count", "age")]]


def alert_features(windows: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per key and window: what is known once it ends, and ``label``, whether the
    key's next window alerts (NULL for its last).

    Where a key has fewer windows than the classifier looks at, a missing one
    takes the mean so far and a reading count of zero.
    """
    ordered = Window.partitionBy("key").orderBy("window_start")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alert = (F.col("avg_temperature") > F.lit(threshold)).cast("double")
    mean = F.avg("avg_temperature").over(so_far)
    columns = [mean.alias("mean_so_far"), F.avg(alert).over(so_far).alias("alerts_so_far")]
    for i in range(RECENT):
        age = micros_between("window_start", F.lag("window_start", i).over(ordered)) / F.lit(float(MICROS_PER_MINUTE))
        columns += [
            F.coalesce(F.lag("avg_temperature", i).over(ordered), mean).alias(f"avg_{i}"),
            F.coalesce(F.lag("temp_count", i).over(ordered), F.lit(0)).cast("double").alias(f"count_{i}"),
            F.log1p(F.coalesce(age, F.lit(0.0))).alias(f"age_{i}"),
        ]
    return windows.select("key", "window_start", "avg_temperature", F.lead(alert).over(ordered).alias("label"), *columns)


def train_alert_model(features: DataFrame):
    """Fit a logistic regression of the next window's alert on the windows so far."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(features.where("label is not null"))


def alert_forecast_model(windows: DataFrame, threshold: int = DEFAULT_THRESHOLD, train_share: float = 0.7) -> DataFrame:
    """Train on the earliest ``train_share`` of time and forecast, for every window,
    whether the key's next one alerts.

    The split is by window start, so the model is judged on later windows than
    it was trained on; ``in_training`` marks the training rows.  ``next_alert`` is
    what happened, NULL for a key's last window.
    """
    features = materialize(alert_features(windows, threshold))
    bounds = features.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    lo = bounds.select(F.unix_micros("lo")).scalar()
    hi = bounds.select(F.unix_micros("hi")).scalar()
    in_training = F.unix_micros("window_start") <= lo + (hi - lo) * F.lit(train_share)
    scored = train_alert_model(features.where(in_training)).transform(features)
    return scored.select(
        "key",
        "window_start",
        "avg_temperature",
        (F.col("label") > 0).alias("next_alert"),
        vector_to_array("probability")[1].alias("alert_probability"),
        (F.col("prediction") > 0).alias("predicted_alert"),
        in_training.alias("in_training"),
    )
