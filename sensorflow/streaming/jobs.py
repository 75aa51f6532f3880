"""Checkpointed streaming jobs over the topic (Kafka, or a landing folder of files).

Every job writes through ``foreachBatch`` into folders named by batch id and
overwrites that folder when a batch runs again, so a batch replayed after a
failure leaves the sinks as they were.  Source offsets and operator state
live in the job's checkpoint, so a stopped job resumes where it stopped, with
its partial window sums.  All jobs can run continuously or, with
``available_now``, process what has arrived and stop.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import sinks
from sensorflow.functions.arithmetic import truncated_average
from sensorflow.functions.time import utc_date
from sensorflow.operators import decode as D
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.settings import (
    DEFAULT_GRACE_MINUTES,
    DEFAULT_THRESHOLD,
    DEFAULT_TOPIC,
    DEFAULT_WINDOW_MINUTES,
    JobSettings,
)
from sensorflow.sources.topic import TOPIC_RECORD_SCHEMA, read_topic_archive_stream
from sensorflow.streaming import exact as X

def topic_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from a landing folder (see :mod:`sensorflow.streaming.replay`)."""
    return read_topic_archive_stream(spark, landing, max_files_per_trigger)


def decoded_stream(stream: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stateless decode of a topic stream: text, bound payload, reject reason."""
    mine = stream.where(F.col("topic") == F.lit(topic))
    return D.payload_decode(D.record_decode(mine))


DECODED_SCHEMA = "topic STRING, partition INT, offset BIGINT, key STRING, event_time TIMESTAMP, temperature INT"


def decode_slices(records: DataFrame) -> DataFrame:
    """The keyed readings of all topics of a sliced archive (``DECODED_SCHEMA`` and
    ``slice``), so that many jobs can share one decode."""
    place = F.struct("topic", "partition", "slice")
    readings = D.keyed_readings(D.temperature_projection(D.payload_decode(D.record_decode(records.withColumn("partition", place)))))
    return readings.select("partition.topic", "partition.partition", "offset", "key", "event_time", "temperature", "partition.slice")


def decoded_topic_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The readings of all topics as a stream from a landing folder of decoded slices."""
    return spark.readStream.schema(DECODED_SCHEMA).parquet(landing)


def keyed_stream(stream: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The keyed readings of a topic, from its records or from readings decoded before."""
    if "temperature" in stream.columns:
        return stream.where(F.col("topic") == F.lit(topic)).drop("topic")
    return D.keyed_readings(D.temperature_projection(decoded_stream(stream, topic)))


def run_stream(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    available_now: bool = True,
    query_name: str | None = None,
):
    """Start ``df`` with a ``foreachBatch`` handler and a checkpoint.

    With ``available_now`` the call returns when everything that has arrived is
    processed; otherwise the running query is returned.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _ensure_sink(spark: SparkSession, sink: str, schema: str) -> None:
    """Give a sink an empty first folder so that it can be read before any batch.
    What a batch run over the history left there stays."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(sinks.batch_folder(sink, -1))


POSITION_SCHEMA = "partition INT, position BIGINT"


def first_deliveries(batch: DataFrame, positions: str, batch_id: int) -> DataFrame:
    """The batch's records that no earlier batch held, each once.

    A partition's records arrive in offset order, so one at or below the highest
    offset seen was delivered before.  Those offsets are stored per batch in
    ``positions``; a batch that runs again reads the same ones as before.
    """
    spark = batch.sparkSession
    if batch_id == 0:
        sinks.write_batch(spark.createDataFrame([], POSITION_SCHEMA), positions, -1)
    seen = spark.read.schema(POSITION_SCHEMA).parquet(sinks.batch_folder(positions, batch_id - 1))
    reached = batch.groupBy("partition").agg(F.max("offset").alias("position")).unionByName(seen)
    sinks.write_batch(reached.groupBy("partition").agg(F.max("position").alias("position")), positions, batch_id)
    fresh = batch.join(broadcast_if_small(seen), "partition", "left").where("position is null or offset > position")
    return fresh.drop("position").dropDuplicates(["partition", "offset"])


# --- Exact per-partition averages -------------------------------------------


def state_folder(checkpoint: str) -> str:
    """Where a job with exact lateness keeps its open windows, next to its checkpoint."""
    return f"{checkpoint}-state"


def run_exact(
    spark: SparkSession, stream: DataFrame, checkpoint: str, emit: X.Emit, s: JobSettings = JobSettings(), available_now: bool = True
):
    """Judge a topic stream exactly and pass each micro-batch's step to ``emit``."""
    state = state_folder(checkpoint)
    X.start_empty(spark, state)
    return run_stream(keyed_stream(stream, s.topic), checkpoint, X.exact_handler(state, s, emit), "append", available_now)


def update_writer(sink: str) -> X.Emit:
    """Writes the windows that changed in a step to a sink."""
    return lambda step, batch_id: sinks.write_batch(step.updates(), sink, batch_id)


def run_exact_averages(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint: str,
    sink: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    grace_minutes: int = DEFAULT_GRACE_MINUTES,
    topic: str = DEFAULT_TOPIC,
    available_now: bool = True,
):
    """The continuous averaging job with exact lateness; window updates go to ``sink``."""
    _ensure_sink(spark, sink, X.UPDATE_SCHEMA)
    settings = JobSettings(topic, window_minutes, grace_minutes)
    return run_exact(spark, stream, checkpoint, update_writer(sink), settings, available_now)


def backfill_exact_averages(records: DataFrame, checkpoint: str, sink: str, s: JobSettings = JobSettings()) -> None:
    """Average the archived history in one batch run.  :func:`run_exact_averages` with
    the same checkpoint and sink then goes on from it and never reads the history."""
    X.backfill(keyed_stream(records, s.topic), state_folder(checkpoint), s, update_writer(sink))


def latest_updates(spark: SparkSession, sink: str, window_minutes: int = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """The last emitted values of every partition, key and window in an update sink."""
    updates = spark.read.schema(X.UPDATE_SCHEMA + ", batch_id BIGINT").parquet(sink)
    last = updates.groupBy(*X.WINDOW).agg(F.max_by(F.struct("temp_sum", "temp_count"), "last_offset").alias("_v"))
    return X.with_window_columns(last.select(*X.WINDOW, "_v.temp_sum", "_v.temp_count"), window_minutes)


FINAL_SCHEMA = "partition INT, key STRING, window_start TIMESTAMP, temp_sum BIGINT, temp_count BIGINT, closing_offset BIGINT"


def run_final_windows(
    spark: SparkSession, stream: DataFrame, checkpoint: str, sink: str, s: JobSettings = JobSettings(), available_now: bool = True
):
    """Send each window once, in the micro-batch that closes it."""
    _ensure_sink(spark, sink, FINAL_SCHEMA)
    return run_exact(spark, stream, checkpoint, lambda step, bid: sinks.write_batch(step.closed(), sink, bid), s, available_now)


def final_windows(spark: SparkSession, sink: str, s: JobSettings = JobSettings()) -> DataFrame:
    """Every window sent so far, with its average and whether that is an alert."""
    rows = X.with_window_columns(spark.read.schema(FINAL_SCHEMA).parquet(sink), s.window_minutes)
    return rows.withColumn("alert", F.col("avg_temperature") > F.lit(s.threshold))


def combine_partitions(windows: DataFrame) -> DataFrame:
    """Per-partition windows merged into one row per key and window."""
    sums = windows.groupBy("key", "window_start", "window_end").agg(
        F.sum("temp_sum").alias("temp_sum"), F.sum("temp_count").alias("temp_count")
    )
    return sums.withColumn("avg_temperature", truncated_average("temp_sum", "temp_count"))


# --- Watermark averages -------------------------------------------------------


def run_watermark_averages(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint: str,
    sink: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    grace_minutes: int = DEFAULT_GRACE_MINUTES,
    topic: str = DEFAULT_TOPIC,
    available_now: bool = True,
):
    """The averaging job with Spark's event-time watermark instead of stream time.

    The aggregation stays in the JVM and scales with hot keys, but which late
    readings count depends on how the input is batched.  A record delivered
    again counts once.
    """
    keyed = keyed_stream(stream, topic)
    window = F.window("event_time", f"{int(window_minutes)} minutes")
    sums = (
        keyed.withWatermark("event_time", f"{int(grace_minutes)} minutes")
        .dropDuplicatesWithinWatermark(["partition", "offset"])
        .groupBy("key", window.alias("w"))
        .agg(F.sum(F.col("temperature").cast("bigint")).alias("temp_sum"), F.count(F.lit(1)).alias("temp_count"))
        .select(
            "key",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "temp_sum",
            "temp_count",
        )
    )
    schema = "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, temp_sum BIGINT, temp_count BIGINT"
    _ensure_sink(spark, sink, schema)
    return run_stream(sums, checkpoint, lambda df, bid: sinks.write_batch(df, sink, bid), "update", available_now)


def latest_watermark_windows(spark: SparkSession, sink: str) -> DataFrame:
    schema = "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, temp_sum BIGINT, temp_count BIGINT, batch_id BIGINT"
    rows = spark.read.schema(schema).parquet(sink)
    last = rows.groupBy("key", "window_start", "window_end").agg(
        F.max_by(F.struct("temp_sum", "temp_count"), "batch_id").alias("_v")
    )
    return last.select(
        "key",
        "window_start",
        "window_end",
        "_v.temp_sum",
        "_v.temp_count",
        truncated_average("_v.temp_sum", "_v.temp_count").alias("avg_temperature"),
    )


# --- Fan-out ------------------------------------------------------------------


def fan_out_handler(root: str, threshold: int = DEFAULT_THRESHOLD, window_minutes: int = DEFAULT_WINDOW_MINUTES):
    """A function sending one batch of window updates to the averages sink, the
    alerts sink and the alert message sink.

    The batch is persisted once, so the updates are computed once for all
    three sinks.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.write_batch(batch, os.path.join(root, "averages"), batch_id)
            windows = X.with_window_columns(batch, window_minutes)
            alerts = windows.where(F.col("avg_temperature") > F.lit(threshold)).withColumn(
                "threshold", F.lit(int(threshold))
            )
            sinks.write_batch(alerts, os.path.join(root, "alerts"), batch_id)
            messages = alerts.select(sinks.alert_message().alias("line"))
            messages.write.mode("overwrite").text(sinks.batch_folder(os.path.join(root, "alert_messages"), batch_id))
        finally:
            batch.unpersist()

    return handle


def run_fan_out(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint: str,
    root: str,
    threshold: int = DEFAULT_THRESHOLD,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    grace_minutes: int = DEFAULT_GRACE_MINUTES,
    available_now: bool = True,
    topic: str = DEFAULT_TOPIC,
):
    """One exact average stream feeding the averages, alerts and alert message sinks."""
    _ensure_sink(spark, os.path.join(root, "averages"), X.UPDATE_SCHEMA)
    send = fan_out_handler(root, threshold, window_minutes)
    settings = JobSettings(topic, window_minutes, grace_minutes, threshold)
    return run_exact(spark, stream, checkpoint, lambda step, bid: send(step.updates(), bid), settings, available_now)


# --- Decode split ---------------------------------------------------------------

READING_SCHEMA = "partition INT, offset BIGINT, key STRING, event_time TIMESTAMP, temperature INT, humidity INT"
REJECT_SCHEMA = "key STRING, value STRING, event_time TIMESTAMP, partition INT, offset BIGINT, reason STRING"


def quarantine_handler(readings_sink: str, dead_letter_sink: str, positions: str, fail_on_error: bool = False):
    """Write a decoded batch's valid readings and rejects to their own sinks.

    A record delivered again, in this batch or a later one, is written once;
    ``positions`` is the folder that remembers what has arrived.

    With ``fail_on_error`` a batch holding a reject stops the query before
    anything of it is written; the batch runs again after a restart.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if fail_on_error:
                first = D.rejects(batch).select("partition", "offset", "reason").first()
                if first is not None:
                    raise RuntimeError(
                        f"payload rejected ({first['reason']}) at partition {first['partition']}, "
                        f"offset {first['offset']}"
                    )
            fresh = first_deliveries(batch, positions, batch_id)
            sinks.write_batch(D.valid_readings(fresh), readings_sink, batch_id)
            sinks.write_batch(D.rejects(fresh), dead_letter_sink, batch_id)
        finally:
            batch.unpersist()

    return handle


def run_quarantine(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint: str,
    readings_sink: str,
    dead_letter_sink: str,
    topic: str = DEFAULT_TOPIC,
    available_now: bool = True,
    fail_on_error: bool = False,
):
    """Continuous decode split: readings to one sink, rejects to a dead-letter sink."""
    decoded = decoded_stream(stream, topic)
    _ensure_sink(spark, readings_sink, READING_SCHEMA)
    _ensure_sink(spark, dead_letter_sink, REJECT_SCHEMA)
    handler = quarantine_handler(readings_sink, dead_letter_sink, f"{checkpoint}-positions", fail_on_error)
    return run_stream(decoded, checkpoint, handler, "append", available_now)


def sink_records(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """A record sink's rows."""
    return spark.read.schema(schema + ", batch_id BIGINT").parquet(sink).drop("batch_id")


# --- Job log --------------------------------------------------------------------

LOG_SCHEMA = "partition INT, offset BIGINT, stage STRING, line STRING"


def record_log_lines(decoded: DataFrame) -> DataFrame:
    """Per record its raw line and, if its payload decodes, its temperature and reading."""
    temperature = F.concat(F.lit("TEMPERATURE = "), F.col("temperature").cast("string"))
    raw = D.tap_lines(decoded).withColumn("stage", F.lit("record"))
    valid = D.valid_readings(decoded)
    temperatures = valid.select("partition", "offset", temperature.alias("line"), F.lit("temperature").alias("stage"))
    readings = D.reading_lines(valid).withColumn("stage", F.lit("reading"))
    columns = ["partition", "offset", "stage", "line"]
    return raw.select(*columns).unionByName(temperatures).unionByName(readings.select(*columns))


def average_log_lines(updates: DataFrame, window_minutes: int, threshold: int) -> DataFrame:
    """Per accepted reading its window's new average, and the alert if it is above the threshold."""
    windows = X.with_window_columns(updates, window_minutes).withColumnRenamed("last_offset", "offset")
    average = F.concat(F.lit("AVERAGE TEMPERATURE = "), sinks.average_text())
    alert = F.concat(sinks.windowed_key_text(), F.lit(" => "), sinks.average_text())
    averages = windows.select("partition", "offset", F.lit("average").alias("stage"), average.alias("line"))
    alerts = windows.where(F.col("avg_temperature") > threshold)
    return averages.unionByName(alerts.select("partition", "offset", F.lit("alert").alias("stage"), alert.alias("line")))


def run_job_log(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint: str,
    log: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    grace_minutes: int = DEFAULT_GRACE_MINUTES,
    threshold: int = DEFAULT_THRESHOLD,
    topic: str = DEFAULT_TOPIC,
    available_now: bool = True,
):
    """Append a line to ``log`` for every record, temperature, reading, average and alert.

    Lines of single records need no state and those of averages do, so they are
    two queries, each with its own checkpoint and part of the log.
    """
    records, averages = (os.path.join(log, f"part={name}") for name in ("records", "averages"))
    for part in (records, averages):
        _ensure_sink(spark, part, LOG_SCHEMA)

    def log_records(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fresh = first_deliveries(batch, os.path.join(checkpoint, "positions"), batch_id)
            sinks.write_batch(record_log_lines(fresh), records, batch_id)
        finally:
            batch.unpersist()

    def log_averages(step: X.Step, batch_id: int) -> None:
        sinks.write_batch(average_log_lines(step.every_update(), window_minutes, threshold), averages, batch_id)

    settings = JobSettings(topic, window_minutes, grace_minutes, threshold)
    return (
        run_stream(decoded_stream(stream, topic), os.path.join(checkpoint, "records"), log_records, "append", available_now),
        run_exact(spark, stream, os.path.join(checkpoint, "averages"), log_averages, settings, available_now),
    )


def read_job_log(spark: SparkSession, log: str) -> DataFrame:
    """Every line of the log with its stage and the position of its record."""
    rows = spark.read.schema(LOG_SCHEMA + ", part STRING, batch_id BIGINT").parquet(log)
    return rows.drop("part", "batch_id")


# --- Lateness counts ------------------------------------------------------------


COUNT_SCHEMA = "partition INT, accepted BIGINT, late BIGINT"


def run_lateness_counts(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint: str,
    sink: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    grace_minutes: int = DEFAULT_GRACE_MINUTES,
    available_now: bool = True,
):
    """Continuous per-partition counts of accepted and late readings."""
    _ensure_sink(spark, sink, COUNT_SCHEMA)

    def write_counts(step: X.Step, batch_id: int) -> None:
        sinks.write_batch(step.progress.select("partition", "accepted", "late"), sink, batch_id)

    settings = JobSettings(window_minutes=window_minutes, grace_minutes=grace_minutes)
    return run_exact(spark, stream, checkpoint, write_counts, settings, available_now)


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    rows = spark.read.schema(COUNT_SCHEMA + ", batch_id BIGINT").parquet(sink)
    last = rows.groupBy("partition").agg(F.max_by(F.struct("accepted", "late"), "batch_id").alias("_v"))
    return last.select("partition", "_v.accepted", "_v.late")


# --- Raw archive ingest ---------------------------------------------------------

ARCHIVE_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]
ARCHIVE_SCHEMA = T.StructType([*TOPIC_RECORD_SCHEMA.fields, T.StructField("event_date", T.DateType())])


def ingest_handler(spark: SparkSession, archive: str):
    """Append a batch of raw records to a Parquet archive partitioned by topic and
    event date, each (topic, partition, offset) once.

    Records repeated inside the batch are dropped, and so are records the
    archive already holds.  A copy of a record has the same timestamp, hence
    the same event date, so only the archive's folders for the batch's topics
    and dates are read to find them (folder pruning keeps this proportional to
    the batch, not to the archive).  A replayed batch therefore adds nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["topic", "partition", "offset"]).withColumn("event_date", utc_date("timestamp"))
        rows.persist()
        try:
            # One row per topic and day of the batch: a handful, never per record.
            folders = rows.select("topic", "event_date").distinct().collect()
            if not folders:
                return
            topics = sorted({r["topic"] for r in folders if r["topic"] is not None})
            dates = sorted({r["event_date"] for r in folders if r["event_date"] is not None})
            stored = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
            known = stored.where(F.col("topic").isin(topics) & F.col("event_date").isin(dates)).select(
                "topic", "partition", "offset"
            )
            fresh = rows.join(known, ["topic", "partition", "offset"], "left_anti")
            fresh.select(*ARCHIVE_COLUMNS, "event_date").write.mode("append").partitionBy(
                "topic", "event_date"
            ).parquet(archive)
        finally:
            rows.unpersist()

    return handle


def run_archive_ingest(
    spark: SparkSession, stream: DataFrame, checkpoint: str, archive: str, available_now: bool = True
):
    """Continuously copy the raw topic (all topics) into a partitioned Parquet archive."""
    empty = spark.createDataFrame([], ARCHIVE_SCHEMA)
    empty.write.mode("append").partitionBy("topic", "event_date").parquet(archive)
    return run_stream(stream, checkpoint, ingest_handler(spark, archive), "append", available_now)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(*ARCHIVE_COLUMNS, "event_date")
