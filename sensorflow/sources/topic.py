"""The message topic as a DataFrame: a Parquet archive of it, or the live topic.

Both forms share one fixed record schema, the columns of Spark's Kafka source
plus headers.  The schema is applied on read and never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.settings import DEFAULT_OFFSETS_PER_BLOCK, DEFAULT_TOPIC

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
                )
            ),
        ),
    ]
)

# Column holding ``offset div offsets_per_block``: the unit in which one topic
# partition is spread over several tasks.
OFFSET_BLOCK = "offset_block"

# Security protocols a client may name.
SECURITY_PROTOCOLS = ("PLAINTEXT", "SSL", "SASL_PLAINTEXT", "SASL_SSL")


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archived topic (Parquet) with the fixed record schema."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def read_topic_archive_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of archived topic files as a stream, oldest file first."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(path)


def _login(mechanism: str, username: str, password: str) -> str:
    """The client's login settings for a user name and password."""
    module = "scram.ScramLoginModule" if mechanism.upper().startswith("SCRAM-") else "plain.PlainLoginModule"
    name, secret = (v.replace("\\", "\\\\").replace('"', '\\"') for v in (username, password))
    return f'org.apache.kafka.common.security.{module} required username="{name}" password="{secret}";'


def kafka_options(
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    security_protocol: str = "PLAINTEXT",
    truststore_location: str | None = None,
    truststore_password: str | None = None,
    sasl_username: str | None = None,
    sasl_password: str | None = None,
    sasl_mechanism: str = "PLAIN",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for one topic over plaintext or TLS, from the earliest offset.

    The protocol is normalised (trimmed, upper-cased) and must be a known one;
    TLS needs a trust store, and SASL a user name and password.  ``max_offsets_per_trigger`` bounds a micro-batch,
    and with it the work a partition's stateful task does per trigger.  ``extra``
    options are passed on as they are: client settings start with ``kafka.``.
    """
    protocol = security_protocol.strip().upper()
    if protocol not in SECURITY_PROTOCOLS:
        raise ValueError(f"unknown security protocol {security_protocol!r}")
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "includeHeaders": "true",
        "kafka.security.protocol": protocol,
    }
    if protocol in ("SSL", "SASL_SSL") and truststore_location:
        options["kafka.ssl.truststore.location"] = truststore_location
        if truststore_password is not None:
            options["kafka.ssl.truststore.password"] = truststore_password
    elif protocol == "SSL":
        raise ValueError("an SSL connection needs a trust store location")
    if protocol.startswith("SASL_") and sasl_username is not None and sasl_password is not None:
        options["kafka.sasl.mechanism"] = sasl_mechanism
        options["kafka.sasl.jaas.config"] = _login(sasl_mechanism, sasl_username, sasl_password)
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if extra:
        options.update(extra)
    return options


def read_kafka(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Read the live topic with Spark's Kafka source (needs the Kafka connector jar).

    The result has the same columns as the archive: key, value, topic,
    partition, offset, timestamp, timestampType and headers.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**options).load()
    return df.select(*[f.name for f in TOPIC_RECORD_SCHEMA.fields])


def with_offset_block(records: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK) -> DataFrame:
    """Add the offset block column used to spread one partition over many tasks."""
    return records.withColumn(OFFSET_BLOCK, offset_block(F.col("offset"), offsets_per_block))


def offset_block(offset: Column, offsets_per_block: int) -> Column:
    return F.call_function("div", offset, F.lit(int(offsets_per_block)))


def topic_rows(
    archive: DataFrame,
    topic: str | None = DEFAULT_TOPIC,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Rows of one topic (or all topics), with their offset block; not yet shuffled.

    A record always has a partition and an offset; stating it here gives every
    branch of a job the same filters, which lets Spark share their shuffles.
    """
    df = archive if topic is None else archive.where(F.col("topic") == F.lit(topic))
    df = with_offset_block(df.where(F.col("partition").isNotNull() & F.col("offset").isNotNull()), offsets_per_block)
    return df.where(F.col(OFFSET_BLOCK).isNotNull())


def layout_keys(topic: str | None) -> list[str]:
    """Hash-partitioning columns of the per-partition, offset-ordered layout."""
    return ["partition", OFFSET_BLOCK] if topic is not None else ["topic", "partition", OFFSET_BLOCK]


def partitioned_records(
    archive: DataFrame,
    topic: str | None = DEFAULT_TOPIC,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Rows of one topic (or of all topics when ``topic`` is None), hash-partitioned
    by topic partition and offset block, copies not yet removed.

    This is the layout every per-partition, offset-ordered operator needs; a
    partition holding most of the topic still spreads over many tasks.
    """
    return topic_rows(archive, topic, offsets_per_block).repartition(*layout_keys(topic))


def record_key(topic: str | None) -> list[str]:
    """Columns identifying a record within the partitioned layout."""
    return ["partition", OFFSET_BLOCK, "offset"] if topic is not None else ["topic", "partition", OFFSET_BLOCK, "offset"]


def topic_records(
    archive: DataFrame,
    topic: str | None = DEFAULT_TOPIC,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
) -> DataFrame:
    """The distinct records of one topic (or of all topics when ``topic`` is None).

    An archive may hold a record more than once (a replayed batch writes the
    same topic, partition and offset again); each record is kept once.  The
    de-duplication runs on the partitioned layout, so it adds no shuffle.
    """
    return partitioned_records(archive, topic, offsets_per_block).dropDuplicates(record_key(topic))
