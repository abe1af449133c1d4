"""Broker messages: scanning a topic by record time, decoding readings, publishing readings.

Messages have the row shape of Spark's Kafka source (`key, value, topic, partition, offset,
timestamp, timestampType`). A `source` is either a path to Parquet files in that shape or a
dict of Kafka options (`kafka.bootstrap.servers` and any authentication settings), which is
passed to `spark.read.format("kafka")` together with the topic and time bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.avro import decode_reading, encode_reading
from voltaic.functions.time import day_window, previous_day
from voltaic.schemas import MESSAGE_SCHEMA, SENSORS


def kafka_batch_options(topic: str, start_ms: int, end_ms: int) -> dict[str, str]:
    """Options that make the Kafka source read `topic` between two record times.

    `endingTimestamp` is exclusive in the Kafka source, so `end_ms` (inclusive) is passed as
    `end_ms + 1`.
    """
    return {
        "subscribe": topic,
        "startingTimestamp": str(start_ms),
        "endingTimestamp": str(end_ms + 1),
        "failOnDataLoss": "false",
    }


def record_time_in(messages: DataFrame, start: dt.datetime, end: dt.datetime) -> Column:
    """Record timestamp in [start, end).

    For whole-millisecond bounds this equals comparing the broker's millisecond times with
    [start, end - 1 ms], and comparing the column itself with literals lets Parquet skip
    row groups by their time statistics.
    """
    ts = messages["timestamp"]
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def topic_range_scan(
    spark: SparkSession, source, topic: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Messages of `topic` whose record time lies in [start, end).

    On files the topic and time predicates are pushed into the Parquet scan; on Kafka they
    become the source's starting and ending timestamps.
    """
    if isinstance(source, dict):
        start_ms = int(start.timestamp() * 1000)
        end_ms = int(end.timestamp() * 1000) - 1
        reader = spark.read.format("kafka").options(**source).options(
            **kafka_batch_options(topic, start_ms, end_ms)
        )
        return reader.load()
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(source) if isinstance(source, str) else source
    return messages.where((F.col("topic") == topic) & record_time_in(messages, start, end))


def previous_day_messages(spark: SparkSession, source, topic: str, as_of) -> DataFrame:
    """The messages recorded on the UTC day before `as_of`."""
    start, end = day_window(previous_day(as_of))
    return topic_range_scan(spark, source, topic, start, end)


def decode_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode every message's Avro value, keeping its log position.

    Adds `record_time` (the broker timestamp), `deviceID` (the key as UTF-8 text, else the
    payload id), `payload_id`, the reading's `timestamp`, the four sensors and `decoded`.
    Lenient mode keeps undecodable messages with `decoded = false`; strict mode fails the
    job on the first one.
    """
    d = decode_reading("value", strict=strict)
    return (
        messages.withColumnRenamed("timestamp", "record_time")
        .withColumn("_r", d)
        .select(
            "topic",
            "partition",
            "offset",
            "record_time",
            "key",
            "value",
            F.coalesce(F.col("key").cast("string"), F.col("_r.payload_id")).alias("deviceID"),
            F.col("_r.payload_id").alias("payload_id"),
            F.timestamp_micros(F.col("_r.ts_micros")).alias("timestamp"),
            *[F.col(f"_r.{s}").alias(s) for s in SENSORS],
            F.col("_r.decoded").alias("decoded"),
        )
    )


def readings_from_messages(decoded: DataFrame) -> DataFrame:
    """The decoded readings of messages (undecodable and null values skipped)."""
    return decoded.where(F.col("decoded")).select("deviceID", "timestamp", *SENSORS)


def publish_keyed_readings(readings: DataFrame, topic: str, partitions: int = 6) -> DataFrame:
    """Avro messages keyed by device, one per reading with a device id.

    The partition is a hash of the key bytes modulo `partitions`, so all messages of one
    device share a partition and keep their relative order there.
    """
    keyed = readings.where(F.col("deviceID").isNotNull())
    key = F.encode(F.col("deviceID"), "UTF-8")
    return keyed.select(
        key.alias("key"),
        encode_reading(
            F.col("deviceID"),
            F.unix_micros(F.col("timestamp")),
            *[F.col(s) for s in SENSORS],
        ).alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
    )


def write_messages(messages: DataFrame, target, topic: str | None = None) -> None:
    """Write messages to a Kafka topic (target = dict of Kafka options) or to a folder.

    A folder receives the key, value, topic and partition columns in folders by topic and
    partition. Every task writes its own rows, so the write is as parallel as the input
    however few broker partitions there are.
    """
    if isinstance(target, dict):
        out = messages.select("key", "value", "topic", "partition")
        out.write.format("kafka").options(**target).save()
        return
    (
        messages.select("key", "value", "topic", "partition")
        .sortWithinPartitions("topic", "partition")
        .write.mode("append")
        .partitionBy("topic", "partition")
        .parquet(target)
    )
