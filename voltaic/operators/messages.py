"""Checks on decoded broker messages, run before a day's ingest.

All functions take the output of `voltaic.sources.messages.decode_messages`. Grouping keys
are exact: device ids, key bytes and value bytes compare as stored. Heavy groups (a replaying
gateway can send a large share of all messages) are reduced with partial aggregation before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.time import day_window, seconds_between, utc_date
from voltaic.schemas import PAYLOAD_BYTES_PER_READING, READINGS_PER_DAY, SENSORS
from voltaic.sources.messages import record_time_in

# A well-formed device id: exactly ten upper-case letters and digits.
DEVICE_ID_PATTERN = r"^[A-Z0-9]+\z"
DEVICE_ID_LENGTH = 10


def _bad_sensor() -> F.Column:
    return F.greatest(*[(F.col(s).isNull() | F.isnan(F.col(s))).cast("int") for s in SENSORS]) == 1


def topic_offset_ranges(decoded_or_raw: DataFrame, topic: str, day) -> DataFrame:
    """First and last offset and message count of each partition for a day of record time.

    The range is [day 00:00:00.000, 23:59:59.999] in epoch milliseconds of the record time.
    """
    start, end = day_window(day)
    start_ms = int(start.timestamp() * 1000)
    end_ms = int(end.timestamp() * 1000) - 1
    m = decoded_or_raw
    if "record_time" in m.columns:
        m = m.withColumnRenamed("record_time", "timestamp")
    in_range = m.where((F.col("topic") == topic) & record_time_in(m, start, end))
    return (
        in_range.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("start_offset"),
            F.max("offset").alias("end_offset"),
            F.count(F.lit(1)).alias("messages"),
        )
        .select(
            "topic",
            "partition",
            F.lit(start_ms).cast("long").alias("start_ms"),
            F.lit(end_ms).cast("long").alias("end_ms"),
            "start_offset",
            "end_offset",
            "messages",
        )
    )


def message_quality_report(decoded: DataFrame) -> DataFrame:
    """Defect counts of the messages of each topic and record day.

    `repeated` counts messages whose key and value bytes equal those of an earlier-offset
    message of the same topic. It is computed from one partially aggregated row per
    (topic, key, value, day), so a gateway replaying the same payload many times never puts
    its copies in one task.
    """
    d = decoded.withColumn("day", utc_date("record_time"))
    is_decoded = F.col("decoded")
    counts = d.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("key").isNull()).alias("null_key"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(F.col("value").isNotNull() & ~is_decoded).alias("undecodable"),
        F.count_if(is_decoded & F.col("payload_id").isNull()).alias("null_payload_id"),
        F.count_if(is_decoded & F.col("timestamp").isNull()).alias("null_payload_time"),
        F.count_if(is_decoded & _bad_sensor()).alias("bad_sensor"),
        F.count_if(
            F.col("key").isNotNull()
            & F.col("payload_id").isNotNull()
            & (F.col("key").cast("string") != F.col("payload_id"))
        ).alias("key_mismatch"),
        F.count_if(
            F.col("deviceID").isNotNull()
            & ((F.length("deviceID") != DEVICE_ID_LENGTH) | ~F.col("deviceID").rlike(DEVICE_ID_PATTERN))
        ).alias("odd_id"),
    )
    per_day = (
        d.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("topic", "key", "value", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_offset"))
    )
    w = Window.partitionBy("topic", "key", "value")
    repeats = (
        per_day.withColumn("group_first", F.min("first_offset").over(w))
        .withColumn(
            "repeated", F.col("n") - F.when(F.col("first_offset") == F.col("group_first"), 1).otherwise(0)
        )
        .groupBy("topic", "day")
        .agg(F.sum("repeated").alias("repeated"))
    )
    return (
        counts.join(repeats, ["topic", "day"], "left")
        .withColumn("repeated", F.coalesce(F.col("repeated"), F.lit(0)).cast("long"))
        .select(
            "topic",
            "day",
            "messages",
            "null_key",
            "null_value",
            "undecodable",
            "null_payload_id",
            "null_payload_time",
            "bad_sensor",
            "key_mismatch",
            "odd_id",
            "repeated",
        )
    )


def quarantine_reason() -> F.Column:
    """First reason that keeps a decoded message from giving a clean reading, else null."""
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("decoded"), "undecodable")
        .when(F.col("deviceID").isNull(), "no_device")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(_bad_sensor(), "bad_sensor")
    )


def quarantine_bad_messages(decoded: DataFrame) -> DataFrame:
    """Every message that cannot give a clean reading, with the first reason that applies."""
    return (
        decoded.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason", "key", "value")
    )


def clean_messages(decoded: DataFrame) -> DataFrame:
    """The complement of `quarantine_bad_messages`: messages that give a clean reading."""
    return decoded.where(quarantine_reason().isNull())


def redelivered_messages(decoded: DataFrame) -> DataFrame:
    """Payloads (topic, key bytes, value bytes) delivered two or more times."""
    return (
        decoded.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("topic", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "topic",
            "key",
            "value",
            F.col("key").cast("string").alias("deviceID"),
            "copies",
            "first_seen",
            "last_seen",
        )
    )


def late_messages(decoded: DataFrame) -> DataFrame:
    """Messages recorded before their reading's time (ahead) or on a later UTC day (late_day)."""
    d = decoded.where(F.col("decoded") & F.col("timestamp").isNotNull())
    kind = F.when(F.col("timestamp") > F.col("record_time"), "ahead").when(
        utc_date("record_time") > utc_date("timestamp"), "late_day"
    )
    return (
        d.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "topic",
            "partition",
            "offset",
            "deviceID",
            F.col("timestamp").alias("payload_time"),
            F.col("record_time"),
            seconds_between("record_time", "timestamp").alias("lag_seconds"),
            "kind",
        )
    )


def delivery_lag_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delivery lag per topic and reading day.

    Uses Spark's mergeable quantile sketch, so each task summarises its rows before the
    shuffle; the rank error is at most `messages / accuracy`.
    """
    d = decoded.where(F.col("decoded") & F.col("timestamp").isNotNull())
    q = F.percentile_approx(seconds_between("record_time", "timestamp"), [0.5, 0.9, 0.99], accuracy)
    return (
        d.groupBy("topic", utc_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select(
            "topic",
            "day",
            "messages",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_daily_devices(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per topic and record day, with exact counts."""
    return decoded.groupBy("topic", utc_date("record_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("deviceID", rsd).alias("devices_approx"),
    )


def daily_volume_profile(decoded: DataFrame) -> DataFrame:
    """Devices, readings and payload bytes per topic and reading day against the 20 s cadence."""
    d = decoded.where(F.col("decoded") & F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull())
    return volume_columns(
        d.groupBy("topic", utc_date("timestamp").alias("day")).agg(
            F.count_distinct("deviceID").alias("devices"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def volume_columns(counts: DataFrame) -> DataFrame:
    """Derive payload bytes, expected readings and coverage from device and reading counts."""
    expected = F.col("devices") * F.lit(READINGS_PER_DAY)
    return counts.select(
        "topic",
        "day",
        F.col("devices").cast("long").alias("devices"),
        F.col("readings").cast("long").alias("readings"),
        (F.col("readings") * F.lit(PAYLOAD_BYTES_PER_READING)).cast("long").alias("payload_bytes"),
        expected.cast("long").alias("expected_readings"),
        F.try_divide(F.col("readings").cast("double"), expected.cast("double")).alias("coverage"),
    )
