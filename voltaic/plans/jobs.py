"""End-to-end batch jobs: messages -> silver -> gold, one day or a range of days.

Silver holds one row per (deviceID, period) of a batch: the four sensors' pooled Morlet
scalograms (64 scales x 64 time bins, flattened at (scale - 1) * 64 + bin), min-max scaled
per element across the batch. Gold adds the network's six class probabilities, the class
and its name. A batch is a (topic, day) partition; the day is chosen on the record time of
broker messages (or on the reading time of exported files) and the period is its start.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.time import batch_label, date_start, day_window, parse_date, previous_day, utc_date
from voltaic.operators.messages import clean_messages, quarantine_bad_messages
from voltaic.operators.model import load_parameters, score
from voltaic.operators.scaling import apply_minmax, fit_minmax
from voltaic.operators.scalograms import pooled_scalograms
from voltaic.operators.series import clean_readings
from voltaic.schemas import DEFAULT_TOPIC, READINGS_TOPIC, SENSORS, SILVER_COLUMNS
from voltaic.session import checkpointed
from voltaic.sources.messages import decode_messages, topic_range_scan
from voltaic.sources.tables import (
    BatchExists,
    batch_exists,
    by_device,
    gold_scan,
    silver_scan,
    write_gold,
    write_quarantine,
    write_silver,
)

# Days scaled in one job: their bounds (256 KB a day) are broadcast together.
DAYS_PER_JOB = 31
FEATURE_KEYS = ["day", "deviceID", "period"]


@dataclasses.dataclass
class BatchResult:
    """Rows written by a job (None when nothing was written) and its message counts."""

    rows: DataFrame | None
    counts: dict


def pooled_features(readings: DataFrame) -> DataFrame:
    """Unscaled pooled scalograms per (day, deviceID, period) of clean readings with a `day`.

    The result is checkpointed to the shared checkpoint folder: the transform is the
    expensive step, and both the fit and the scaling read it.
    """
    keyed = readings.withColumn("period", date_start("day")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The readings feed both the position sums and the per-hour totals; caching them
        # until the features are checkpointed decodes every message once.
        return checkpointed(pooled_scalograms(keyed, FEATURE_KEYS))
    finally:
        keyed.unpersist()


def scale_batches(pooled: DataFrame, topic: str) -> DataFrame:
    """Min-max scale pooled features on each day's own rows, giving silver rows."""
    bounds = fit_minmax(pooled, by=["day"])
    scaled = apply_minmax(pooled, bounds, by=["day"])
    return scaled.withColumn("topic", F.lit(topic)).select(*SILVER_COLUMNS)


def message_readings(decoded: DataFrame) -> DataFrame:
    """Clean readings of decoded messages with `day` = UTC date of the record time."""
    return clean_messages(decoded).select(
        "deviceID", "timestamp", *SENSORS, utc_date("record_time").alias("day")
    )


def silver_from_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Silver rows of every record day present in already-selected messages of one topic."""
    return scale_batches(pooled_features(message_readings(decode_messages(messages))), topic)


def reading_features(readings: DataFrame) -> DataFrame:
    """Unscaled features of every reading day present in exported readings."""
    return pooled_features(clean_readings(readings).withColumn("day", utc_date("timestamp")))


def silver_from_readings(readings: DataFrame, topic: str) -> DataFrame:
    """Silver rows of every reading day present in already-selected exported readings."""
    return scale_batches(reading_features(readings), topic)


def _days(first, last) -> list[dt.date]:
    a, b = parse_date(first), parse_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def _reason_counts(quarantined: DataFrame) -> dict:
    return {r["reason"]: r["n"] for r in quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}


def ingest_to_silver(
    spark: SparkSession,
    source,
    silver_root: str,
    as_of,
    topic: str = DEFAULT_TOPIC,
    quarantine_root: str | None = None,
) -> BatchResult:
    """Turn the previous day's messages of `topic` into the silver batch of that day.

    Undecodable, null and unusable messages are set aside in the quarantine table next to
    the batch and counted; the rest are ingested. A rerun replaces only this topic-day
    partition. A day without clean readings writes and returns no silver; a batch that an
    earlier run wrote for it stays in the table.
    """
    day = previous_day(as_of)
    start, end = day_window(day)
    decoded = decode_messages(topic_range_scan(spark, source, topic, start, end)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        quarantine_root = quarantine_root or silver_root.rstrip("/") + "_quarantine"
        quarantined = quarantine_bad_messages(decoded).withColumn("day", F.lit(day))
        write_quarantine(quarantined, quarantine_root)
        counts = _reason_counts(quarantined)
        pooled = pooled_features(message_readings(decoded))
    finally:
        decoded.unpersist()
    return BatchResult(_write_batch(pooled, silver_root, topic, day), counts)


def _write_batch(pooled: DataFrame, silver_root: str, topic: str, day) -> DataFrame | None:
    """Scale and write one day's features; None if there are none."""
    if pooled.isEmpty():
        return None
    write_silver(scale_batches(pooled, topic), silver_root)
    return silver_scan(pooled.sparkSession, silver_root, topic, day)


def readings_to_silver(
    spark: SparkSession, readings: DataFrame, silver_root: str, as_of, topic: str = READINGS_TOPIC
) -> BatchResult:
    """Build the silver batch of the day before `as_of` from exported reading files."""
    day = previous_day(as_of)
    start, end = day_window(day)
    selected = readings.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    return BatchResult(_write_batch(reading_features(selected), silver_root, topic, day), {})


def silver_backfill(
    spark: SparkSession, source, silver_root: str, first_day, last_day, topic: str = DEFAULT_TOPIC
) -> DataFrame | None:
    """Rebuild silver for every day in [first_day, last_day], each day scaled on its own rows.

    Days are processed `DAYS_PER_JOB` at a time, one Spark job each: a record belongs to the
    day of its record time, so one scan of the range feeds all its days.
    """
    days = _days(first_day, last_day)
    for i in range(0, len(days), DAYS_PER_JOB):
        block = days[i : i + DAYS_PER_JOB]
        start, _ = day_window(block[0])
        _, end = day_window(block[-1])
        messages = topic_range_scan(spark, source, topic, start, end)
        write_silver(silver_from_messages(messages, topic), silver_root)
    table = silver_scan(spark, silver_root, topic)
    if table is None:
        return None
    return table.where(F.col("day").between(F.lit(days[0]), F.lit(days[-1])))


def readings_backfill(
    spark: SparkSession, readings: DataFrame, silver_root: str, first_day, last_day, topic: str = READINGS_TOPIC
) -> DataFrame | None:
    """Silver from exported readings for every reading day in [first_day, last_day]."""
    days = _days(first_day, last_day)
    for i in range(0, len(days), DAYS_PER_JOB):
        block = days[i : i + DAYS_PER_JOB]
        start, _ = day_window(block[0])
        _, end = day_window(block[-1])
        selected = readings.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        write_silver(silver_from_readings(selected, topic), silver_root)
    table = silver_scan(spark, silver_root, topic)
    if table is None:
        return None
    return table.where(F.col("day").between(F.lit(days[0]), F.lit(days[-1])))


def spread_rows(silver: DataFrame, spark: SparkSession) -> DataFrame:
    """Silver rows spread over `spark.sql.shuffle.partitions` tasks before scoring.

    A 128 MB file split holds about 2,000 device-days of 64 KB, each needing 67 million
    multiply-adds, so scoring the splits as read would use only a handful of tasks.
    """
    return silver.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def _parameters(weights) -> dict:
    if isinstance(weights, dict):
        return weights
    return load_parameters(weights)


def predict_to_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    weights,
    as_of,
    topic: str = DEFAULT_TOPIC,
    overwrite: bool = False,
) -> DataFrame | None:
    """Score the silver batch of the day before `as_of` and write it as the gold batch.

    Returns the gold rows, or None when the silver batch is missing (nothing is written).
    Fails with BatchExists when the gold batch is already there, unless `overwrite`.
    """
    day = previous_day(as_of)
    silver = silver_scan(spark, silver_root, topic, day)
    if silver is None:
        return None
    if not overwrite and batch_exists(spark, gold_root, topic, day):
        raise BatchExists(f"gold batch {topic}/{day} already exists")
    write_gold(score(by_device(silver), _parameters(weights), spark), gold_root)
    return gold_scan(spark, gold_root, topic, day)


def gold_backfill(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    weights,
    first_day,
    last_day,
    topic: str = DEFAULT_TOPIC,
    overwrite: bool = False,
) -> DataFrame | None:
    """Score every silver batch in [first_day, last_day] into gold; days without silver are skipped.

    Without `overwrite`, an existing gold batch in the range fails the run before anything
    is written.
    """
    days = _days(first_day, last_day)
    silver_days = [d for d in days if batch_exists(spark, silver_root, topic, d)]
    if not silver_days:
        return None
    if not overwrite:
        taken = [d for d in silver_days if batch_exists(spark, gold_root, topic, d)]
        if taken:
            raise BatchExists(f"gold batches already exist for {topic}: {taken}")
    params = _parameters(weights)
    silver = silver_scan(spark, silver_root, topic).where(F.col("day").isin(*silver_days))
    write_gold(score(by_device(silver), params, spark), gold_root)
    return gold_scan(spark, gold_root, topic).where(F.col("day").isin(*silver_days))


def late_day_repair(
    spark: SparkSession, messages: DataFrame, silver_root: str, gold_root: str, weights, topic: str = DEFAULT_TOPIC,
    recorded_since=None,
) -> DataFrame | None:
    """Rebuild the batches of days whose readings were recorded on another day.

    The daily run takes what was recorded on a day, so after an outage a day lacks what came later
    and the next day holds it. Comparing both clocks finds those days: a day counts if any of its
    readings was recorded on another UTC day (on or after `recorded_since`, if given, so that a
    nightly repair looks for new arrivals only). All readings of such a day, whenever recorded, form
    its new silver and gold batch; other days' files stay as they are.

    Returns a row per device of the rebuilt days: `n` readings, of them `n_late` recorded on another
    day, the new class and the class that the gold table held before. None if no day is late.
    A repeated repair gives the same batches.
    """
    decoded = decode_messages(messages.where(F.col("topic") == topic))
    readings = clean_messages(decoded).select(
        "deviceID", "timestamp", *SENSORS, utc_date("timestamp").alias("day"), utc_date("record_time").alias("_recorded")
    )
    arrived = readings.where(F.col("_recorded") != F.col("day"))
    if recorded_since is not None:
        arrived = arrived.where(F.col("_recorded") >= F.lit(parse_date(recorded_since)))
    days = sorted(r["day"] for r in arrived.select("day").distinct().collect())
    if not days:
        return None
    params, reports = _parameters(weights), []
    for i in range(0, len(days), DAYS_PER_JOB):
        block = days[i : i + DAYS_PER_JOB]
        reports.append(_rebuild_days(spark, readings.where(F.col("day").isin(*block)), block, silver_root, gold_root, params, topic))
    return functools.reduce(DataFrame.unionByName, reports)


def _rebuild_days(spark, readings: DataFrame, days: list[dt.date], silver_root: str, gold_root: str, params: dict, topic: str) -> DataFrame:
    """Replace the batches of `days` by these readings and report each device's old and new class."""
    keys = ["deviceID", "period"]
    counts = readings.groupBy("deviceID", date_start("day").alias("period")).agg(
        F.count_if(F.col("_recorded") != F.col("day")).cast("int").alias("n_late")
    )
    gold = gold_scan(spark, gold_root, topic)
    if gold is None:
        counts = counts.withColumn("old_class", F.lit(None).cast("int"))
    else:
        before = gold.where(F.col("day").isin(*days)).select(*keys, F.col("fault_class").alias("old_class"))
        counts = counts.join(before, keys, "left")
    # Kept before the gold batches that it reads are replaced.
    counts = checkpointed(counts)
    write_silver(scale_batches(pooled_features(readings.drop("_recorded")), topic), silver_root)
    silver = silver_scan(spark, silver_root, topic).where(F.col("day").isin(*days))
    write_gold(score(by_device(silver), params, spark), gold_root)
    rebuilt = gold_scan(spark, gold_root, topic).where(F.col("day").isin(*days))
    return rebuilt.join(counts, keys).select(
        *keys, "n", "n_late", "old_class", "probabilities", "fault_class", "fault_name"
    )


def daily_fault_run(
    spark: SparkSession,
    source,
    weights,
    silver_root: str,
    gold_root: str,
    topic: str = DEFAULT_TOPIC,
    as_of=None,
    overwrite: bool = False,
) -> DataFrame | None:
    """The scheduled run: ingest yesterday's messages to silver, then predict to gold.

    `as_of` is read once (default: today in UTC) and used by both stages. Returns the gold
    rows with the batch name, or None when the day has no clean readings.
    """
    as_of = parse_date(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).date()
    ingested = ingest_to_silver(spark, source, silver_root, as_of, topic)
    if ingested.rows is None:
        return None
    gold = predict_to_gold(spark, silver_root, gold_root, weights, as_of, topic, overwrite)
    if gold is None:
        return None
    return gold.select(
        F.lit(batch_label(topic, as_of)).alias("batch"),
        "deviceID",
        "period",
        "n",
        "probabilities",
        "fault_class",
        "fault_name",
    )
