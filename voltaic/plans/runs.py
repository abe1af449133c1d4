"""Runnable reports and jobs over a folder of tables, each a function of (spark, tables_dir).

The folder holds the plant's tables as `{name}.parquet`: `pv_messages` (broker records),
`pv_readings` (exported readings), `fault_labels`, `app_metrics`, `lookup_requests` and
`cnn_weights`. Jobs that write silver or gold do so under a fresh folder in the shared
checkpoint location and return what they wrote, read back.

Run dates default to `DEFAULT_AS_OF`; reports over "all days" cover every record day found
in the messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.time import date_start, day_window, parse_date, previous_day, utc_date, utc_day_start
from voltaic.operators import energy as en
from voltaic.operators import evidence as ev
from voltaic.operators import messages as msg
from voltaic.operators import monitoring as mon
from voltaic.operators import scalograms as sc
from voltaic.operators import series as ser
from voltaic.operators import serving as srv
from voltaic.operators import training as tr
from voltaic.operators.model import load_parameters, score
from voltaic.operators.scaling import apply_minmax, fit_minmax
from voltaic.plans import adapting, jobs, training
from voltaic.schemas import (
    DEFAULT_TOPIC,
    GOLD_SCHEMA,
    READINGS_TOPIC,
    SENSORS,
    SILVER_SCHEMA,
    vector_column,
)
from voltaic.session import checkpointed, new_run_dir, table
from voltaic.sources import messages as src
from voltaic.sources.messages import decode_messages, readings_from_messages, topic_range_scan
from voltaic.sources.tables import gold_scan, silver_scan

# Run date used when none is given; its batch is the day before.
DEFAULT_AS_OF = dt.date(2026, 6, 16)
SERIES_KEYS = ["deviceID", "period"]


def _messages_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/pv_messages.parquet"


def _decoded(spark, tables_dir) -> DataFrame:
    return decode_messages(table(spark, tables_dir, "pv_messages"))


def _empty(spark, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def record_day_range(spark, tables_dir, topic: str = DEFAULT_TOPIC) -> tuple[dt.date, dt.date] | None:
    """First and last UTC record day of a topic's messages."""
    row = (
        table(spark, tables_dir, "pv_messages")
        .where(F.col("topic") == topic)
        .agg(F.min(utc_date("timestamp")).alias("a"), F.max(utc_date("timestamp")).alias("b"))
        .first()
    )
    return None if row["a"] is None else (row["a"], row["b"])


def reading_day_range(spark, tables_dir) -> tuple[dt.date, dt.date] | None:
    """First and last UTC day of the exported readings."""
    row = table(spark, tables_dir, "pv_readings").agg(
        F.min(utc_date("timestamp")).alias("a"), F.max(utc_date("timestamp")).alias("b")
    ).first()
    return None if row["a"] is None else (row["a"], row["b"])


# ---- broker messages -------------------------------------------------------------------


def avro_decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded (lenient mode), with its topic, partition and offset."""
    return _decoded(spark, tables_dir).select(
        "topic", "partition", "offset", "deviceID", "payload_id", "timestamp", *SENSORS, "decoded"
    )


def topic_offset_ranges(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, day=None) -> DataFrame:
    """Offsets of each partition for the record-time day before the default run date."""
    day = previous_day(DEFAULT_AS_OF) if day is None else parse_date(day)
    return msg.topic_offset_ranges(table(spark, tables_dir, "pv_messages"), topic, day)


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the messages of each topic and record day, to validate a batch before ingest."""
    return msg.message_quality_report(_decoded(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that cannot give a clean reading, with the first reason, so ingest can go on without it."""
    return msg.quarantine_bad_messages(_decoded(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once (retries, replaying gateways), with copies and first and last time."""
    return msg.redelivered_messages(_decoded(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages recorded on a later UTC day than their reading, or before their reading's own time."""
    return msg.late_messages(_decoded(spark, tables_dir))


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery lag per topic and reading day."""
    return msg.delivery_lag_quantiles(_decoded(spark, tables_dir))


def approx_daily_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per topic and record day, with exact message counts."""
    return msg.approx_daily_devices(_decoded(spark, tables_dir))


def daily_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices, readings and payload bytes per topic and reading day against the 20 s cadence."""
    return msg.daily_volume_profile(_decoded(spark, tables_dir))


def publish_keyed_readings(
    spark: SparkSession, tables_dir: str, topic: str = READINGS_TOPIC, partitions: int = 6
) -> DataFrame:
    """Exported readings as keyed Avro messages, written to a folder in broker-record shape."""
    out = src.publish_keyed_readings(table(spark, tables_dir, "pv_readings"), topic, partitions)
    target = new_run_dir(spark, "publish")
    src.write_messages(out, target)
    return spark.read.parquet(target).select("key", "value", "topic", "partition")


# ---- readings ---------------------------------------------------------------------------


def _readings(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "pv_readings")


def previous_day_filter(spark: SparkSession, tables_dir: str, as_of=None, tz: str = "UTC") -> DataFrame:
    """Readings of the calendar day before the run date in a time zone (default UTC)."""
    return ser.previous_day_filter(_readings(spark, tables_dir), as_of or DEFAULT_AS_OF, tz)


def device_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's time-ordered series of the four sensors per UTC day."""
    return ser.device_series(_readings(spark, tables_dir))


def running_sensor_history(spark: SparkSession, tables_dir: str, sensor: str = "voltage") -> DataFrame:
    """Each reading with its device's values of one sensor up to and including its time."""
    return ser.running_sensor_history(_readings(spark, tables_dir), sensor)


def device_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely each device reported each day against the 20 s cadence."""
    return ser.device_day_coverage(_readings(spark, tables_dir))


def device_reading_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Every interval longer than the threshold in which a device sent no reading."""
    return ser.device_reading_gaps(_readings(spark, tables_dir), threshold_seconds)


def reading_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaN, sentinel values and value range per device, day and sensor."""
    return ser.reading_quality_profile(_readings(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings with the number of copies of each (re-exported chunks collapse)."""
    return ser.dedupe_readings(_readings(spark, tables_dir))


# ---- wavelets ---------------------------------------------------------------------------


def _reading_series(spark, tables_dir) -> DataFrame:
    return ser.device_series(_readings(spark, tables_dir))


def _reading_pooled(spark, tables_dir, pool="mean_abs", with_energy=False, only=None) -> DataFrame:
    """Pooled scalograms (and scale energies) of the readings' device-days, or those in `only`."""
    clean = ser.clean_readings(_readings(spark, tables_dir)).withColumn("period", utc_day_start("timestamp"))
    if only is not None:
        clean = clean.join(only, SERIES_KEYS, "left_semi")
    return sc.pooled_scalograms(clean, SERIES_KEYS, pool=pool, with_energy=with_energy)


def cwt_morlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Morlet coefficients at scales 1..64 of every device-day and sensor series."""
    return sc.wavelet_transform(_reading_series(spark, tables_dir), SERIES_KEYS).drop("wavelet")


def cwt_wavelet_family(spark: SparkSession, tables_dir: str, wavelets=("mexh", "gaus1"), scales=range(1, 65)) -> DataFrame:
    """The transform with the Mexican-hat and first-Gaussian-derivative wavelets."""
    return sc.wavelet_transform(_reading_series(spark, tables_dir), SERIES_KEYS, wavelets, scales)


def scalogram_resize(spark: SparkSession, tables_dir: str, pool: str = "mean_abs") -> DataFrame:
    """64-bin pooled rows per device-day, sensor and scale."""
    return sc.pooled_by_scale(_reading_pooled(spark, tables_dir, pool), SERIES_KEYS)


def scalogram_energy(spark: SparkSession, tables_dir: str, by: str = "scale") -> DataFrame:
    """Energy of each series per wavelet scale (or per time position with by='pos')."""
    if by == "pos":
        clean = ser.clean_readings(_readings(spark, tables_dir)).withColumn("period", utc_day_start("timestamp"))
        return sc.energy_by_position(clean, SERIES_KEYS)
    return sc.energy_by_scale(_reading_pooled(spark, tables_dir, with_energy=True), SERIES_KEYS)


def peak_energy_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wavelet scale with the most energy per device-day and sensor, and its share."""
    energy = sc.energy_by_scale(_reading_pooled(spark, tables_dir, with_energy=True), SERIES_KEYS)
    return sc.peak_energy_scale(energy, SERIES_KEYS)


def class_mean_scalogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-by-cell mean pooled scalogram per inspected fault class, sensor and scale."""
    labels = table(spark, tables_dir, "fault_labels")
    by_scale = sc.pooled_by_scale(_reading_pooled(spark, tables_dir, only=tr.clean_labels(labels)), SERIES_KEYS)
    return tr.class_mean_scalogram(by_scale, labels)


def pca_per_scale(spark: SparkSession, tables_dir: str, k: int = 4, model_root: str | None = None) -> DataFrame:
    """Principal-component features per device-day; the fitted means and components are stored."""
    pooled = checkpointed(_reading_pooled(spark, tables_dir))
    target = model_root or new_run_dir(spark, "pca")
    tr.fit_pca_per_scale(pooled, k).write.mode("overwrite").parquet(target)
    return tr.project_pca(pooled, spark.read.parquet(target))


def _batch_pooled(spark, tables_dir, topic, as_of) -> DataFrame:
    day = previous_day(as_of)
    decoded = decode_messages(
        topic_range_scan(spark, _messages_path(tables_dir), topic, *day_window(day))
    )
    return jobs.pooled_features(jobs.message_readings(decoded))


def minmax_fit(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, as_of=None, store: str | None = None) -> DataFrame:
    """Element-wise bounds of one batch's pooled features, stored as a table."""
    bounds = fit_minmax(_batch_pooled(spark, tables_dir, topic, as_of or DEFAULT_AS_OF))
    target = store or new_run_dir(spark, "bounds")
    bounds.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def minmax_transform_stored(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, as_of=None, bounds_as_of=None
) -> DataFrame:
    """Scale a batch with bounds stored from the following day's batch instead of refitting."""
    as_of = parse_date(as_of or DEFAULT_AS_OF)
    bounds_as_of = parse_date(bounds_as_of) if bounds_as_of else as_of + dt.timedelta(days=1)
    stored = minmax_fit(spark, tables_dir, topic, bounds_as_of)
    pooled = _batch_pooled(spark, tables_dir, topic, as_of)
    return apply_minmax(pooled, stored).select(
        "deviceID", "period", "n", *[vector_column(s) for s in SENSORS]
    )


# ---- silver and gold --------------------------------------------------------------------


def ingest_to_silver(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, as_of=None) -> DataFrame:
    """The daily ingest: the previous day's messages of a topic to its silver batch, read back."""
    root = new_run_dir(spark, "silver")
    res = jobs.ingest_to_silver(spark, _messages_path(tables_dir), root, as_of or DEFAULT_AS_OF, topic)
    return res.rows if res.rows is not None else _empty(spark, SILVER_SCHEMA)


def readings_to_silver(spark: SparkSession, tables_dir: str, topic: str = READINGS_TOPIC, as_of=None) -> DataFrame:
    """The silver batch of one day built from exported reading files, read back."""
    root = new_run_dir(spark, "silver")
    res = jobs.readings_to_silver(spark, _readings(spark, tables_dir), root, as_of or DEFAULT_AS_OF, topic)
    return res.rows if res.rows is not None else _empty(spark, SILVER_SCHEMA)


def silver_backfill(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, first_day=None, last_day=None) -> DataFrame:
    """Silver of every day from `first_day` to `last_day` (default: all record days)."""
    if first_day is None or last_day is None:
        span = record_day_range(spark, tables_dir, topic)
        if span is None:
            return _empty(spark, SILVER_SCHEMA)
        first_day, last_day = first_day or span[0], last_day or span[1]
    root = new_run_dir(spark, "silver")
    out = jobs.silver_backfill(spark, _messages_path(tables_dir), root, first_day, last_day, topic)
    return out if out is not None else _empty(spark, SILVER_SCHEMA)


def _weights(spark, tables_dir) -> dict:
    return load_parameters(table(spark, tables_dir, "cnn_weights"))


def predict_to_gold(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, as_of=None) -> DataFrame:
    """Ingest a day to silver, then score it with the stored network into gold, read back."""
    as_of = as_of or DEFAULT_AS_OF
    run = new_run_dir(spark, "daily")
    jobs.ingest_to_silver(spark, _messages_path(tables_dir), f"{run}/silver", as_of, topic)
    gold = jobs.predict_to_gold(spark, f"{run}/silver", f"{run}/gold", _weights(spark, tables_dir), as_of, topic)
    return gold if gold is not None else _empty(spark, GOLD_SCHEMA)


def daily_fault_run(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, as_of=None) -> DataFrame:
    """The scheduled run for a topic and run date: ingest to silver, predict to gold, with the batch name."""
    run = new_run_dir(spark, "daily")
    out = jobs.daily_fault_run(
        spark, _messages_path(tables_dir), _weights(spark, tables_dir), f"{run}/silver", f"{run}/gold",
        topic, as_of or DEFAULT_AS_OF,
    )
    if out is None:
        schema = "batch string, deviceID string, period timestamp, n int, probabilities array<float>, " \
                 "fault_class int, fault_name string"
        return spark.createDataFrame([], schema)
    return out


def all_days_gold(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, gold_root: str | None = None
) -> tuple[str | None, DataFrame]:
    """Gold over every record day of the topic; returns (gold root, rows).

    Reads the stored table at `gold_root`, as the daily runs leave it, if one is given. Without
    it, silver and gold are built afresh from the messages.
    """
    if gold_root is None:
        return _build_gold(spark, tables_dir, topic)
    stored = gold_scan(spark, gold_root, topic)
    return (None, _empty(spark, GOLD_SCHEMA)) if stored is None else (gold_root, stored)


def _build_gold(
    spark: SparkSession, tables_dir: str, topic: str, first_day=None, last_day=None,
    overwrite: bool = False, gold_root: str | None = None,
) -> tuple[str | None, DataFrame]:
    if first_day is None or last_day is None:
        span = record_day_range(spark, tables_dir, topic)
        if span is None:
            return None, _empty(spark, GOLD_SCHEMA)
        first_day, last_day = first_day or span[0], last_day or span[1]
    run = new_run_dir(spark, "gold")
    gold_root = gold_root or f"{run}/gold"
    jobs.silver_backfill(spark, _messages_path(tables_dir), f"{run}/silver", first_day, last_day, topic)
    gold = jobs.gold_backfill(
        spark, f"{run}/silver", gold_root, _weights(spark, tables_dir), first_day, last_day, topic, overwrite
    )
    if gold is None:
        return None, _empty(spark, GOLD_SCHEMA)
    return gold_root, gold


def gold_backfill(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, first_day=None, last_day=None,
    overwrite: bool = False, gold_root: str | None = None,
) -> DataFrame:
    """Silver and gold from `first_day` to `last_day` (default: all record days).

    Gold goes to `gold_root`, by default a new folder. Without `overwrite`, a batch that is
    already there fails the run.
    """
    return _build_gold(spark, tables_dir, topic, first_day, last_day, overwrite, gold_root)[1]


def late_day_repair(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Build silver and gold as the daily runs do, then rebuild the days whose readings came on another day."""
    run = new_run_dir(spark, "repair")
    messages, weights = table(spark, tables_dir, "pv_messages"), _weights(spark, tables_dir)
    span = record_day_range(spark, tables_dir, topic)
    repaired = None
    if span is not None:
        jobs.silver_backfill(spark, messages, f"{run}/silver", *span, topic)
        jobs.gold_backfill(spark, f"{run}/silver", f"{run}/gold", weights, *span, topic)
        repaired = jobs.late_day_repair(spark, messages, f"{run}/silver", f"{run}/gold", weights, topic)
    if repaired is None:
        return _empty(spark, "deviceID string, period timestamp, n int, n_late int, old_class int, "
                             "probabilities array<float>, fault_class int, fault_name string")
    return repaired


def fault_energy_loss(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Energy each panel of all segments lost per day against the plant's median yield, with its predicted class."""
    return en.fault_energy_loss(_every_reading(spark, tables_dir), all_days_gold(spark, tables_dir, gold_root=gold_root)[1])


def _every_reading(spark, tables_dir) -> DataFrame:
    exported = _readings(spark, tables_dir).select("deviceID", "timestamp", *SENSORS)
    return readings_from_messages(_decoded(spark, tables_dir)).unionByName(exported)


def fault_onset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each panel's output per sunlight changed most on each day, over the readings of all segments."""
    return en.fault_onset(_every_reading(spark, tables_dir))


def electrical_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel's daily voltage and current against other panels' in the same light and temperature."""
    return en.electrical_deviation(_every_reading(spark, tables_dir))


def fault_evidence(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """On which sensor and part of the day each fault prediction of a topic rests, over all its record days."""
    messages = table(spark, tables_dir, "pv_messages").where(F.col("topic") == topic)
    readings = jobs.message_readings(decode_messages(messages)).withColumn("period", date_start("day"))
    gold = all_days_gold(spark, tables_dir, topic)[1]
    return ev.fault_evidence(gold, readings, _weights(spark, tables_dir))


def cnn_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities of every silver row of both segments, all days."""
    silver = jobs.spread_rows(_both_segments_silver(spark, tables_dir), spark)
    return score(silver, _weights(spark, tables_dir), spark).select("deviceID", "period", "probabilities")


def _both_segments_silver(spark, tables_dir, labels: DataFrame | None = None) -> DataFrame:
    """Silver of every day of both segments, or of the days in `labels`.

    A labelled day keeps all its devices, as each day is scaled on its own rows.
    """
    run = new_run_dir(spark, "silver")
    messages, readings = table(spark, tables_dir, "pv_messages"), _readings(spark, tables_dir)
    if labels is not None:
        days = labels.select(utc_date("period").alias("_day")).distinct()
        messages, readings = (t.join(days, utc_date(t["timestamp"]) == days["_day"], "left_semi") for t in (messages, readings))
    span = record_day_range(spark, tables_dir, DEFAULT_TOPIC)
    if span is not None:
        jobs.silver_backfill(spark, messages, f"{run}/messages", span[0], span[1], DEFAULT_TOPIC)
    rspan = reading_day_range(spark, tables_dir)
    if rspan is not None:
        jobs.readings_backfill(spark, readings, f"{run}/readings", rspan[0], rspan[1], READINGS_TOPIC)
    found = _read_both_segments(spark, run)
    return _empty(spark, SILVER_SCHEMA) if found is None else found


def _read_both_segments(spark, run: str) -> DataFrame | None:
    parts = []
    for sub, topic in (("messages", DEFAULT_TOPIC), ("readings", READINGS_TOPIC)):
        rows = silver_scan(spark, f"{run}/{sub}", topic)
        if rows is not None:
            parts.append(rows)
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelled_training_set(spark: SparkSession, tables_dir: str, validation_fraction: float = 0.2) -> DataFrame:
    """Labelled device-days of both segments with their tensors and a per-device train/validation split."""
    labels = table(spark, tables_dir, "fault_labels")
    return tr.labelled_training_set(_both_segments_silver(spark, tables_dir, labels), labels, validation_fraction)


def _scored_examples(spark, tables_dir, validation_fraction=0.2) -> DataFrame:
    labels = table(spark, tables_dir, "fault_labels")
    examples = tr.labelled_examples(_both_segments_silver(spark, tables_dir, labels), labels, validation_fraction)
    return score(jobs.spread_rows(examples, spark), _weights(spark, tables_dir), spark)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and cross-entropy of the stored network on the labelled examples, per split and overall."""
    return tr.classification_metrics(_scored_examples(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples by split, true label and predicted class."""
    return tr.confusion_matrix(_scored_examples(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspected device-days whose labels disagree, which training leaves out."""
    return tr.label_conflicts(table(spark, tables_dir, "fault_labels"))


# ---- serving ----------------------------------------------------------------------------


def _most_requested(spark, tables_dir) -> str | None:
    top = srv.top_requested_devices(table(spark, tables_dir, "lookup_requests"), 1).first()
    return None if top is None else top["device_param"]


def device_result_lookup(
    spark: SparkSession, tables_dir: str, device_id: str | None = None, gold_root: str | None = None, day=None
) -> DataFrame:
    """Lookup of one device (default: the most requested one) over the gold of all days, or of one `day`."""
    device_id = device_id if device_id is not None else _most_requested(spark, tables_dir) or ""
    return srv.device_result_lookup(all_days_gold(spark, tables_dir, gold_root=gold_root)[1], device_id, day)


def device_fault_history(spark: SparkSession, tables_dir: str, device_id: str | None = None, gold_root: str | None = None) -> DataFrame:
    """One device's classified days, newest first (default: the most requested device)."""
    device_id = device_id if device_id is not None else _most_requested(spark, tables_dir) or ""
    return srv.device_fault_history(all_days_gold(spark, tables_dir, gold_root=gold_root)[1], device_id)


def lookup_requests_answer(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Every logged lookup request answered with the JSON body its raw parameter gets."""
    return srv.lookup_requests_answer(table(spark, tables_dir, "lookup_requests"), all_days_gold(spark, tables_dir, gold_root=gold_root)[1])


def latest_device_status(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Newest class per device, merged into a status table."""
    gold = all_days_gold(spark, tables_dir, gold_root=gold_root)[1]
    updates = srv.latest_device_status(gold)
    return srv.upsert_status(spark, new_run_dir(spark, "status"), updates).select(
        "deviceID", "period", "fault_class", "fault_name"
    )


def fault_class_daily_counts(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Devices per predicted class and day, with their share of the day's fleet."""
    return srv.fault_class_daily_counts(all_days_gold(spark, tables_dir, gold_root=gold_root)[1])


def fault_transitions(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Devices whose predicted class changed from their previous classified day."""
    return srv.fault_transitions(all_days_gold(spark, tables_dir, gold_root=gold_root)[1])


def fault_streaks(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Devices currently in a fault class, with the length of their current streak."""
    return srv.fault_streaks(all_days_gold(spark, tables_dir, gold_root=gold_root)[1])


def device_fault_trend(spark: SparkSession, tables_dir: str, last_days: int = 7, gold_root: str | None = None) -> DataFrame:
    """Per device, the share of each predicted class over its last classified days."""
    return srv.device_fault_trend(all_days_gold(spark, tables_dir, gold_root=gold_root)[1], last_days)


def fault_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.3, day=None, gold_root: str | None = None) -> DataFrame:
    """Device-days newly classified into a fault with high probability, over the gold of all days."""
    return srv.fault_alerts(all_days_gold(spark, tables_dir, gold_root=gold_root)[1], threshold, day)


def top_requested_devices(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most requested device parameters in the lookup log."""
    return srv.top_requested_devices(table(spark, tables_dir, "lookup_requests"), k)


# ---- cluster metrics --------------------------------------------------------------------


def _metrics(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "app_metrics")


def capacity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU, memory, storage and workers per minute, worker type and pool, with pool totals."""
    return mon.capacity_rollup(_metrics(spark, tables_dir))


def worker_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application and minute, the share of pre-initialised workers that are running."""
    return mon.worker_utilization(_metrics(spark, tables_dir))


def worker_utilization_gauge(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """One utilisation per application over a period, from average worker counts."""
    return mon.worker_utilization_gauge(_metrics(spark, tables_dir), start, end)


def job_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application and minute, the summed counters of the eight job states."""
    return mon.job_state_counts(_metrics(spark, tables_dir))


def job_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application and day, jobs succeeded, failed and cancelled, and the success rate."""
    return mon.job_outcomes_daily(_metrics(spark, tables_dir))


def capacity_usage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vCPU-hours and memory and storage GB-hours per application, day, worker type and pool."""
    return mon.capacity_usage_hours(_metrics(spark, tables_dir))


def preinit_capacity_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle and on-demand hours for each possible number of pre-initialised workers, per application and type."""
    return mon.preinit_capacity_plan(_metrics(spark, tables_dir))


def metric_minute_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application minutes whose metric samples are missing, repeated or null."""
    return mon.metric_minute_completeness(_metrics(spark, tables_dir))


# ---- training ---------------------------------------------------------------------------


def train_fault_classifier(
    spark: SparkSession, tables_dir: str, epochs: int = 10, batch_size: int = 368, seed: int = 0,
    store_root: str | None = None,
) -> DataFrame:
    """Train the network on labelled device-days of both segments; returns the epoch history."""
    labels = table(spark, tables_dir, "fault_labels")
    examples = tr.labelled_examples(_both_segments_silver(spark, tables_dir, labels), labels)
    _, history = training.train_network(
        spark, examples, epochs, batch_size, seed, store_root or new_run_dir(spark, "model")
    )
    return history


def _all_examples(spark, tables_dir) -> DataFrame:
    labels = table(spark, tables_dir, "fault_labels")
    return tr.labelled_examples(_both_segments_silver(spark, tables_dir, labels), labels)


def finetune_output_layer(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Retrain the stored network's last layer on the plant's labels; classes before and after per example."""
    return adapting.finetune_output_layer(
        spark, jobs.spread_rows(_all_examples(spark, tables_dir), spark), _weights(spark, tables_dir),
        store_root=store_root or new_run_dir(spark, "adapted-model"),
    )


def tune_fault_classifier(spark: SparkSession, tables_dir: str, folds: int = 3, epochs: int = 10, store_root: str | None = None) -> DataFrame:
    """Accuracy and loss of each training setting by cross-validation; the best one is trained and stored."""
    return adapting.tune_fault_classifier(
        spark, _all_examples(spark, tables_dir), folds=folds, epochs=epochs, store_root=store_root or new_run_dir(spark, "tuned-model")
    )


def _both_segments_pooled(spark, tables_dir, only: DataFrame) -> DataFrame:
    """Unscaled pooled scalograms of both segments for the device-days in `only`."""

    def chosen(readings):
        return readings.withColumn("period", date_start("day")).join(only, SERIES_KEYS, "left_semi").drop("period")

    decoded = decode_messages(table(spark, tables_dir, "pv_messages").where(F.col("topic") == DEFAULT_TOPIC))
    from_messages = jobs.pooled_features(chosen(jobs.message_readings(decoded))).drop("day")
    clean = ser.clean_readings(_readings(spark, tables_dir)).withColumn("day", utc_date("timestamp"))
    from_files = jobs.pooled_features(chosen(clean)).drop("day")
    return from_messages.unionByName(from_files)


def boosted_tree_classify(
    spark: SparkSession, tables_dir: str, k: int = 4, validation_fraction: float = 0.2, seed: int = 0
) -> DataFrame:
    """One-vs-rest boosted trees on per-scale PCA features of the labelled device-days."""
    labels = tr.clean_labels(table(spark, tables_dir, "fault_labels"))
    pooled = _both_segments_pooled(spark, tables_dir, labels)
    features = tr.project_pca(pooled, tr.fit_pca_per_scale(pooled, k))
    examples = tr.labelled_examples(features, table(spark, tables_dir, "fault_labels"), validation_fraction)
    return training.boosted_tree_classify(spark, examples, seed, store_root=new_run_dir(spark, "boosted-trees"))
