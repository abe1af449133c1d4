import datetime as dt
import random

from pyspark.sql import functions as F

from voltaic.functions.time import batch_label, day_bounds_ms, day_window
from voltaic.operators.series import (
    device_day_coverage,
    device_reading_gaps,
    device_series,
    previous_day_filter,
    running_sensor_history,
)
from voltaic.schemas import READING_SCHEMA

UTC = dt.timezone.utc


def _ts(h, m=0, s=0, us=0, day=15):
    return dt.datetime(2026, 6, day, h, m, s, us, tzinfo=UTC)


def test_day_bounds_and_label():
    assert day_bounds_ms("2024-01-16") == (1705276800000, 1705363199999)
    assert batch_label("solar.segment.01", "2024-01-16") == (
        "solar.segment.01_2024-01-15T00-00-00_to_2024-01-15T23-59-59.parquet"
    )
    start, end = day_window("2026-03-08", "America/New_York")
    assert (end - start).total_seconds() == 23 * 3600


def test_previous_day_edges(spark):
    # Made-up readings for the test, on and around the day's edges.
    rows = [
        ("PV1", _ts(0), 1.0, 1.0, 1.0, 1.0),
        ("PV1", _ts(23, 59, 59, 999500), 2.0, 1.0, 1.0, 1.0),
        ("PV1", _ts(0, day=16), 3.0, 1.0, 1.0, 1.0),
        ("PV1", None, 4.0, 1.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    kept = sorted(r["voltage"] for r in previous_day_filter(df, "2026-06-16").collect())
    assert kept == [1.0, 2.0]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(r["voltage"] for r in previous_day_filter(df, "2026-06-16").collect()) == [1.0, 2.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_running_history_ties_and_nulls(spark):
    t = [_ts(1), _ts(2), _ts(3), _ts(3), _ts(4)]
    values = [1.0, None, 3.0, 4.0, 5.0]
    df = spark.createDataFrame([("PV1", ts, v, 0.0, 0.0, 0.0) for ts, v in zip(t, values)], READING_SCHEMA)
    out = running_sensor_history(df).orderBy("timestamp", "voltage").collect()
    got = [sorted(r["voltage_window_data"]) for r in out]
    assert got == [[1.0], [1.0], [1.0, 3.0, 4.0], [1.0, 3.0, 4.0], [1.0, 3.0, 4.0, 5.0]]


def test_running_history_spreads_a_busy_device_over_tasks(spark):
    # Made-up readings for the test: one busy device over days, with ties, gaps and odd rows, and others.
    rng = random.Random(1)
    rows = [("PV1", _ts(rng.randrange(24), rng.randrange(3), day=d), rng.choice([None, float(i)])) for d in (9, 10, 11, 15, 16, 20) for i in range(12)]
    rows += [("PV1", None, 7.0), ("PV1", None, None), (None, _ts(1), 1.0), (None, _ts(1, day=16), 2.0), ("", _ts(2), 3.0), ("pv1", _ts(2), None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "extra int, deviceID string, timestamp timestamp, voltage float")
    out = running_sensor_history(df).withColumn("_task", F.spark_partition_id()).collect()
    assert len({r["_task"] for r in out if r["deviceID"] == "PV1"}) > 1
    assert out[0].__fields__ == ["extra", "deviceID", "timestamp", "voltage", "voltage_window_data", "_task"]

    order = lambda at: (at is not None, at and at.timestamp())
    got = {r["extra"]: r["voltage_window_data"] for r in out}
    assert len(out) == len(rows)
    for i, (device, at, _) in enumerate(rows):
        assert sorted(got[i]) == sorted(v for d, t, v in rows if d == device and order(t) <= order(at) and v is not None)
    unique = df.dropDuplicates(["deviceID", "timestamp"]).where("voltage is not null and timestamp is not null and deviceID = 'PV1'")
    kept = {r["voltage"]: r["timestamp"] for r in unique.withColumn("voltage", F.col("extra").cast("float")).collect()}
    histories = running_sensor_history(unique.withColumn("voltage", F.col("extra").cast("float"))).collect()
    assert all([kept[v] for v in r["voltage_window_data"]] == sorted(t for t in kept.values() if t <= r["timestamp"]) for r in histories)


def test_series_order_repeats_and_exact_ids(spark):
    # Made-up readings for the test: shuffled, tied, repeated, NaN and an id that differs by case.
    nan = float("nan")
    rows = [
        ("PV1", _ts(2), 2.0, 1.0, 1.0, 1.0),
        ("PV1", _ts(1), 9.0, 1.0, 1.0, 1.0),
        ("PV1", _ts(1), 3.0, 1.0, 1.0, 1.0),
        ("PV1", _ts(2), 2.0, 1.0, 1.0, 1.0),
        ("PV1", _ts(3), nan, 1.0, 1.0, 1.0),
        ("pv1 ", _ts(3), 5.0, 1.0, 1.0, -9999.0),
    ]
    out = {r["deviceID"]: r for r in device_series(spark.createDataFrame(rows, READING_SCHEMA)).collect()}
    assert out["PV1"]["voltage"] == [3.0, 9.0, 2.0, 2.0] and out["PV1"]["n"] == 4
    assert out["pv1 "]["irradiance"] == [-9999.0]


def test_coverage_and_gaps(spark):
    # Made-up readings for the test, with a repeat, a gap and a reading after midnight.
    rows = [("PV1", _ts(10, 0, s), 1.0, 1.0, 1.0, 1.0) for s in (0, 20, 20, 40)]
    rows += [("PV1", _ts(10, 5, 0), 1.0, 1.0, 1.0, 1.0), ("PV1", _ts(0, 0, 30, day=16), 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    cov = {r["day"]: r for r in device_day_coverage(df).collect()}
    first = cov[dt.date(2026, 6, 15)]
    assert (first["readings"], first["distinct_times"], first["max_gap_seconds"]) == (5, 4, 260.0)
    assert cov[dt.date(2026, 6, 16)]["max_gap_seconds"] is None
    gaps = device_reading_gaps(df).orderBy("gap_start").collect()
    assert [g["gap_seconds"] for g in gaps] == [260.0, 50130.0]
