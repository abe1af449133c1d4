"""Late days and energy losses on small fleets with results worked out by hand."""

import datetime as dt
import json
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from voltaic.functions.avro import encode_record
from voltaic.operators.energy import exact_medians, fault_energy_loss, fault_onset
from voltaic.operators.model import load_parameters, score
from voltaic.plans import jobs, runs
from voltaic.schemas import MESSAGE_SCHEMA, SENSORS
from voltaic.session import table
from voltaic.sources.messages import decode_messages, readings_from_messages

TOPIC = "solar.segment.01"
UTC = dt.timezone.utc


def _message(offset, device, at, recorded, voltage):
    value = encode_record(device, int(at.timestamp() * 1_000_000), voltage, 2.0 + voltage / 7, 30.0, 500.0 + voltage)
    return (device.encode(), value, TOPIC, 0, offset, recorded, 0)


@pytest.fixture(scope="module")
def outage(spark):
    """Made-up messages: on the 10th panel B fell silent at noon and sent the rest on the 11th."""
    rows = []
    for day in (10, 11, 12):
        for device in ("PVA", "PVB", "PVC"):
            for i in range(40):
                at = dt.datetime(2026, 6, day, 10, tzinfo=UTC) + dt.timedelta(minutes=6 * i)
                late = day == 10 and device == "PVB" and i >= 20
                rows.append(_message(len(rows), device, at, at + dt.timedelta(days=1 if late else 0, seconds=2), 20.0 + (i * (day + len(rows) % 3)) % 17))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if "day=" in d}


def test_only_late_days_are_rebuilt(spark, outage, sf_tiny, scratch):
    params = load_parameters(table(spark, sf_tiny, "cnn_weights"))
    silver, gold = f"{scratch}/silver", f"{scratch}/gold"
    jobs.silver_backfill(spark, outage, silver, "2026-06-10", "2026-06-12")
    jobs.gold_backfill(spark, silver, gold, params, "2026-06-10", "2026-06-12")
    old = {r["deviceID"]: r["fault_class"] for r in spark.read.parquet(gold).where("day = '2026-06-10'").collect()}
    before = _files(silver) | _files(gold)

    rows = {r["deviceID"]: r for r in jobs.late_day_repair(spark, outage, silver, gold, params).collect()}

    assert {d: (r["n"], r["n_late"], r["old_class"]) for d, r in rows.items()} == {
        "PVA": (40, 0, old["PVA"]), "PVB": (40, 20, old["PVB"]), "PVC": (40, 0, old["PVC"])}
    assert {r["period"] for r in rows.values()} == {dt.datetime(2026, 6, 10)}
    after = _files(silver) | _files(gold)
    other = lambda files: {f: t for f, t in files.items() if "day=2026-06-10" not in f}
    assert other(after) == other(before) and after != before

    # The same readings exported as files give the same batch.
    readings = readings_from_messages(decode_messages(outage)).where(F.to_date("timestamp") == "2026-06-10")
    expected = {r["deviceID"]: r for r in score(jobs.silver_from_readings(readings, TOPIC), params).collect()}
    for device, row in rows.items():
        assert row["probabilities"] == pytest.approx(expected[device]["probabilities"], abs=1e-6)
        assert row["fault_class"] == expected[device]["fault_class"]

    again = jobs.late_day_repair(spark, outage, silver, gold, params).collect()
    assert {r["deviceID"]: r["old_class"] for r in again} == {d: r["fault_class"] for d, r in rows.items()}
    assert jobs.late_day_repair(spark, outage, silver, gold, params, recorded_since="2026-06-12") is None


def test_late_days_without_stored_batches(spark, outage, sf_tiny, scratch):
    weights = table(spark, sf_tiny, "cnn_weights")
    rows = jobs.late_day_repair(spark, outage, f"{scratch}/silver", f"{scratch}/gold", weights).collect()
    assert len(rows) == 3 and all(r["old_class"] is None for r in rows)


def test_lookup_keeps_to_its_topic(spark, scratch, sf_tiny):
    gold = runs._empty(spark, runs.GOLD_SCHEMA).columns
    row = lambda topic, fault: (topic, dt.date(2026, 6, 10), "PVA", dt.datetime(2026, 6, 10), 1, [], [], [], [], [], fault, "x")
    both = spark.createDataFrame([row(TOPIC, 1), row("solar.segment.03", 2)], runs.GOLD_SCHEMA)
    both.select(*gold).write.partitionBy("topic", "day").parquet(f"{scratch}/gold")
    body = runs.device_result_lookup(spark, sf_tiny, "PVA", f"{scratch}/gold").first()["body"]
    assert json.loads(body)["fault_class"] == [1]


@pytest.mark.parametrize("count", [1, 2, 9, 10])
def test_medians_are_exact_with_ties_and_across_ranges(spark, count):
    values = {g: [float((i * 7 + g) % 5) for i in range(count * 40 if g else count)] for g in range(3)}
    rows = [(g, v, f"d{i}") for g, vs in values.items() for i, v in enumerate(vs)] + [(0, None, "x"), (9, None, "y")]
    medians = exact_medians(spark.createDataFrame(rows, "g int, v double, tie string"), "g", "v", "tie")
    assert {r["g"]: r["median"] for r in medians.collect()} == {g: statistics.median(v) for g, v in values.items()}


def test_energy_loss(spark):
    # Made-up readings. In Wh: panel A yields 1 per 10 of insolation, B 0.8, C 0.5, D has no light.
    day, hour = dt.datetime(2026, 6, 10, 12), 180
    light = {"PVA": (100.0, 10.0, 1000.0), "PVB": (80.0, 10.0, 1000.0), "PVC": (50.0, 5.0, 500.0), "PVD": (10.0, 1.0, -3.0)}
    rows = [(d, day + dt.timedelta(seconds=20 * i), v, a, 25.0, w) for d, (v, a, w) in light.items() for i in range(hour)]
    rows += rows[:50]  # sent twice
    odd = [(None, day, 1.0, 1.0, 1.0, 1.0), ("PVA", None, 1.0, 1.0, 1.0, 1.0), ("PVA", day, -9999.0, 1.0, 1.0, 1.0),
           ("PVA", day, 1.0, float("nan"), 1.0, 1.0), ("PVA", day, 1.0, 1.0, None, 1.0)]
    readings = spark.createDataFrame(rows + odd, "deviceID string, timestamp timestamp, " + ", ".join(f"{s} float" for s in SENSORS))
    gold = spark.createDataFrame([("PVB", day.date(), 3), ("PVZ", day.date(), 1)], "deviceID string, day date, fault_class int")
    got = {r["deviceID"]: tuple(r)[2:] for r in fault_energy_loss(readings, gold).collect()}
    # Yields per insolation are 1, 0.8 and 0.5: the middle one is 0.8.
    assert got["PVA"] == pytest.approx((1000, 1000, 800, -200, -0.25, None))
    assert got["PVB"] == pytest.approx((800, 1000, 800, 0, 0, 3))
    assert got["PVC"] == pytest.approx((250, 500, 400, 150, 0.375, None))
    assert got["PVD"] == pytest.approx((10, 0, 0, -10, None, None))
    # Without B two are left; the median is their mean, 0.75.
    got = {r["deviceID"]: r["expected_wh"] for r in fault_energy_loss(readings.where("deviceID != 'PVB'"), gold).collect()}
    assert got == pytest.approx({"PVA": 750, "PVC": 375, "PVD": 0})


def test_onset_is_the_best_split(spark):
    # Made-up panels: A drops to half its yield, B wavers, C never changes, D reported only once.
    rng, start, rows = random.Random(2), dt.datetime(2026, 6, 10, 8), []
    for i in range(60):
        light, at = 200.0 + 5 * i, start + dt.timedelta(seconds=20 * (i // 2))
        for device, factor in (("PVA", 0.2 if i < 40 else 0.1), ("PVB", 0.2 + rng.random() / 10), ("PVC", 0.25)):
            rows.append((device, at, 10.0, factor * light / 10 + (0.001 * (i % 3) if device == "PVA" else 0), 20.0 + i, light))
    rows += rows[:9] + [("PVD", start, 1.0, 1.0, 1.0, 1.0), ("PVA", start, 1.0, 1.0, float("inf"), 1.0), ("PVA", start, 1.0, 1.0, 1.0, -2.0)]
    readings = spark.createDataFrame(rows, "deviceID string, timestamp timestamp, " + ", ".join(f"{s} float" for s in SENSORS))
    got = {r["deviceID"]: r for r in fault_onset(readings).collect()}
    assert got.keys() == {"PVA", "PVB", "PVC"}
    assert got["PVC"]["onset"] is None and got["PVC"]["explained"] is None and got["PVC"]["yield_before"] == pytest.approx(0.25)
    assert got["PVA"]["onset"] == start + dt.timedelta(seconds=400)

    def fit(points):
        rate = sum(p * i for _, p, i in points) / sum(i * i for _, _, i in points)
        return rate, sum((p - rate * i) ** 2 for _, p, i in points)

    for device in ("PVA", "PVB"):
        points = {(r["timestamp"], r["voltage"] * r["current"], r["irradiance"]) for r in readings.collect()
                  if r["deviceID"] == device and r["irradiance"] > 0 and r["temperature"] < 1e9}
        splits = {t: (fit([p for p in points if p[0] < t]), fit([p for p in points if p[0] >= t])) for t, _, _ in points if t > start}
        onset = min(splits, key=lambda t: splits[t][0][1] + splits[t][1][1])
        (before, left), (after, right) = splits[onset]
        row = got[device]
        assert row["onset"] == onset
        assert (row["yield_before"], row["yield_after"], row["explained"]) == pytest.approx((before, after, 1 - (left + right) / fit(points)[1]), abs=1e-6)
