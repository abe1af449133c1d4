import datetime as dt
import math
import random

from voltaic.functions.avro import encode_record
from voltaic.operators.messages import (
    approx_daily_devices,
    daily_volume_profile,
    delivery_lag_quantiles,
    late_messages,
    message_quality_report,
    quarantine_bad_messages,
    redelivered_messages,
    topic_offset_ranges,
)
from voltaic.schemas import MESSAGE_SCHEMA
from voltaic.sources.messages import decode_messages

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 15, 12, tzinfo=UTC)
P0 = int(dt.datetime(2026, 6, 15, 11, 59, tzinfo=UTC).timestamp() * 1_000_000)


def _messages(spark):
    # Made-up broker records for the test, covering each defect once.
    good = encode_record("PVAAAAAAAA", P0, 1.0, 2.0, 3.0, 4.0)
    rows = [
        (b"PVAAAAAAAA", good, 0),
        (b"PVAAAAAAAA", good, 1),
        (b"PVAAAAAAAA", good, 2),
        (None, encode_record("PVBBBBBBBB", P0, 1.0, 2.0, 3.0, 4.0), 3),
        (b"pvcccccccc", encode_record("PVCCCCCCCC", P0, 1.0, float("nan"), 3.0, 4.0), 4),
        (b"PVDDDDDDDD", None, 5),
        (b"PVEEEEEEEE", good[:-1], 6),
        (None, encode_record(None, P0, 1.0, 2.0, 3.0, 4.0), 7),
        (b"PVFFFFFFFF", encode_record("PVFFFFFFFF", None, 1.0, 2.0, 3.0, 4.0), 8),
        (b"PVGGGGGGGG", encode_record("PVGGGGGGGG", P0 + 3_600_000_000, 1.0, 2.0, 3.0, 4.0), 9),
    ]
    table = [(k, v, "solar.segment.01", 0, off, T0 + dt.timedelta(seconds=off), 0) for k, v, off in rows]
    return decode_messages(spark.createDataFrame(table, MESSAGE_SCHEMA))


def test_quality_report_counts(spark):
    r = message_quality_report(_messages(spark)).collect()[0].asDict()
    assert r["messages"] == 10 and r["null_key"] == 2 and r["null_value"] == 1 and r["undecodable"] == 1
    assert r["null_payload_id"] == 1 and r["null_payload_time"] == 1 and r["bad_sensor"] == 1
    assert r["key_mismatch"] == 1 and r["odd_id"] == 1 and r["repeated"] == 2


def test_quarantine_reasons(spark):
    got = {r["offset"]: r["reason"] for r in quarantine_bad_messages(_messages(spark)).collect()}
    assert got == {4: "bad_sensor", 5: "null_value", 6: "undecodable", 7: "no_device", 8: "no_time"}


def test_redelivered_and_late(spark):
    d = _messages(spark)
    red = redelivered_messages(d).collect()
    assert len(red) == 1 and red[0]["copies"] == 3 and red[0]["deviceID"] == "PVAAAAAAAA"
    late = {r["offset"]: r["kind"] for r in late_messages(d).collect()}
    assert late == {9: "ahead"}


def test_volume_and_offsets(spark):
    d = _messages(spark)
    v = daily_volume_profile(d).collect()[0]
    assert v["devices"] == 4 and v["readings"] == 6 and v["payload_bytes"] == 6 * 34
    assert v["expected_readings"] == 4 * 4320
    raw = d.select("topic", "partition", "offset", d["record_time"].alias("timestamp"))
    o = topic_offset_ranges(raw, "solar.segment.01", "2026-06-15").collect()[0]
    assert (o["start_offset"], o["end_offset"], o["messages"]) == (0, 9, 10)
    assert (o["start_ms"], o["end_ms"]) == (1781481600000, 1781567999999)


def test_lag_quantiles_and_device_estimates_stay_near_the_exact_values(spark):
    # Made-up broker records for the test: two days, 300 and 7 devices, lags with ties and fast clocks.
    rng, rows, lags, devices = random.Random(3), [], {}, {}
    for day, count, fleet in ((15, 3000, 300), (16, 50, 7)):
        sent = dt.datetime(2026, 6, day, 12, tzinfo=UTC)
        for i in range(count):
            lag, device = rng.choice([-3.0, 1.0, rng.expovariate(0.1)]), f"PV{i % fleet:08d}"
            value = encode_record(device, int(sent.timestamp() * 1_000_000), 1.0, 2.0, 3.0, 4.0)
            rows.append((device.encode() if i % 3 else None, value, "t", 0, len(rows), sent + dt.timedelta(seconds=lag), 0))
            lags.setdefault(sent.date(), []).append(round(lag, 6))
            devices.setdefault(sent.date(), set()).add(device)
        # Counted as messages of their record day, but with neither device nor payload time.
        rows.append((None, None, "t", 0, len(rows), sent, 0))
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    found = {r["day"]: r for r in delivery_lag_quantiles(decoded).collect()}
    assert found.keys() == lags.keys()
    for day, exact in lags.items():
        exact.sort()
        assert found[day]["messages"] == len(exact)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank, slack = math.ceil(q * len(exact)), len(exact) / 100
            near = exact[max(0, math.ceil(rank - slack) - 1) : math.floor(rank + slack)]
            assert any(abs(found[day][name] - lag) < 2e-6 for lag in near)
    for r in approx_daily_devices(decoded).collect():
        known = len(devices[r["day"]])
        assert r["messages"] == len(lags[r["day"]]) + 1 and abs(r["devices_approx"] - known) <= max(1, 0.05 * known)
