import datetime as dt
import math
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voltaic.functions.avro import UndecodableMessage, decode_values, encode_record
from voltaic.schemas import MESSAGE_SCHEMA
from voltaic.sources.messages import decode_messages

EXPECTED = bytes.fromhex(
    "02 14 50 56 30 30 30 30 30 30 30 31 02 80 80 89 82 e2 f5 86 06"
    " 02 00 00 02 42 02 00 00 04 41 02 00 00 c8 41 02 00 00 7a 44"
)
MICROS_2024 = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_encode_matches_known_bytes():
    assert encode_record("PV00000001", MICROS_2024, 32.5, 8.25, 25.0, 1000.0) == EXPECTED


def test_decode_known_bytes():
    row = decode_values(pa.array([EXPECTED], pa.binary())).to_pylist()[0]
    assert row == {
        "decoded": True, "payload_id": "PV00000001", "ts_micros": MICROS_2024,
        "voltage": 32.5, "current": 8.25, "temperature": 25.0, "irradiance": 1000.0,
    }


def test_bad_values_do_not_decode():
    values = [None, b"", EXPECTED[:-1], EXPECTED[:5], b"\x04", b"\x02\x14PV"]
    rows = decode_values(pa.array(values, pa.binary())).to_pylist()
    assert [r["decoded"] for r in rows] == [False] * len(values)
    assert all(r["payload_id"] is None and r["voltage"] is None for r in rows)


def test_null_fields_and_nan_are_kept_apart():
    raw = encode_record(None, None, float("nan"), None, 1.0, -9999.0)
    row = decode_values(pa.array([raw], pa.binary())).to_pylist()[0]
    assert row["decoded"] and row["payload_id"] is None and row["ts_micros"] is None
    assert math.isnan(row["voltage"]) and row["current"] is None
    assert row["irradiance"] == -9999.0


def test_strict_mode_fails_on_truncated_value():
    with pytest.raises(UndecodableMessage):
        decode_values(pa.array([EXPECTED, EXPECTED[:-3]], pa.binary()), strict=True)


floats = st.one_of(st.none(), st.floats(width=32, allow_nan=False))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.text(max_size=300)),
            st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
            floats, floats, floats, floats,
        ),
        max_size=20,
    )
)
def test_round_trip(rows):
    encoded = pa.array([encode_record(*r) for r in rows], pa.binary())
    decoded = decode_values(encoded).to_pylist()
    for original, got in zip(rows, decoded):
        assert got["decoded"]
        assert (got["payload_id"], got["ts_micros"]) == original[:2]
        for value, name in zip(original[2:], ("voltage", "current", "temperature", "irradiance")):
            expected = None if value is None else struct.unpack("<f", struct.pack("<f", value))[0]
            assert got[name] == expected


def test_decode_messages_prefers_the_key(spark):
    # Made-up broker records for the test: the key disagrees with the payload id once.
    ts = dt.datetime(2026, 6, 15, 12, tzinfo=dt.timezone.utc)
    rows = [
        (b"PVAAAAAAAA", encode_record("PVBBBBBBBB", MICROS_2024, 1.0, 2.0, 3.0, 4.0), "t", 0, 1, ts, 0),
        (None, encode_record("PVCCCCCCCC", MICROS_2024, 1.0, 2.0, 3.0, 4.0), "t", 0, 2, ts, 0),
        (b"pvaaaaaaaa ", EXPECTED[:-2], "t", 0, 3, ts, 0),
        (None, None, "t", 0, 4, ts, 0),
    ]
    out = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r["deviceID"] for r in out] == ["PVAAAAAAAA", "PVCCCCCCCC", "pvaaaaaaaa ", None]
    assert [r["payload_id"] for r in out] == ["PVBBBBBBBB", "PVCCCCCCCC", None, None]
    assert [r["decoded"] for r in out] == [True, True, False, False]
    assert out[0]["timestamp"] == dt.datetime(2024, 1, 1)


def test_kafka_options_cover_the_day():
    from voltaic.functions.time import day_bounds_ms
    from voltaic.sources.messages import kafka_batch_options

    start_ms, end_ms = day_bounds_ms("2024-01-16")
    opts = kafka_batch_options("solar.segment.01", start_ms, end_ms)
    assert opts["subscribe"] == "solar.segment.01"
    assert opts["startingTimestamp"] == "1705276800000"
    assert opts["endingTimestamp"] == "1705363200000"


def test_strict_decoding_fails_the_job(spark):
    from pyspark.errors import PythonException

    # Made-up broker record for the test: its value is cut short.
    ts = dt.datetime(2026, 6, 15, 12, tzinfo=dt.timezone.utc)
    rows = [(b"PVAAAAAAAA", EXPECTED[:-3], "t", 0, 1, ts, 0)]
    with pytest.raises(PythonException):
        decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), strict=True).collect()


def test_publish_then_decode_round_trips_readings(spark, sf_tiny):
    from pyspark.sql import functions as F

    from tests.helpers import rows
    from voltaic.schemas import SENSORS
    from voltaic.sources.messages import publish_keyed_readings

    readings = spark.read.parquet(f"{sf_tiny}/pv_readings.parquet")
    published = publish_keyed_readings(readings, "solar.segment.02", 6)
    assert published.where((F.col("partition") < 0) | (F.col("partition") > 5)).count() == 0
    assert published.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    framed = published.select(
        "key", "value", "topic", "partition", F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = decode_messages(framed).select("deviceID", "timestamp", *SENSORS)
    expected = readings.where(F.col("deviceID").isNotNull())
    assert rows(decoded.collect(), digits=9) == rows(expected.collect(), digits=9)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.text(max_size=300)),
            st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
            floats, floats, floats, floats,
        ),
        max_size=30,
    )
)
def test_batch_encoder_matches_single_records(rows):
    from voltaic.functions.avro import encode_values

    cols = list(zip(*rows)) if rows else [[]] * 6
    arrays = [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.int64())]
    arrays += [pa.array(c, pa.float32()) for c in cols[2:]]
    expected = []
    for r in rows:
        f32 = [None if v is None else struct.unpack("<f", struct.pack("<f", v))[0] for v in r[2:]]
        expected.append(encode_record(r[0], r[1], *f32))
    assert encode_values(*arrays).to_pylist() == expected
