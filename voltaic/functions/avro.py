"""Fixed-schema Avro codec for sensor readings, as Arrow-batched column functions.

A broker message value is a bare Avro record with no container header and six fields in
this order, each a union of null and its type:

    deviceID string, timestamp long (timestamp-micros), voltage float, current float,
    temperature float, irradiance float

Spark's own `from_avro` / `to_avro` need the external spark-avro package. These functions
do the same job for this one schema inside Arrow UDFs: the decoder and the encoder walk
whole batches with NumPy, one field at a time across all rows, so no Python code runs per
message. `encode_record` encodes a single reading and serves as the plain statement of the
format.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro field order of the reading record.
FIELDS = ("deviceID", "timestamp", "voltage", "current", "temperature", "irradiance")
FLOAT_FIELDS = FIELDS[2:]

# Avro schema of the reading record, for producers and external readers.
READING_AVRO_SCHEMA = """{
  "type": "record", "name": "Reading", "namespace": "solar",
  "fields": [
    {"name": "deviceID", "type": ["null", "string"]},
    {"name": "timestamp", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}]},
    {"name": "voltage", "type": ["null", "float"]},
    {"name": "current", "type": ["null", "float"]},
    {"name": "temperature", "type": ["null", "float"]},
    {"name": "irradiance", "type": ["null", "float"]}
  ]
}"""

DECODED_TYPE = T.StructType(
    [
        T.StructField("decoded", T.BooleanType()),
        T.StructField("payload_id", T.StringType()),
        T.StructField("ts_micros", T.LongType()),
    ]
    + [T.StructField(name, T.FloatType()) for name in FLOAT_FIELDS]
)


class UndecodableMessage(ValueError):
    """Raised in strict mode for a value that is not a complete reading record."""


def _varint(buf: np.ndarray, pos: np.ndarray, end: np.ndarray, active: np.ndarray):
    """Read one zig-zag varint per active row; returns (value, new pos, ok)."""
    n = pos.shape[0]
    raw = np.zeros(n, dtype=np.uint64)
    ok = active.copy()
    more = active.copy()
    last = buf.shape[0] - 1
    for k in range(10):
        inside = more & (pos < end)
        ok &= ~(more & ~inside)
        more &= inside
        byte = np.where(more, buf[np.minimum(pos, last)], 0).astype(np.uint64)
        raw |= (byte & np.uint64(0x7F)) << np.uint64(7 * k)
        pos = pos + more
        more &= (byte & np.uint64(0x80)) != 0
    ok &= ~more
    value = (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)
    return value, pos, ok


def _union_branch(buf, pos, end, ok):
    """Read a [null, T] union index; returns (has_value, pos, ok)."""
    idx, pos, ok = _varint(buf, pos, end, ok)
    ok &= (idx == 0) | (idx == 1)
    return ok & (idx == 1), pos, ok


def _gather(buf: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate buf[s:s+l] for every (s, l)."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, dtype=np.uint8)
    offsets = np.cumsum(lengths) - lengths
    index = np.repeat(starts - offsets, lengths) + np.arange(total)
    return buf[index]


def decode_values(values: pa.Array, strict: bool = False) -> pa.StructArray:
    """Decode a binary Arrow array of reading records into a struct array of DECODED_TYPE."""
    values = values.cast(pa.large_binary())
    n = len(values)
    offsets_buf, data_buf = values.buffers()[1], values.buffers()[2]
    offs = np.frombuffer(offsets_buf, dtype=np.int64)[values.offset : values.offset + n + 1]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    buf = np.concatenate([data, np.zeros(8, np.uint8)])
    present = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    pos = offs[:-1].copy()
    end = offs[1:].copy()

    ok = present.copy()
    has_id, pos, ok = _union_branch(buf, pos, end, ok)
    id_len, pos, ok2 = _varint(buf, pos, end, ok & has_id)
    ok &= ~has_id | ok2
    ok &= ~has_id | ((id_len >= 0) & (pos + np.maximum(id_len, 0) <= end))
    id_take = ok & has_id
    id_start = pos.copy()
    id_len = np.where(id_take, id_len, 0)
    pos = pos + id_len

    has_ts, pos, ok = _union_branch(buf, pos, end, ok)
    ts, pos, ok2 = _varint(buf, pos, end, ok & has_ts)
    ok &= ~has_ts | ok2

    floats = []
    for _ in FLOAT_FIELDS:
        has_f, pos, ok = _union_branch(buf, pos, end, ok)
        ok &= ~has_f | (pos + 4 <= end)
        starts = np.where(ok & has_f, pos, 0)
        raw = _gather(buf, starts, np.full(n, 4, dtype=np.int64)) if n else np.zeros(0, np.uint8)
        floats.append((has_f, raw.view("<f4") if n else np.zeros(0, np.float32)))
        pos = pos + np.where(has_f, 4, 0)

    if strict and bool((present & ~ok).any()):
        bad = int(np.argmax(present & ~ok))
        raise UndecodableMessage(f"value at batch row {bad} is not a complete reading record")

    id_lengths = np.where(ok & has_id, id_len, 0)
    id_bytes = _gather(buf, np.where(ok & has_id, id_start, 0), id_lengths)
    id_offsets = np.concatenate([[0], np.cumsum(id_lengths)]).astype(np.int64)
    id_valid = ok & has_id
    ids = pa.LargeStringArray.from_buffers(
        n,
        pa.py_buffer(id_offsets.tobytes()),
        pa.py_buffer(id_bytes.tobytes()),
        pa.py_buffer(np.packbits(id_valid, bitorder="little").tobytes()),
    )
    try:
        ids.validate(full=True)
    except pa.ArrowInvalid:
        # A payload id that is not UTF-8 makes its record undecodable.
        good = np.array([(not v) or _is_utf8(b) for v, b in zip(id_valid, _slices(id_bytes, id_offsets))])
        if strict and not good.all():
            raise UndecodableMessage("payload id is not UTF-8 text")
        ok &= good
        id_valid &= good
        ids = pa.array(
            [bytes(b).decode("utf-8") if v else None for v, b in zip(id_valid, _slices(id_bytes, id_offsets))],
            type=pa.large_string(),
        )

    children = [
        pa.array(ok, type=pa.bool_()),
        ids.cast(pa.string()),
        pa.array(ts, type=pa.int64(), mask=~(ok & has_ts)),
    ]
    for has_f, vals in floats:
        children.append(pa.array(vals, type=pa.float32(), mask=~(ok & has_f)))
    names = ["decoded", "payload_id", "ts_micros", *FLOAT_FIELDS]
    return pa.StructArray.from_arrays(children, names=names)


def _slices(data: np.ndarray, offsets: np.ndarray):
    for i in range(len(offsets) - 1):
        yield data[offsets[i] : offsets[i + 1]]


def _is_utf8(b: np.ndarray) -> bool:
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_record(device_id, ts_micros, voltage, current, temperature, irradiance) -> bytes:
    """Encode one reading as a bare Avro record (the inverse of `decode_values`)."""
    out = bytearray()
    if device_id is None:
        out += b"\x00"
    else:
        raw = device_id.encode("utf-8")
        out += b"\x02" + _zigzag(len(raw)) + raw
    if ts_micros is None:
        out += b"\x00"
    else:
        out += b"\x02" + _zigzag(int(ts_micros))
    for v in (voltage, current, temperature, irradiance):
        out += b"\x00" if v is None else b"\x02" + struct.pack("<f", v)
    return bytes(out)


def _lenient(values: pa.Array) -> pa.Array:
    return decode_values(values, strict=False)


def _strict(values: pa.Array) -> pa.Array:
    return decode_values(values, strict=True)


# Declared non-deterministic so the optimizer never copies the decoder into a pushed-down
# filter: each message is decoded exactly once, and filters on decoded fields run after it.
_decode_lenient = F.arrow_udf(_lenient, DECODED_TYPE).asNondeterministic()
_decode_strict = F.arrow_udf(_strict, DECODED_TYPE).asNondeterministic()


def _varint_sizes(values: np.ndarray) -> np.ndarray:
    """Bytes of the base-128 varint of each unsigned value."""
    sizes = np.ones(values.shape[0], dtype=np.int64)
    rest = values >> np.uint64(7)
    while rest.any():
        sizes += rest > 0
        rest = rest >> np.uint64(7)
    return sizes


def _put_varints(buf: np.ndarray, pos: np.ndarray, values: np.ndarray, rows: np.ndarray) -> None:
    """Write the varint of values[rows] at pos[rows], advancing pos."""
    v = values[rows].copy()
    at = pos[rows]
    more = np.ones(v.shape[0], dtype=bool)
    while more.any():
        byte = (v & np.uint64(0x7F)).astype(np.uint8)
        v = v >> np.uint64(7)
        cont = more & (v > 0)
        buf[at[more]] = byte[more] | np.where(cont[more], 0x80, 0).astype(np.uint8)
        at = at + more
        more = cont
    pos[rows] = at


def _zigzag_array(values: np.ndarray) -> np.ndarray:
    v = values.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)


def encode_values(ids: pa.Array, ts: pa.Array, *floats: pa.Array) -> pa.BinaryArray:
    """Encode whole Arrow columns of readings as bare Avro records, one field at a time."""
    n = len(ids)
    ids = ids.cast(pa.large_string())
    id_ok = ~np.asarray(ids.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    id_offsets = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset : ids.offset + n + 1]
    id_data = ids.buffers()[2]
    id_bytes = np.frombuffer(id_data, dtype=np.uint8) if id_data is not None else np.zeros(0, np.uint8)
    id_len = np.where(id_ok, id_offsets[1:] - id_offsets[:-1], 0)
    len_zz = (2 * id_len).astype(np.uint64)
    ts_ok = ~np.asarray(ts.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    ts_zz = _zigzag_array(ts.fill_null(0).to_numpy(zero_copy_only=False))
    float_ok = [~np.asarray(f.is_null().to_numpy(zero_copy_only=False), dtype=bool) for f in floats]
    float_vals = [f.cast(pa.float32()).fill_null(0).to_numpy(zero_copy_only=False).astype("<f4") for f in floats]

    size = 1 + np.where(id_ok, _varint_sizes(len_zz) + id_len, 0)
    size += 1 + np.where(ts_ok, _varint_sizes(ts_zz), 0)
    for ok in float_ok:
        size += 1 + 4 * ok
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    buf = np.zeros(int(offsets[-1]), dtype=np.uint8)
    pos = offsets[:-1].copy()

    buf[pos] = np.where(id_ok, 2, 0)
    pos += 1
    _put_varints(buf, pos, len_zz, np.nonzero(id_ok)[0])
    total = int(id_len.sum())
    if total:
        src = np.repeat(id_offsets[:-1] - np.cumsum(id_len) + id_len, id_len) + np.arange(total)
        dst = np.repeat(pos - np.cumsum(id_len) + id_len, id_len) + np.arange(total)
        buf[dst] = id_bytes[src]
    pos += id_len
    buf[pos] = np.where(ts_ok, 2, 0)
    pos += 1
    _put_varints(buf, pos, ts_zz, np.nonzero(ts_ok)[0])
    for ok, vals in zip(float_ok, float_vals):
        buf[pos] = np.where(ok, 2, 0)
        pos += 1
        rows = np.nonzero(ok)[0]
        if rows.size:
            buf[pos[rows, None] + np.arange(4)] = vals[rows].view(np.uint8).reshape(-1, 4)
        pos += 4 * ok
    data = pa.py_buffer(buf.tobytes())
    if offsets[-1] < 2**31:
        return pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), data])
    large = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets.tobytes()), data])
    return large.cast(pa.binary())


@F.arrow_udf(T.BinaryType())
def _encode(ids: pa.Array, ts: pa.Array, v: pa.Array, c: pa.Array, t: pa.Array, i: pa.Array) -> pa.Array:
    return encode_values(ids, ts, v, c, t, i)


def decode_reading(value: Column | str, strict: bool = False) -> Column:
    """Column of struct<DECODED_TYPE> decoding an Avro reading record.

    Lenient mode gives `decoded = false` and null fields for a null or incomplete value;
    strict mode fails the task on the first non-null value that does not decode.
    """
    col = F.col(value) if isinstance(value, str) else value
    return (_decode_strict if strict else _decode_lenient)(col)


def encode_reading(device_id, ts_micros, voltage, current, temperature, irradiance) -> Column:
    """Binary column holding each row's reading as a bare Avro record."""
    return _encode(device_id, ts_micros, voltage, current, temperature, irradiance)
