"""Per-element min-max scaling of pooled feature vectors, fitted per batch or from stored bounds.

Each of the 4,096 elements of a sensor's vector is scaled on its own across all rows of a
batch: (v - min) / (max - min), 0.5 where max = min. NaN is ignored by the fit and passes
through the transform; values outside stored bounds are not clipped.

The fit keeps one pair of element-wise minima and maxima per batch key and sensor in each
task, then merges those few vectors per key. What is shuffled grows with the tasks and the
vector length, not with the devices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schemas import SENSORS, vector_column

MOST_BATCHES = 64

Bounds = tuple[int, np.ndarray, np.ndarray]


def _vectors(column: pa.Array) -> list[np.ndarray | None]:
    """The rows of a list column as float vectors (null elements become NaN)."""
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    rows = np.split(flat, ends[:-1]) if len(column) else []
    return [v if ok else None for v, ok in zip(rows, column.is_valid().to_pylist())]


def _nullable(vector: np.ndarray) -> pa.Array:
    return pa.array(vector, mask=np.isnan(vector))


def _merge(found: dict[tuple, Bounds], key: tuple, rows: int, lo: np.ndarray, hi: np.ndarray) -> None:
    n, low, high = found.get(key, (0, lo, hi))
    found[key] = n + rows, np.fmin(low, lo), np.fmax(high, hi)


def fit_minmax(pooled: DataFrame, by: list[str] | None = None, sensors=SENSORS) -> DataFrame:
    """Bounds per batch key and sensor: `rows`, element-wise `min` and `max` (NaN ignored).

    A row without a sensor's vector does not count for that sensor. An element that is NaN in
    every row has null bounds.
    """
    by, sensors = list(by or []), tuple(sensors)
    keys = [*by, "sensor"]
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pooled.select(*by).schema)
    schema = f"{kinds}sensor string, rows long, min array<double>, max array<double>"

    def batch_of(found: dict[tuple, Bounds], types: list[pa.DataType]) -> pa.RecordBatch:
        columns = [pa.array([k[i] for k in found], t) for i, t in enumerate([*types, pa.string()])]
        columns.append(pa.array([rows for rows, _, _ in found.values()], pa.int64()))
        for side in (1, 2):
            columns.append(pa.array([_nullable(b[side]) for b in found.values()], pa.list_(pa.float64())))
        return pa.RecordBatch.from_arrays(columns, [*keys, "rows", "min", "max"])

    def per_task(batches):
        found, types = {}, []
        for batch in batches:
            types = [batch.schema.field(c).type for c in by]
            names = list(zip(*[batch.column(c).to_pylist() for c in by])) if by else [()] * len(batch)
            for sensor in sensors:
                for name, vector in zip(names, _vectors(batch.column(sensor))):
                    if vector is not None:
                        _merge(found, (*name, sensor), 1, vector, vector)
        if found:
            yield batch_of(found, types)

    def per_key(batches):
        found, types = {}, []
        for batch in batches:
            types = [batch.schema.field(c).type for c in by]
            names = zip(*[batch.column(c).to_pylist() for c in keys])
            parts = zip(names, batch.column("rows").to_pylist(), _vectors(batch.column("min")), _vectors(batch.column("max")))
            for part in parts:
                _merge(found, *part)
        if found:
            yield batch_of(found, types)

    partial = pooled.select(*by, *sensors).mapInArrow(per_task, schema)
    return partial.repartition(*keys).mapInArrow(per_key, schema)


def apply_minmax(pooled: DataFrame, bounds: DataFrame, by: list[str] | None = None, sensors=SENSORS) -> DataFrame:
    """Replace each sensor's pooled vector by `normalized_{sensor}_cwt_vector`.

    A batch key's bounds take 256 KB. Those of up to `MOST_BATCHES` keys are sent to the workers once
    and looked up there; callers scale longer histories in parts. A vector without bounds gives null.
    """
    by = list(by or [])
    found = bounds.select(*by, "sensor", "min", "max").limit(MOST_BATCHES * len(sensors) + 1).toArrow()
    if len(found) > MOST_BATCHES * len(sensors):
        raise ValueError(f"scale at most {MOST_BATCHES} batches at a time")
    keys = zip(*[found.column(c).to_pylist() for c in (*by, "sensor")])
    limits = dict(zip(keys, zip(*[_vectors(found.column(c).combine_chunks()) for c in ("min", "max")])))
    shipped = pooled.sparkSession.sparkContext.broadcast(limits)

    def scaled(sensor: str):
        @F.arrow_udf(T.ArrayType(T.FloatType()))
        def scale(vectors: pa.Array, *keys: pa.Array) -> pa.Array:
            shares, unknown, lengths = [np.zeros(0, np.float32)], [np.zeros(0, bool)], []
            names = zip(*[k.to_pylist() for k in keys]) if keys else [()] * len(vectors)
            for v, name in zip(_vectors(vectors), names):
                lo, hi = shipped.value.get((*name, sensor), (None, None))
                if v is None or lo is None or hi is None:
                    lengths.append(None)
                    continue
                width = hi - lo
                flat = width == 0
                shares.append(np.where(flat, 0.5, (v - lo) / np.where(flat, 1.0, width)).astype(np.float32))
                unknown.append(np.isnan(width))
                lengths.append(len(v))
            ends = np.cumsum([0, *[n or 0 for n in lengths]], dtype=np.int32)
            values = pa.array(np.concatenate(shares), mask=np.concatenate(unknown))
            return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([n is None for n in lengths], pa.bool_()))

        return scale(F.col(sensor), *[F.col(c) for c in by]).alias(vector_column(sensor))

    return pooled.select(*[c for c in pooled.columns if c not in sensors], *[scaled(s) for s in sensors])
