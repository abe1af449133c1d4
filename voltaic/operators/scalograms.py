"""Wavelet scalograms of device series: full-resolution transforms, pooled images and energy.

Pooled features are built without ever holding a whole device-day in one task:

1. Exact repeated readings are collapsed into one row with a copy count (partial
   aggregation, so a gateway replaying a reading many times costs one row per reading).
2. Prefix sums of copies over the distinct readings of each device-day (per 15-minute
   bucket, plus each bucket's offset) give every reading its run of positions
   [run_start, run_start + copies) in the time-ordered series.
3. Positions are cut into chunks of `chunk` samples; each chunk also needs `halo` samples on
   either side, because the widest filter reaches that far. Runs are sent to every chunk
   group they touch and an Arrow-batched task transforms each chunk with FFTs, keeping only
   its pooled bin sums and scale energies.
4. The per-group partial sums are added up per device-day.

A device-day of ordinary length is one chunk, so steps 3-4 are one task per device-day; a
series inflated by copies is spread over as many tasks as its length needs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions import wavelets as wv
from voltaic.schemas import N_BINS, SENSORS

DEFAULT_CHUNK = 16384
CHUNKS_PER_TASK = 16
SERIES_AT_ONCE = 256


def sensor_runs(readings: DataFrame, keys: list[str], bucket_seconds: int = 900) -> DataFrame:
    """Distinct readings per key with their copy count and position run in the ordered series.

    Readings must already be clean (no null or NaN sensor). The order is by timestamp, then
    voltage, current, temperature and irradiance. Positions are a prefix sum of copies,
    computed in two levels so that no window holds more than `bucket_seconds` (15 minutes)
    of one key: a window within each (key, bucket), plus the bucket's offset from a window
    over per-bucket totals.
    """
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000))
    distinct = (
        readings.groupBy(*keys, "timestamp", *SENSORS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("_bucket", bucket)
    )
    # A bucket's total of copies is its number of readings, so the totals come straight from
    # the readings with partial aggregation, without a second pass over the distinct rows.
    totals = readings.groupBy(*keys, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_in_bucket"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = totals.select(
        *keys,
        "_bucket",
        (F.sum("_in_bucket").over(by_bucket) - F.col("_in_bucket")).alias("_offset"),
        F.sum("_in_bucket").over(Window.partitionBy(*keys)).alias("n"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy("timestamp", *SENSORS)
    local = distinct.withColumn("_local_end", F.sum("copies").over(within))
    return (
        local.join(offsets, [*keys, "_bucket"])
        .withColumn("run_end", F.col("_offset") + F.col("_local_end"))
        .withColumn("run_start", F.col("run_end") - F.col("copies"))
        .drop("_bucket", "_offset", "_local_end")
    )


def _sum_arrays(col: str, length: int) -> Column:
    """Element-wise sum of a group's arrays; most device-days have just one, which is taken as it is."""
    zero, parts = F.array_repeat(F.lit(0.0), length), F.collect_list(col)
    total = F.aggregate(parts, zero, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))
    return F.when(F.size(parts) == 1, F.element_at(parts, 1)).otherwise(total)


def _chunks(runs: pa.Table, chunk: int, per_task: int, reach: int):
    """Yield (n, core start, core end, stack start, stack) for each chunk of the task's group.

    The chunk's own positions are [core start, core end). The stack holds the four sensors
    from stack start over those positions plus `reach` on each side (within [0, n)), built
    from the runs of distinct readings and their copies.
    """
    n, group = (runs.column(c)[0].as_py() for c in ("n", "chunk_group"))
    starts = runs.column("run_start").to_numpy()
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], runs.column("run_end").to_numpy()[order]
    values = np.stack([runs.column(s).to_numpy()[order].astype(np.float64) for s in SENSORS])
    n_chunks = -(-n // chunk)
    for c in range(group * per_task, min((group + 1) * per_task, n_chunks)):
        core0, core1 = c * chunk, min(n, (c + 1) * chunk)
        s0, e0 = max(0, core0 - reach), min(n, core1 + reach)
        i0 = int(np.searchsorted(ends, s0, side="right"))
        i1 = int(np.searchsorted(starts, e0, side="left"))
        lengths = np.clip(ends[i0:i1], s0, e0) - np.clip(starts[i0:i1], s0, e0)
        yield n, core0, core1, s0, np.repeat(values[:, i0:i1], lengths, axis=1)


def _lists(rows: np.ndarray) -> pa.Array:
    """A list column with the rows of a matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _chunk_task(keys, wavelet, scales, width, pool_mode, chunk, per_task, reach, with_energy):
    n_scales = len(scales)

    def run(runs: pa.Table) -> pa.Table:
        pooled = np.zeros((len(SENSORS), n_scales, width))
        energy = np.zeros((len(SENSORS), n_scales))
        for n, core0, core1, s0, x in _chunks(runs, chunk, per_task, reach):
            w = wv.cwt(x, wavelet, scales)[..., core0 - s0 : core1 - s0]
            if pool_mode is not None:
                pooled += wv.pool_partial(w, core0, n, width, pool_mode)
            if with_energy:
                energy += np.einsum("sij,sij->si", w, w)
        row = {k: runs.column(k)[:1] for k in (*keys, "n")}
        if pool_mode is not None:
            row |= {s: _lists(pooled[i].reshape(1, -1)) for i, s in enumerate(SENSORS)}
        if with_energy:
            row |= {f"energy_{s}": _lists(energy[i : i + 1]) for i, s in enumerate(SENSORS)}
        return pa.table(row)

    return run


def _position_energy_task(keys, wavelet, scales, chunk, per_task, reach):
    def run(runs: pa.Table) -> pa.Table:
        schema = pa.schema([*[runs.schema.field(k) for k in keys], ("sensor", pa.string()), ("index", pa.int32()), ("energy", pa.float64())])
        parts = [schema.empty_table()]
        for _, core0, core1, s0, x in _chunks(runs, chunk, per_task, reach):
            w = wv.cwt(x, wavelet, scales)[..., core0 - s0 : core1 - s0]
            energy = np.einsum("sij,sij->sj", w, w)
            length = core1 - core0
            part = [pa.repeat(runs.column(k)[0], len(SENSORS) * length) for k in keys]
            part.append(pa.array(np.repeat(np.array(SENSORS, dtype=object), length), pa.string()))
            part.append(pa.array(np.tile(np.arange(core0, core1, dtype=np.int32), len(SENSORS))))
            parts.append(pa.Table.from_arrays([*part, pa.array(energy.ravel())], schema=schema))
        return pa.concat_tables(parts)

    return run


def _chunk_groups(readings: DataFrame, keys: list[str], reach: int, span: int) -> DataFrame:
    """Runs of distinct readings, each sent to every chunk group its positions (with halo) touch."""
    runs = sensor_runs(readings, keys)
    first = F.greatest(F.lit(0), F.floor((F.col("run_start") - reach) / span))
    last = F.least(F.floor((F.col("n") - 1) / span), F.floor((F.col("run_end") + reach - 1) / span))
    tasks = runs.withColumn("chunk_group", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    # Without this exchange the tasks would inherit the window's partitioning by key, and
    # every chunk group of a long series would run in the same task. The partition count is
    # given explicitly: adaptive execution sizes partitions by input bytes and would merge
    # these small inputs back together, although each chunk is heavy to transform.
    partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.repartition(partitions, *keys, "chunk_group")


def pooled_scalograms(
    readings: DataFrame,
    keys: list[str],
    wavelet: str = "morl",
    scales=wv.DEFAULT_SCALES,
    width: int = N_BINS,
    pool: str | None = "mean_abs",
    with_energy: bool = False,
    chunk: int = DEFAULT_CHUNK,
    chunks_per_task: int = CHUNKS_PER_TASK,
) -> DataFrame:
    """Per key: n and, per sensor, the pooled scalogram flattened at (scale - 1) * width + bin.

    `readings` are clean readings with the key columns. With `with_energy`, adds
    `energy_{sensor}`: the sum of squared coefficients per scale at full resolution.
    """
    scales = tuple(int(a) for a in scales)
    reach = wv.halo(wavelet, scales)
    tasks = _chunk_groups(readings, keys, reach, chunk * chunks_per_task)

    key_fields = [readings.schema[k] for k in keys]
    fields = key_fields + [T.StructField("n", T.LongType())]
    if pool is not None:
        fields += [T.StructField(s, T.ArrayType(T.DoubleType())) for s in SENSORS]
    if with_energy:
        fields += [T.StructField(f"energy_{s}", T.ArrayType(T.DoubleType())) for s in SENSORS]
    partial = tasks.groupBy(*keys, "chunk_group").applyInArrow(
        _chunk_task(keys, wavelet, scales, width, pool, chunk, chunks_per_task, reach, with_energy),
        T.StructType(fields),
    )
    sums = []
    if pool is not None:
        sums += [_sum_arrays(s, len(scales) * width).alias(s) for s in SENSORS]
    if with_energy:
        sums += [_sum_arrays(f"energy_{s}", len(scales)).alias(f"energy_{s}") for s in SENSORS]
    return partial.groupBy(*keys).agg(F.first("n").cast("int").alias("n"), *sums)


def pooled_series(series: DataFrame, keys: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """As `pooled_scalograms`, from whole series in arrays (`n` and the four sensors), without a shuffle.

    A series is transformed in chunks, so a long one takes no more memory. For series that are
    already in one row, such as windows of a stream; a day's readings spread better as rows.
    """
    scales = wv.DEFAULT_SCALES
    reach = wv.halo("morl", scales)

    def image(x: np.ndarray) -> np.ndarray:
        n, pooled = x.shape[-1], 0.0
        for start in range(0, n, chunk):
            end, first = min(n, start + chunk), max(0, start - reach)
            w = wv.cwt(x[..., first : end + reach], "morl", scales)[..., start - first : end - first]
            pooled = pooled + wv.pool_partial(w, start, n, N_BINS, "mean_abs")
        return pooled.reshape(len(SENSORS), -1)

    def run(batches):
        for batch in batches:
            # An image takes 128 KB however short its series is.
            for i in range(0, len(batch), SERIES_AT_ONCE):
                part = batch.slice(i, SERIES_AT_ONCE)
                arrays = zip(*[[v.values.to_numpy(zero_copy_only=False) for v in part.column(s)] for s in SENSORS])
                images = np.stack([image(np.stack(x).astype(np.float64)) for x in arrays], axis=1)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in (*keys, "n")], *map(_lists, images)], [*keys, "n", *SENSORS])

    fields = [*[series.schema[c] for c in (*keys, "n")], *[T.StructField(s, T.ArrayType(T.DoubleType())) for s in SENSORS]]
    return series.select(*keys, "n", *SENSORS).mapInArrow(run, T.StructType(fields))


def series_by_sensor(series: DataFrame, keys: list[str]) -> DataFrame:
    """Long form of `device_series`: one row per key and sensor with its value array."""
    return series.select(*keys, *SENSORS).unpivot(keys, list(SENSORS), "sensor", "x")


def _transform_rows(keys, wavelets, scales):
    def run(batches):
        for batch in batches:
            for i, series in enumerate(batch.column("x")):
                x = series.values.to_numpy(zero_copy_only=False)
                shared = [batch.column(c)[i] for c in (*keys, "sensor")]
                for wavelet in wavelets:
                    for part, w in wv.cwt_blocks(x, wavelet, scales):
                        ends = np.arange(len(part) + 1, dtype=np.int32) * len(x)
                        columns = [pa.repeat(v, len(part)) for v in (*shared, pa.scalar(wavelet))]
                        columns += [pa.array(part, pa.int32()), pa.ListArray.from_arrays(ends, w.ravel())]
                        yield pa.RecordBatch.from_arrays(columns, [*keys, "sensor", "wavelet", "scale", "coefficients"])

    return run


def wavelet_transform(series: DataFrame, keys: list[str], wavelets=("morl",), scales=wv.DEFAULT_SCALES) -> DataFrame:
    """Full-resolution transform: one row per key, sensor, wavelet and scale with all N coefficients.

    A row holds its whole series by definition. All wavelets are taken from one reading of the series,
    a few scales at a time.
    """
    scales = tuple(int(a) for a in scales)
    long = series_by_sensor(series, keys)
    fields = [series.schema[k] for k in keys] + [
        T.StructField("sensor", T.StringType()),
        T.StructField("wavelet", T.StringType()),
        T.StructField("scale", T.IntegerType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    ]
    return long.mapInArrow(_transform_rows(keys, tuple(wavelets), scales), T.StructType(fields))


def pooled_by_scale(pooled: DataFrame, keys: list[str], width: int = N_BINS, n_scales: int = 64) -> DataFrame:
    """One row per key, sensor and scale with its `width` pooled values."""
    long = pooled.select(*keys, *SENSORS).unpivot(keys, list(SENSORS), "sensor", "img")
    return long.select(
        *keys,
        "sensor",
        F.posexplode(F.sequence(F.lit(0), F.lit(n_scales - 1))).alias("_i", "_scale0"),
        "img",
    ).select(
        *keys,
        "sensor",
        (F.col("_scale0") + 1).cast("int").alias("scale"),
        F.slice("img", F.col("_scale0") * width + 1, width).alias("pooled"),
    )


def energy_by_scale(energies: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, sensor and scale (index 1..64) with its energy."""
    cols = {s: F.col(f"energy_{s}") for s in SENSORS}
    long = energies.select(*keys, *[c.alias(s) for s, c in cols.items()]).unpivot(keys, list(SENSORS), "sensor", "e")
    return long.select(*keys, "sensor", F.posexplode("e").alias("_i", "energy")).select(
        *keys, "sensor", (F.col("_i") + 1).cast("int").alias("index"), "energy"
    )


def energy_by_position(
    readings: DataFrame,
    keys: list[str],
    wavelet: str = "morl",
    scales=wv.DEFAULT_SCALES,
    chunk: int = DEFAULT_CHUNK,
    chunks_per_task: int = CHUNKS_PER_TASK,
) -> DataFrame:
    """One row per key, sensor and time position with the energy summed over scales.

    Computed chunk by chunk like the pooled features, so a long series is spread over tasks
    and each task emits only the rows of its own positions.
    """
    scales = tuple(int(a) for a in scales)
    reach = wv.halo(wavelet, scales)
    tasks = _chunk_groups(readings, keys, reach, chunk * chunks_per_task)
    fields = [readings.schema[k] for k in keys] + [
        T.StructField("sensor", T.StringType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("energy", T.DoubleType()),
    ]
    return tasks.groupBy(*keys, "chunk_group").applyInArrow(
        _position_energy_task(keys, wavelet, scales, chunk, chunks_per_task, reach), T.StructType(fields)
    )


def peak_energy_scale(energy: DataFrame, keys: list[str]) -> DataFrame:
    """The scale with the largest energy (smallest on ties), its energy and share of the total."""
    best = F.min_by(F.struct("index", "energy"), F.struct((-F.col("energy")).alias("e"), F.col("index").alias("i")))
    agg = energy.groupBy(*keys, "sensor").agg(best.alias("b"), F.sum("energy").alias("total"))
    return agg.select(
        *keys,
        "sensor",
        F.col("b.index").alias("peak_scale"),
        F.col("b.energy").alias("peak_energy"),
        F.when(F.col("total") != 0, F.col("b.energy") / F.col("total")).alias("share"),
    )
