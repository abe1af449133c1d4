import datetime as dt

import numpy as np
import pytest

from voltaic.functions import wavelets as wv
from voltaic.functions.time import utc_day_start
from voltaic.operators.scalograms import pooled_scalograms, wavelet_transform
from voltaic.operators.series import device_series
from voltaic.schemas import READING_SCHEMA, SENSORS


@pytest.mark.parametrize(
    "x, scale, expected",
    [
        ([0, 0, 1, 0, 0], 1, [0.006345, 0.118609, -0.123129, -0.123129, 0.118609]),
        ([0, 0, 1, 0, 0], 2, [0.245581, -0.350719, 0.176589, 0.176589, -0.350719]),
        ([0, 0, 1, 0, 0], 64, [0.122645, 0.124228, 0.125023, 0.125023, 0.124228]),
        ([1, 2, 3, 4], 1, [0.125935, 0.011822, -0.022597, -0.618336]),
        ([1, 2, 3, 4], 2, [-0.099477, 0.459935, -0.87065, 0.780268]),
    ],
)
def test_morlet_known_values(x, scale, expected):
    assert np.allclose(wv.cwt(x, "morl", [scale])[0], expected, atol=1e-6)


@pytest.mark.parametrize("name", ["morl", "mexh", "gaus1"])
def test_fft_matches_defining_sum(name):
    x = np.random.default_rng(1).normal(size=150)
    scales = [1, 2, 3, 7, 12]
    assert np.allclose(wv.cwt(x, name, scales), wv.cwt_direct(x, name, scales), atol=1e-10)


def test_a_short_series_takes_a_short_transform():
    """Windows of a stream hold a few readings, so their transform must not follow the widest filter."""
    for n in (1, 2, 9, 40):
        x = np.random.default_rng(n).normal(size=n)
        assert wv._fft_size(n, wv.halo("morl", wv.DEFAULT_SCALES)) <= 4 * n + 8
        assert np.allclose(wv.cwt(x, "morl", (1, 7, 64)), wv.cwt_direct(x, "morl", (1, 7, 64)), atol=1e-9)


def test_linear_and_shaped():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=100), rng.normal(size=100)
    assert np.allclose(wv.cwt(2 * a - 3 * b), 2 * wv.cwt(a) - 3 * wv.cwt(b))
    assert wv.cwt(a, "morl", range(1, 33)).size == 3200


@pytest.mark.parametrize("period, scale", [(10, 8), (20, 16), (40, 32)])
def test_sine_energy_peaks(period, scale):
    t = np.arange(4320)
    w = wv.cwt(np.sin(2 * np.pi * t / period))
    assert int(np.argmax((w**2).sum(axis=1))) + 1 == scale


def test_pool_bins():
    x = np.arange(64.0)[None, :]
    assert np.allclose(wv.pool(x, 64, "mean"), x)
    short = wv.pool(np.array([[1.0, -2.0, 3.0]]), 64, "mean_abs")
    assert short.shape == (1, 64) and set(np.round(short[0], 6)) == {1.0, 2.0, 3.0}
    lo, hi = wv.bin_edges(100)
    assert lo[0] == 0 and hi[-1] == 100 and np.all(hi > lo)


def _rows(device, day, values, copies=1):
    # Made-up readings for the test: one every 20 s from 06:00, each repeated `copies` times.
    start = dt.datetime(day.year, day.month, day.day, 6, tzinfo=dt.timezone.utc)
    rows = []
    for i, v in enumerate(values):
        ts = start + dt.timedelta(seconds=20 * i)
        rows += [(device, ts, float(v), float(v) / 2, float(20.0 + v % 3), float(v) * 10)] * copies
    return rows


def test_chunked_features_equal_whole_series(spark):
    rng = np.random.default_rng(3)
    day = dt.date(2026, 6, 15)
    values = np.round(rng.normal(size=700) * 20) / 4
    rows = _rows("PVAAAAAAAA", day, values, copies=3) + _rows("PVBBBBBBBB", day, values[:40])
    readings = spark.createDataFrame(rows, READING_SCHEMA).withColumn("period", utc_day_start("timestamp"))
    chunked = pooled_scalograms(readings, ["deviceID", "period"], chunk=256, chunks_per_task=2, with_energy=True)
    got = {r["deviceID"]: r for r in chunked.collect()}
    for device, series, n_copies in (("PVAAAAAAAA", values, 3), ("PVBBBBBBBB", values[:40], 1)):
        series_full = np.repeat(series, n_copies)
        assert got[device]["n"] == len(series_full)
        for s, scale in zip(SENSORS, (1.0, 0.5, None, 10.0)):
            x = series_full * scale if scale is not None else 20.0 + np.repeat(series % 3, n_copies)
            w = wv.cwt(x)
            assert np.allclose(np.array(got[device][s]).reshape(64, 64), wv.pool(w), atol=1e-9)
            assert np.allclose(got[device][f"energy_{s}"], (w**2).sum(axis=1), rtol=1e-9)


def test_full_transform_rows(spark):
    day = dt.date(2026, 6, 15)
    series = device_series(spark.createDataFrame(_rows("PVAAAAAAAA", day, [0, 0, 1, 0, 0]), READING_SCHEMA))
    rows = wavelet_transform(series, ["deviceID", "period"]).where("sensor = 'voltage'").orderBy("scale").collect()
    assert len(rows) == 64
    assert np.allclose(rows[0]["coefficients"], [0.006345, 0.118609, -0.123129, -0.123129, 0.118609], atol=1e-6)


def test_position_energy_equals_whole_series(spark):
    from voltaic.operators.scalograms import energy_by_position

    rng = np.random.default_rng(7)
    day = dt.date(2026, 6, 15)
    values = np.round(rng.normal(size=300) * 20) / 4
    rows = _rows("PVAAAAAAAA", day, values, copies=2)
    readings = spark.createDataFrame(rows, READING_SCHEMA).withColumn("period", utc_day_start("timestamp"))
    got = energy_by_position(readings, ["deviceID", "period"], chunk=128, chunks_per_task=2)
    voltage = sorted((r["index"], r["energy"]) for r in got.where("sensor = 'voltage'").collect())
    w = wv.cwt(np.repeat(values, 2))
    assert [i for i, _ in voltage] == list(range(600))
    assert np.allclose([e for _, e in voltage], (w**2).sum(axis=0), rtol=1e-9)


def test_hot_device_day_spreads_over_tasks(spark):
    from pyspark.sql import functions as F

    from voltaic.operators.scalograms import _chunk_groups

    rng = np.random.default_rng(8)
    values = np.round(rng.normal(size=400) * 20) / 4
    rows = _rows("PVHOT00001", dt.date(2026, 6, 15), values, copies=40)
    readings = spark.createDataFrame(rows, READING_SCHEMA).withColumn("period", utc_day_start("timestamp"))
    tasks = _chunk_groups(readings, ["deviceID", "period"], reach=513, span=1024)
    placed = tasks.select("chunk_group", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r["chunk_group"] for r in placed}) == 16
    assert len({r["task"] for r in placed}) > 1


@pytest.mark.parametrize("n", [1, 5, 63, 64, 65, 100, 1299, 4320])
def test_bins_are_nonempty_and_tile_long_series(n):
    lo, hi = wv.bin_edges(n)
    assert np.all(hi > lo) and np.all(np.diff(lo) >= 0) and hi.max() <= max(n, 1)
    if n >= 64:
        assert lo[0] == 0 and hi[-1] == n and np.array_equal(hi[:-1], lo[1:])
    x = np.random.default_rng(n).normal(size=(3, n))
    chunked = sum(wv.pool_partial(x[:, a : a + 17], a, n) for a in range(0, n, 17))
    assert np.allclose(chunked, wv.pool(x))
