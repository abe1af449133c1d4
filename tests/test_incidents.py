"""The incident log on made-up windows that arrive in any order."""

import datetime as dt
import itertools
import os
import random

from voltaic.schemas import FAULT_CLASS_NAMES
from voltaic.streaming.incidents import add_windows, read_incidents

WIDTH = dt.timedelta(seconds=1280)
SCHEMA = "deviceID string, window_start timestamp, window_end timestamp, fault_class int"


def _windows(devices=4, days=3):
    """Made-up classes that change now and then; nights have no windows, one panel reports through midnight."""
    rng, rows = random.Random(4), []
    for d in range(devices):
        fault = 5
        for day in range(days):
            start = dt.datetime(2026, 6, 10 + day, 0 if d == 0 else 6)
            for i in range(67 if d == 0 else 12):
                fault = rng.randrange(6) if rng.random() < 0.2 else fault
                rows.append((f"PV{d}", start + i * WIDTH, start + (i + 1) * WIDTH, fault))
    return rows


def _expected(rows):
    out = set()
    for device, of in itertools.groupby(sorted(set(rows)), key=lambda r: r[0]):
        runs = [list(run) for _, run in itertools.groupby(of, key=lambda r: r[3])]
        for run in runs:
            if run[0][3] != 5:
                out.add((device, run[0][1], run[-1][2], run[0][3], FAULT_CLASS_NAMES[run[0][3]], len(run), run is not runs[-1]))
    return out


def test_log_is_current_after_each_batch_in_any_order(spark, scratch):
    rows = _windows()
    random.Random(1).shuffle(rows)
    seen = []
    for i in range(0, len(rows), 100):
        batch = rows[i : i + 100] + seen[:5]  # some windows come again
        seen += rows[i : i + 100]
        add_windows(spark, scratch, spark.createDataFrame(batch, SCHEMA), parts_per_day=2)
        found = [tuple(r) for r in read_incidents(spark, scratch).collect()]
        assert len(found) == len(set(found)) and set(found) == _expected(seen)


def test_new_windows_rewrite_only_their_days(spark, scratch):
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/rows") for f in names if f.endswith(".parquet")}
    rows = _windows()
    add_windows(spark, scratch, spark.createDataFrame(rows, SCHEMA), parts_per_day=1)
    before = files()
    late = ("PV1", dt.datetime(2026, 6, 11, 20), dt.datetime(2026, 6, 11, 20) + WIDTH, 2)
    add_windows(spark, scratch, spark.createDataFrame([late], SCHEMA), parts_per_day=1)
    assert before <= files() and len(files() - before) == 1
    assert {tuple(r) for r in read_incidents(spark, scratch).collect()} == _expected([*rows, late])
