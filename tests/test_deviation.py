"""Panels' voltage and current against others', and the evidence behind predictions, on made-up fleets."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from voltaic.functions.wavelets import bin_edges
from voltaic.operators.energy import electrical_deviation
from voltaic.operators.model import score
from voltaic.operators.series import device_series
from voltaic.schemas import READING_SCHEMA
from voltaic.session import table

START = dt.datetime(2026, 6, 10, 8)


def _fleet(devices=5, days=2, count=40):
    """Made-up readings; the last panel gives half the current of the others."""
    rng, rows = random.Random(5), []
    for d in range(devices):
        for day in range(days):
            for i in range(count + 7 * d):
                at = START + dt.timedelta(days=day, seconds=20 * i)
                factor = 0.5 if d == devices - 1 else 1.0
                rows.append((f"PV{d}", at, 30.0 + rng.random(), factor * (5 + rng.random()), 20.0 + i % 9, 300.0 + 3 * i))
    return rows


def _expected_deviation(rows):
    distinct = {r for r in rows if None not in r and not any(math.isnan(v) or math.isinf(v) or v == -9999 for v in r[2:]) and r[5] > 0}
    condition = lambda r: (math.floor(r[5] / 50), math.floor(r[4] / 5))
    held = defaultdict(lambda: defaultdict(list))
    for r in distinct:
        held[condition(r)][r[0]].append(r)
    typical = {
        c: [statistics.median(statistics.median(r[k] for r in own) for own in of.values()) for k in (2, 3)]
        for c, of in held.items() if len(of) > 1
    }
    days = defaultdict(list)
    for r in distinct:
        days[r[0], r[1].date()].append(r)
    out = {}
    for key, own in days.items():
        compared = [(r, typical[condition(r)]) for r in own if min(typical.get(condition(r), [0])) > 0]
        ratios = [statistics.median(r[2 + k] / t[k] for r, t in compared) if compared else None for k in (0, 1)]
        out[key] = (len(own), len(compared), *ratios)
    return out


def test_deviation_matches_brute_force(spark):
    rows = _fleet()
    rows += rows[:30]  # sent twice
    rows += [("PV7", START, 1.0, 1.0, 90.0, 9000.0), (None, START, 1.0, 1.0, 1.0, 1.0), ("PV1", None, 1.0, 1.0, 1.0, 1.0)]
    rows += [("PV1", START, 1.0, v, 25.0, 310.0) for v in (float("nan"), float("inf"), -9999.0, None)]
    # Two panels without current: nothing can be compared with them.
    rows += [(d, START, 30.0, 0.0, 60.0, 700.0) for d in ("PV8", "PV9")]
    frame = spark.createDataFrame(rows, READING_SCHEMA)
    got = {(r["deviceID"], r["day"]): tuple(r)[2:] for r in electrical_deviation(frame).collect()}
    expected = _expected_deviation([tuple(r) for r in frame.collect()])
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row), key
    assert got["PV7", START.date()] == (1, 0, None, None) and got["PV8", START.date()][1] == 0
    assert got["PV4", START.date()][3] < 0.6 < 0.9 < got["PV4", START.date()][2]
    assert electrical_deviation(frame.limit(0)).count() == 0
