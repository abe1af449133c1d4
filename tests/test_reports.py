"""Small fleets with results worked out by hand."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from voltaic.operators.model import fault_name, stack_channels
from voltaic.session import table

DAYS = [dt.datetime(2026, 6, d) for d in (10, 11, 14)]


@pytest.fixture(scope="module")
def gold(spark):
    classes = {"PVA": (2, 2, 5), "PVB": (5, 1, 1), "PVC": (2, None, None)}
    rows = [
        (day.date(), device, day, 100, [0.5, 0.5], fault, f"class {fault}")
        for device, days in classes.items() for day, fault in zip(DAYS, days) if fault is not None
    ]
    return spark.createDataFrame(
        rows, "day date, deviceID string, period timestamp, n int, probabilities array<float>, fault_class int, fault_name string"
    )


def test_channels_are_interleaved_and_classes_named(spark):
    row = spark.range(1).select(
        stack_channels([F.array(F.lit(10 * c), F.lit(10 * c + 1)) for c in range(4)]).alias("tensor"),
        fault_name(F.lit(0)).alias("first"), fault_name(F.lit(5)).alias("last"),
    ).first()
    assert row["tensor"] == [0, 10, 20, 30, 1, 11, 21, 31]
    assert (row["first"], row["last"]) == ("Line-Line", "none")
