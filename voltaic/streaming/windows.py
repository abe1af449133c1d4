"""Series of readings per device and event-time window, with state bounded by distinct readings.

A gateway may replay a reading thousands of times. Copies are counted within each batch of rows
before they are shuffled, and the state of a window holds each distinct reading with its number
of copies. A timer at the window's end writes the series and clears the state.
"""

from __future__ import annotations

import contextlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from voltaic.operators.series import clean_readings
from voltaic.schemas import SENSORS

READING = ["micros", *SENSORS]
WINDOW = ["deviceID", "start", "end"]
# What an open window holds: a list per field, with one entry per distinct reading.
HELD = "micros array<long>, " + ", ".join(f"{s} array<float>" for s in SENSORS) + ", copies array<long>"
SERIES = T.StructType(
    [
        T.StructField("deviceID", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("n", T.IntegerType()),
    ]
    + [T.StructField(s, T.ArrayType(T.FloatType())) for s in SENSORS]
)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _collapsed(batches):
    """One row per window of a batch of readings, holding each distinct reading and its copies once."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        distinct = table.group_by(table.column_names).aggregate([([], "count_all")]).rename_columns([*table.column_names, "copies"])
        held = [*READING, "copies"]
        windows = distinct.group_by(WINDOW).aggregate([("micros", "max"), *[(c, "list") for c in held]])
        yield from windows.rename_columns([*WINDOW, "newest", *held]).to_batches()


class WindowSeries(StatefulProcessor):
    """Collects one window of one device; the grouping key is (deviceID, start, end) in microseconds.

    The state is one value with a column per field, as each access is a call to the state store.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.readings = handle.getValueState("readings", HELD)

    def handleInputRows(self, key, rows, timerValues):
        held = self.readings.get()
        if held is None:
            self.handle.registerTimer(key[2] // 1000)
        copies = {} if held is None else dict(zip(zip(*held[:-1]), held[-1]))
        for row in rows:
            for reading, n in zip(zip(*[row[c] for c in READING]), row["copies"]):
                copies[reading] = copies.get(reading, 0) + n
        self.readings.update((*map(list, zip(*copies)), list(copies.values())))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        *found, copies = zip(*sorted(zip(*self.readings.get())))
        self.readings.clear()
        series = [np.repeat(values, copies).tolist() for values in found[1:]]
        yield Row(**dict(zip(SERIES.names, (*key, sum(copies), *series))))

    def close(self) -> None:
        pass


def windowed_series(readings: DataFrame, width: str, lateness: str) -> DataFrame:
    """Each closed window of a stream of readings once: n and the four arrays, ordered as in `device_series`.

    A window closes when the largest event time, less `lateness`, passes its end; later rows for it are
    dropped. Start the query within `keyed_state`.
    """
    bounds = F.window("timestamp", width)
    clean = clean_readings(readings).withColumn("w", bounds).select(
        "deviceID", F.unix_micros("w.start").alias("start"), F.unix_micros("w.end").alias("end"), F.unix_micros("timestamp").alias("micros"), *SENSORS
    )
    collapsed = clean.mapInArrow(_collapsed, f"deviceID string, start long, end long, newest long, {HELD}")
    timed = collapsed.withColumn("timestamp", F.timestamp_micros("newest")).withWatermark("timestamp", lateness)
    # The end of the window is the event time by which Spark drops late rows.
    windows = timed.withColumn("w", bounds).select(*WINDOW, *READING, "copies", F.window_time("w").alias("closes"))
    closed = windows.groupBy(*WINDOW).transformWithState(WindowSeries(), SERIES, "Append", "EventTime")
    ends = (F.timestamp_micros(c).alias(f"window_{c}") for c in ("start", "end"))
    return closed.select("deviceID", *ends, "n", *SENSORS)


@contextlib.contextmanager
def keyed_state(spark: SparkSession):
    """Queries started within use the state store that keyed state needs; others keep the session's."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
