"""A log of fault incidents per panel, kept current while classified windows arrive.

An incident is a longest run of a panel's successive windows with the same fault class. The log is stored
as runs within a day. New windows change only the days that they fall into, so a merge rewrites those days
alone, however long the history is; runs that meet at midnight are joined when the log is read. A stored
run keeps the times of its windows, so that a late window can split it. A repeated window changes nothing,
which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.time import utc_date
from voltaic.operators.model import fault_name
from voltaic.sources.tables import merge_parts, read_snapshot

# The class that means no fault.
HEALTHY = 5
# Files per day; each holds the runs of a share of the panels.
PARTS_PER_DAY = 8


def class_runs(rows: DataFrame, keys: list[str], *more) -> DataFrame:
    """Join successive rows of equal `fault_class` per key: `started`, `ended`, number of `windows`, and `more`."""
    in_order = Window.partitionBy(*keys).orderBy("started")
    changed = ~F.lag("fault_class").over(in_order).eqNullSafe(F.col("fault_class"))
    return (
        rows.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(in_order))
        .groupBy(*keys, "_run", "fault_class")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("windows").alias("windows"), *more)
        .drop("_run")
    )


def _day_runs(held: DataFrame) -> DataFrame:
    """The runs of each panel's day after new windows, given as runs of one, have joined the stored ones."""
    windows = held.select("_part", "deviceID", "day", "fault_class", F.explode("times").alias("t"))
    once = windows.groupBy("_part", "deviceID", "day", F.col("t.started").alias("started")).agg(
        F.max(F.struct("fault_class", "t.ended")).alias("w")
    )
    each = once.select("_part", "deviceID", "day", "started", "w.ended", "w.fault_class", F.lit(1).cast("long").alias("windows"))
    return class_runs(each, ["_part", "deviceID", "day"], F.collect_list(F.struct("started", "ended")).alias("times"))


def add_windows(spark: SparkSession, root: str, classified: DataFrame, parts_per_day: int = PARTS_PER_DAY) -> None:
    """Merge classified windows (`deviceID, window_start, window_end, fault_class`) into the log at `root`."""
    times = F.struct(F.col("window_start").alias("started"), F.col("window_end").alias("ended"))
    runs = classified.select(
        "deviceID", utc_date("window_start").alias("day"), "fault_class", F.col("window_start").alias("started"),
        F.col("window_end").alias("ended"), F.lit(1).cast("long").alias("windows"), F.array(times).alias("times"),
    )
    part = F.unix_date("day") * parts_per_day + F.pmod(F.xxhash64("deviceID"), F.lit(parts_per_day))
    merge_parts(spark, root, runs, part, _day_runs)


def read_incidents(spark: SparkSession, root: str) -> DataFrame | None:
    """The incidents so far; `closed` if the panel has a later window. None before the first window."""
    stored = read_snapshot(spark, root)
    if stored is None:
        return None
    runs = class_runs(stored.select("deviceID", "started", "ended", "fault_class", "windows"), ["deviceID"])
    later = F.lead("started").over(Window.partitionBy("deviceID").orderBy("started"))
    return runs.withColumn("closed", later.isNotNull()).where(F.col("fault_class") != HEALTHY).select(
        "deviceID", "started", "ended", "fault_class", fault_name(F.col("fault_class")).alias("fault_name"), "windows", "closed"
    )
