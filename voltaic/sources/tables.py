"""Silver, gold and keyed status tables on Parquet.

A batch is one (topic, day) partition. Silver reruns replace only their own partition
(dynamic partition overwrite). Gold batches are written once unless overwrite is asked,
with rows range-partitioned and sorted by deviceID so that a lookup of one device reads
only the row groups whose statistics can hold it. Keyed tables (device status, running
totals) lie in buckets by key; a merge rewrites the buckets it changes beside their current files.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.schemas import GOLD_COLUMNS, SILVER_COLUMNS, SILVER_VECTOR_COLUMNS


# About 32 MB of four vectors each; a file is written by one task, so larger ones would leave most tasks idle.
ROWS_PER_FILE = 512
# Scaled vectors hardly repeat a value, so trying to build dictionaries of them only costs time.
PLAIN_VECTORS = {f"parquet.enable.dictionary#{c}.list.element": "false" for c in SILVER_VECTOR_COLUMNS}


class BatchExists(RuntimeError):
    """A gold batch is already written and overwrite was not asked for."""


def partition_path(root: str, topic: str, day) -> str:
    return os.path.join(root, f"topic={topic}", f"day={day}")


def batch_exists(spark: SparkSession, root: str, topic: str, day) -> bool:
    """Whether the (topic, day) partition holds any Parquet data."""
    batch = read_table(spark, partition_path(root, topic, day))
    return batch is not None and len(batch.schema) > 0


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The table at `root`, or None if nothing is there; a table that cannot be read is an error."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _ordered(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])


def silver_scan(spark: SparkSession, root: str, topic: str, day=None) -> DataFrame | None:
    """Silver rows of a topic (one day if given), or None when that batch is missing."""
    table = read_table(spark, root)
    if table is None:
        return None
    rows = table.where(F.col("topic") == topic)
    if day is not None:
        if not batch_exists(spark, root, topic, day):
            return None
        rows = rows.where(F.col("day") == F.lit(_date(day)))
    return _ordered(rows, SILVER_COLUMNS)


def gold_scan(spark: SparkSession, root: str, topic: str | None = None, day=None) -> DataFrame | None:
    """Gold rows for serving, with partition pruning on topic and day."""
    table = read_table(spark, root)
    if table is None:
        return None
    if topic is not None:
        table = table.where(F.col("topic") == topic)
    if day is not None:
        table = table.where(F.col("day") == F.lit(_date(day)))
    return _ordered(table, GOLD_COLUMNS)


def _date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def write_silver(features: DataFrame, root: str) -> None:
    """Write silver rows, replacing only the (topic, day) partitions present in them.

    Rows are first dealt so that a day gets one file per `ROWS_PER_FILE` rows, however many tasks
    computed them; otherwise each task would leave a file in every day.
    """
    days = features.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("rows")).collect()
    files = {(r["topic"], r["day"]): -(-r["rows"] // ROWS_PER_FILE) for r in days}
    parts = F.lit(1)
    for (topic, day), count in files.items():
        if count > 1:
            parts = F.when((F.col("topic") == topic) & (F.col("day") == F.lit(day)), count).otherwise(parts)
    dealt = features.repartition(max(sum(files.values()), 1), "topic", "day", F.pmod(F.xxhash64("deviceID"), parts))
    (
        _ordered(dealt, SILVER_COLUMNS)
        .write.mode("overwrite")
        .options(**PLAIN_VECTORS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "day")
        .parquet(root)
    )


def by_device(silver: DataFrame) -> DataFrame:
    """Deal silver rows into device ranges of each batch, over `spark.sql.shuffle.partitions` tasks.

    Done before scoring: finding the ranges reads the rows once more, which would run the
    network a second time if it came after. A fixed count also keeps scoring spread out, as a
    128 MB file split holds about 2,000 device-days of 67 million multiply-adds each.
    """
    tasks = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return silver.repartitionByRange(tasks, "topic", "day", "deviceID")


def write_gold(scored: DataFrame, root: str) -> None:
    """Write rows dealt by `by_device` into their (topic, day) partitions, sorted by deviceID."""
    (
        _ordered(scored, GOLD_COLUMNS)
        .sortWithinPartitions("topic", "day", "deviceID")
        .write.mode("overwrite")
        .options(**PLAIN_VECTORS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "day")
        .parquet(root)
    )


def write_quarantine(quarantined: DataFrame, root: str) -> None:
    """Write set-aside messages next to the day's batch, replacing that day's earlier run."""
    (
        quarantined.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "day")
        .parquet(root)
    )


def upsert_keyed(
    spark: SparkSession, root: str, updates: DataFrame, keys: list[str], better, buckets: int = 16
) -> DataFrame:
    """Merge `updates` into the keyed table at `root`, keeping per key the row `better` picks.

    `better` is a struct column ordering candidate rows; the greatest wins. Rows lie in buckets by
    key, and only buckets with updates are rewritten. Each bucket has two places: a merge writes to
    the one not in use, then a list naming the current places takes effect as a whole. So a reader
    keeps its version through the next merge, a merge that fails changes nothing, and old files go when
    their place is used again. `buckets` counts only for a new table.
    """
    current = _current(spark, root)
    buckets = len(current[1]) or buckets
    cols = [c for c in updates.columns if c not in keys]

    def best(rows: DataFrame) -> DataFrame:
        kept = rows.groupBy("_part", *keys).agg(F.max(F.struct(better.alias("_o"), *[F.col(c) for c in cols])).alias("_b"))
        return kept.select("_part", *keys, *[F.col(f"_b.{c}").alias(c) for c in cols])

    current = current[0], current[1] or dict.fromkeys(range(buckets))
    merge_parts(spark, root, updates, F.pmod(F.xxhash64(*keys), F.lit(buckets)), best, current)
    table = read_snapshot(spark, root)
    return updates.limit(0) if table is None else table


def merge_parts(
    spark: SparkSession, root: str, updates: DataFrame, part: Column, merge: Callable[[DataFrame], DataFrame],
    current: tuple[int, dict[int, int | None]] | None = None,
) -> None:
    """Merge `updates` into the table at `root`, rewriting only the parts they belong to.

    `part` numbers the part of a row. `merge` gets the stored and new rows of the changed parts, dealt by
    `_part`, and returns the rows to store. Parts have two places, as `upsert_keyed` describes.
    """
    merges, places = current or _current(spark, root)
    changes = updates.select("*", part.cast("int").alias("_part")).persist()
    try:
        touched = [r["_part"] for r in changes.select("_part").distinct().collect()]
        rows = changes
        held = _read_places(spark, root, {b: places.get(b) for b in touched})
        if held is not None:
            rows = held.withColumnRenamed("_bucket", "_part").select(*changes.columns).unionByName(changes)
        places = places | {b: 0 if places.get(b) is None else 1 - places[b] for b in touched}
        place = F.element_at(F.create_map(*[F.lit(v) for b in touched for v in (b, places[b])]), F.col("_part")) if touched else F.lit(0)
        # Dealt by part first, so that each leaves one file and a grouping by it needs no other shuffle.
        merged = merge(rows.repartition(max(len(touched), 1), "_part"))
        (
            merged.select(*updates.columns, place.alias("_place"), F.col("_part").alias("_bucket"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_place", "_bucket").parquet(os.path.join(root, "rows"))
        )
    finally:
        changes.unpersist()
    listed = spark.createDataFrame([(merges + 1, b, p) for b, p in places.items()], "merges long, bucket int, place int")
    listed.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "current", f"list={(merges + 1) % 2}"))


def _current(spark: SparkSession, root: str) -> tuple[int, dict[int, int | None]]:
    """How many merges a keyed table has seen, and the place in use of each bucket (None: empty)."""
    lists = [read_table(spark, os.path.join(root, "current", f"list={i}")) for i in (0, 1)]
    found = [rows for t in lists if t is not None and (rows := t.collect())]
    newest = max(found, key=lambda rows: rows[0]["merges"], default=[])
    return (newest[0]["merges"] if newest else 0), {r["bucket"]: r["place"] for r in newest}


def _read_places(spark: SparkSession, root: str, places: dict[int, int | None]) -> DataFrame | None:
    base = os.path.join(root, "rows")
    paths = [os.path.join(base, f"_place={p}", f"_bucket={b}") for b, p in places.items() if p is not None]
    return spark.read.option("basePath", base).parquet(*paths) if paths else None


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The keyed table as its last merge left it, or None before the first row."""
    rows = _read_places(spark, root, _current(spark, root)[1])
    return None if rows is None else rows.drop("_place", "_bucket")
