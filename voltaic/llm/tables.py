"""Shared DataFrame steps of the corpus operators: stored tables, word counts, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.session import new_run_dir

# A word is a run of anything but ASCII white space.
GAP = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    Later passes then read a narrow table instead of running its plan again, and a lost
    executor costs only the tasks it ran. The folder is new for each call.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(rows: DataFrame, part: str, order: list, totals: dict[str, Column]) -> DataFrame:
    """Add exclusive running sums over a table that is already cut into ordered parts.

    `part` numbers the parts in order; inside a part rows follow `order`. Only one row per
    part meets in a single task (the parts' sums), so no window holds more than one part.
    `totals` maps each new column to the long value it adds up.
    """
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(F.col(part).alias("_part")).agg(*[F.sum(v).alias(f"_sum_{k}") for k, v in totals.items()])
    offsets = sums.select("_part", *[F.coalesce(F.sum(f"_sum_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in totals])
    placed = rows.withColumns({f"_in_{k}": F.coalesce(F.sum(v).over(inside), F.lit(0)) for k, v in totals.items()})
    # One row of a few numbers per part: the number of parts is set by the caller.
    joined = placed.join(F.broadcast(offsets), placed[part] == offsets["_part"])
    return joined.select(*rows.columns, *[(F.col(f"_off_{k}") + F.col(f"_in_{k}")).alias(k) for k in totals])


def range_parts(rows: DataFrame, order: list, job: str) -> DataFrame:
    """Deal rows into ordered ranges, store them, and number the range of each row in `_range`.

    `order` must tell rows apart (add a row number) so that a repeated key can be split.
    """
    dealt = rows.repartitionByRange(shuffle_partitions(rows), *order)
    return stored(dealt.withColumn("_range", F.spark_partition_id()), job)
