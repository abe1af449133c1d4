"""Even shards of ordered records by sampled splitters.

A size-weighted sample of keys gives quantile boundaries; records are dealt into the ranges
between them, and ranges that turn out too full are subdivided by splitters drawn inside them.
Exact running sizes over the ranges then cut the order into shards of equal bytes.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import running_totals, shuffle_partitions, stored
from voltaic.session import table

SAMPLES_PER_RANGE = 32


def _sample_splitters(rows: DataFrame, weight: Column, step: float) -> list[tuple]:
    """Splitters about every `step` of weight, from records drawn with odds in proportion to it.

    The draw is a hash of the key, so reruns agree. It returns about `SAMPLES_PER_RANGE`
    records per range to the driver, whatever the size of the input.
    """
    odds = weight * SAMPLES_PER_RANGE / step
    draw = F.pmod(F.xxhash64("_key.*"), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.where(draw < odds).select(*[F.col(f"_key.{n}") for n in rows.schema["_key"].dataType.names], F.greatest(F.lit(1.0), odds)).collect()
    splitters, passed = [], 0.0
    for *key, share in sorted(drawn, key=lambda r: [(v is not None, v) for v in r[:-1]]):
        if (passed + share) // SAMPLES_PER_RANGE > passed // SAMPLES_PER_RANGE:
            splitters.append(tuple(key))
        passed += share
    return splitters


def _range_of(rows: DataFrame, splitters: list[tuple]) -> Column:
    """How many splitters are at or below a row's key, by binary search in a constant array."""
    if not splitters:
        return F.lit(0)
    kind = rows.schema["_key"].dataType
    bounds = F.from_json(F.lit(json.dumps([dict(zip(kind.names, s)) for s in splitters])), f"array<{kind.simpleString()}>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(splitters)) & (F.get(bounds, at + step - 1) <= F.col("_key")), at + step).otherwise(at))


def shard(records: DataFrame, n_shards: int, key: str, size: str) -> DataFrame:
    """Add `shard` (0 to n_shards - 1) and `slot` (gapless from 0 in each shard).

    Shards follow the order of `key` (nulls first) and their summed `size` differs by at most
    the largest record. Records with one key may fall into several shards, so a key held by
    many records is split like any other; repeated rows are records of their own. Pass narrow
    records (a key, a size, digests), as they are written to the shared folder once. Columns
    of the same names as the result's are replaced; an empty table stays empty.
    """
    kept = [c for c in records.columns if c not in ("shard", "slot")]
    numbered = stored(records.select(*kept, F.monotonically_increasing_id().alias("_row")), "shard-keys")
    rows = numbered.withColumn("_key", F.struct(F.col(key).alias("key"), F.col("_row").alias("row")))
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    ranges = max(4 * n_shards, 2 * shuffle_partitions(records))
    # A record also weighs the mean size, so a range is bounded in records as well as in bytes.
    weight = F.col(size) + F.lit(total / max(n, 1))
    step = max(2 * total / ranges, 1.0)
    splitters = _sample_splitters(rows, weight, step)
    dealt = rows.withColumn("_range", _range_of(rows, splitters))
    full = {r[0]: r[1] for r in dealt.groupBy("_range").agg(F.sum(weight).alias("w"), F.count("*").alias("n")).where((F.col("w") > 2 * step) & (F.col("n") > 1)).collect()}
    if full:
        inside = dealt.where(F.col("_range").isin(*full))
        splitters = sorted({*splitters, *_sample_splitters(inside, weight, step / 4)}, key=lambda s: [(v is not None, v) for v in s])
        dealt = rows.withColumn("_range", _range_of(rows, splitters))
    placed = running_totals(dealt, "_range", ["_key"], {"_start": F.col(size), "_index": F.lit(1)})
    sharded = placed.withColumn("shard", F.least(F.lit(n_shards - 1), F.floor(F.col("_start") * n_shards / F.lit(max(total, 1)))).cast("int"))
    first = sharded.groupBy(F.col("shard").alias("_shard")).agg(F.min("_index").alias("_first"))
    # One row per shard.
    return sharded.join(F.broadcast(first), F.col("shard") == F.col("_shard")).select(
        *kept, "shard", (F.col("_index") - F.col("_first")).alias("slot"))


def corpus_shards(spark, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """Every document of `documents` in one of 40 shards of nearly equal bytes, in id order.

    A document counts its UTF-8 bytes (none for a null text) and 16 more for its record.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard(docs, n_shards, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
