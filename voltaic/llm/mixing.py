"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled and read in rounds. A document finishes at a virtual
time: the words its source has sent up to its end, divided by the source's target. Sending
documents in order of finish time serves all sources in proportion; the mix ends when the
budget of words is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import range_parts, running_totals, stored, words
from voltaic.session import table

MAX_ROUNDS = 3


def source_targets(sizes: DataFrame, weight: Column, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Add `target` to a table of sources (`source`, `source_size`): its share of all words.

    No target is above `max_rounds` times its source; what that cuts off goes to the others by
    weight until none is above. With sources ordered by limit over weight, those that meet
    their limit come first, so one pass of running sums finds the level of the rest.
    """
    every = Window.partitionBy(F.lit(0))
    by_level = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    limit = (max_rounds * F.col("source_size")).cast("double")
    weighed = sizes.withColumn("_w", weight.cast("double")).withColumn("_ratio", limit / F.col("_w"))
    level = weighed.select(
        "*",
        F.row_number().over(by_level).alias("_place"),
        ((F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
         / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))).alias("_level"),
    )
    first_free = F.min(F.when(F.col("_ratio") > F.col("_level"), F.struct("_place", "_level"))).over(every)["_level"]
    return level.withColumn("_free", first_free).select(
        *sizes.columns, F.least(limit, F.coalesce(F.col("_free") * F.col("_w"), limit)).alias("target"))


def cycling_weight() -> Column:
    """Weights 1, 2, 3, 1, ... over sources by code point, a null source last."""
    return (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1


def mix(docs: DataFrame, weight: Column, max_rounds: int = MAX_ROUNDS, seed: int = 17) -> DataFrame:
    """`doc_id`, `source`, `size` of every document with `source_size`, `target` and `taken`.

    `docs` needs those three columns, and others are left out. The budget is the summed size of
    all documents; `weight` is an expression over the table of sources. `taken` is what the
    mix takes of a document: its size times the rounds that reached it, at most `max_rounds`.
    A source ends within about one document of its target. The shuffle is a hash of the id
    under `seed`, so reruns agree. Repeated rows are documents of their own, a null source is a
    source, and documents of size 0 take nothing.
    """
    rows = docs.select("doc_id", "source", F.col("size").cast("long"), F.monotonically_increasing_id().alias("_row"))
    by_source = F.col("source").asc_nulls_last()
    order = [by_source, F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size"), F.col("_row")]
    queue = running_totals(range_parts(rows, order, "mix-queue"), "_range", order, {"_sent": F.col("size")})
    queue = stored(queue.drop("_range"), "mix-queue")
    # One row per source from here on: names and totals.
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_sent").alias("_begun"))
    targets = source_targets(sizes, weight, max_rounds).withColumnRenamed("source", "_source")
    budget = queue.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    sent = F.col("_sent") - F.col("_begun") + F.col("size") + F.col("_round") * F.col("source_size")
    finish = F.coalesce(sent / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0))
    rounds = (
        queue.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_round", F.explode(F.sequence(F.lit(0), F.lit(max_rounds - 1))))
        .select("doc_id", "source", "size", "_row", "source_size", "target", finish.alias("_finish"))
    )
    by_finish = ["_finish", "_row"]
    served = running_totals(range_parts(rounds, by_finish, "mix-served"), "_range", by_finish, {"_spent": F.col("size")})
    fits = F.col("_spent") + F.col("size") <= budget
    return served.groupBy("_row", "doc_id", "source", "size", "source_size", "target").agg(
        F.sum(F.when(fits, F.col("size")).otherwise(0)).alias("taken")).drop("_row")


def sized(docs: DataFrame) -> DataFrame:
    """`doc_id`, `source` and `size`, the words of the text."""
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def mixed_documents(docs: DataFrame, weight: Column, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as the mix takes it.

    Rows that share id, source and size also share their takes: each gets the mean, and what is
    left over goes to as many of them as a hash of their place decides.
    """
    mixed = mix(sized(docs), weight, max_rounds).where("size > 0")
    takes = mixed.groupBy("doc_id", "source", "size").agg((F.sum("taken") / F.col("size") / F.count("*")).alias("times")).alias("takes")
    draw = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    rows = docs.select(F.struct("*").alias("doc"), F.size(words(F.col("text"))).alias("words"), draw.alias("draw"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("takes.doc_id")) & F.col("doc.source").eqNullSafe(F.col("takes.source")) & (F.col("words") == F.col("takes.size"))
    times = (F.floor("times") + (F.col("draw") < F.col("times") - F.floor("times")).cast("int")).cast("int")
    return rows.join(takes, same).where(times > 0).select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")


def source_mix(spark, tables_dir: str) -> DataFrame:
    """All `documents` mixed by source with weights 1, 2, 3, repeating, over as many words as they hold."""
    mixed = mix(sized(table(spark, tables_dir, "documents")), cycling_weight())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
