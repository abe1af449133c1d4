import os

from pyspark.sql import functions as F

from voltaic.sources.tables import read_snapshot, upsert_keyed


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_merges_rewrite_only_changed_buckets_and_retire_old_files(spark, scratch):
    schema, truth = "device string, day int, class int", {}
    counts = []
    for merge in range(10):
        rows = [(f"PV{i}", merge if i % 3 else 10 - merge, merge % 6) for i in (range(200) if merge == 0 else range(merge, merge + 2))]
        for device, day, fault in rows:
            truth[device] = max(truth.get(device, (-1, -1)), (day, fault))
        before, earlier = _files(f"{scratch}/rows"), read_snapshot(spark, scratch)
        held = None if earlier is None else earlier.count()
        upsert_keyed(spark, scratch, spark.createDataFrame(rows, schema), ["device"], F.struct("day", "class"), buckets=8)
        new = _files(f"{scratch}/rows") - before
        assert len(new) <= (8 if merge == 0 else 2)
        assert earlier is None or earlier.count() == held  # a reader keeps its version through a merge
        counts.append(len(_files(scratch)))
        assert {r["device"]: (r["day"], r["class"]) for r in read_snapshot(spark, scratch).collect()} == truth
    assert max(counts) <= 2 * 8 + 2


def test_a_merge_that_fails_changes_nothing(spark, scratch, monkeypatch):
    import pytest

    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    assert read_snapshot(spark, scratch) is None
    assert upsert_keyed(spark, scratch, rows.limit(0), ["k"], F.struct("v")).count() == 0
    upsert_keyed(spark, scratch, rows, ["k"], F.struct("v"))
    broken = rows.withColumn("v", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(Exception):
        upsert_keyed(spark, scratch, broken, ["k"], F.struct("v"))
    assert [tuple(r) for r in read_snapshot(spark, scratch).collect()] == [("a", 1)]
