import math

import pytest

from voltaic.operators.scaling import apply_minmax, fit_minmax


def _frame(spark, rows):
    return spark.createDataFrame(
        [(i, [float(v) for v in r]) for i, r in enumerate(rows)], "id int, voltage array<double>"
    )


def test_fit_and_transform_per_batch(spark):
    nan = float("nan")
    data = _frame(spark, [[0, 7, -2], [5, 7, nan], [10, 7, 2]])
    bounds = fit_minmax(data, sensors=("voltage",))
    b = bounds.collect()[0]
    assert b["rows"] == 3 and b["min"] == [0.0, 7.0, -2.0] and b["max"] == [10.0, 7.0, 2.0]
    out = {r["id"]: r["normalized_voltage_cwt_vector"] for r in apply_minmax(data, bounds, sensors=("voltage",)).collect()}
    assert out[0] == [0.0, 0.5, 0.0]
    assert out[1][:2] == [0.5, 0.5] and math.isnan(out[1][2])
    assert out[2] == [1.0, 0.5, 1.0]


def test_stored_bounds_are_not_clipped(spark):
    bounds = fit_minmax(_frame(spark, [[0, 7, -2], [10, 7, 2]]), sensors=("voltage",))
    out = apply_minmax(_frame(spark, [[20, 9, -4]]), bounds, sensors=("voltage",)).collect()[0]
    assert out["normalized_voltage_cwt_vector"] == pytest.approx([2.0, 0.5, -0.5])


def test_element_nan_in_every_row_has_null_bounds(spark):
    nan = float("nan")
    b = fit_minmax(_frame(spark, [[1, nan], [2, nan]]), sensors=("voltage",)).collect()[0]
    assert b["min"] == [1.0, None] and b["max"] == [2.0, None]


def test_bounds_per_batch_key(spark):
    data = spark.createDataFrame(
        [("a", [0.0]), ("a", [4.0]), ("b", [10.0]), ("b", [10.0])], "day string, voltage array<double>"
    )
    out = apply_minmax(data, fit_minmax(data, by=["day"], sensors=("voltage",)), by=["day"], sensors=("voltage",))
    got = sorted((r["day"], r["normalized_voltage_cwt_vector"][0]) for r in out.collect())
    assert got == [("a", 0.0), ("a", 1.0), ("b", 0.5), ("b", 0.5)]


def test_matches_mllib_scaler(spark):
    import numpy as np
    from pyspark.ml.feature import MinMaxScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rng = np.random.default_rng(5)
    values = rng.normal(size=(30, 6)) * 10
    values[:, 2] = 3.0
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id int, voltage array<double>")
    ours = {r["id"]: r["normalized_voltage_cwt_vector"] for r in apply_minmax(
        data, fit_minmax(data, sensors=("voltage",)), sensors=("voltage",)).collect()}
    vectors = data.withColumn("v", array_to_vector("voltage"))
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(vectors)
    theirs = {r["id"]: r["s"] for r in model.transform(vectors).select("id", vector_to_array("s").alias("s")).collect()}
    for i in ours:
        assert ours[i] == pytest.approx(theirs[i], abs=1e-6)


def test_a_month_of_silver_has_few_files_a_day(spark, scratch):
    import datetime as dt
    import glob

    from voltaic.schemas import SILVER_SCHEMA
    from voltaic.sources.tables import write_silver

    days = [dt.date(2026, 5, d) for d in range(1, 32)]
    rows = [("t", day, f"PV{i}", dt.datetime(2026, 5, 1), 1, [0.0], [0.0], [0.0], [0.0]) for day in days for i in range(20)]
    write_silver(spark.createDataFrame(rows, SILVER_SCHEMA).repartition(50), scratch)
    assert spark.read.parquet(scratch).count() == len(rows)
    assert len(glob.glob(f"{scratch}/topic=t/day=*/*.parquet")) == 31


def test_a_large_day_of_silver_is_written_by_several_tasks(spark, scratch):
    import datetime as dt

    from voltaic.schemas import SILVER_SCHEMA
    from voltaic.sources.tables import write_silver

    day = dt.date(2026, 5, 1)
    rows = [("t", day, f"PV{i}", dt.datetime(2026, 5, 1), 1, [0.0], [0.0], [0.0], [0.0]) for i in range(2000)]
    write_silver(spark.createDataFrame(rows, SILVER_SCHEMA), scratch)
    written = spark.read.parquet(scratch)
    assert written.select("deviceID").distinct().count() == written.count() == 2000
    assert 1 < len(written.inputFiles()) <= 4
