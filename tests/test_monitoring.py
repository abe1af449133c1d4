import datetime as dt

from pyspark.sql import functions as F

from voltaic.operators.monitoring import (
    capacity_rollup,
    capacity_usage_hours,
    job_outcomes_daily,
    metric_minute_completeness,
    preinit_capacity_plan,
    worker_utilization,
    worker_utilization_gauge,
)
from voltaic.schemas import METRICS_SCHEMA

T0 = dt.datetime(2026, 6, 15, 13, 0, 10, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(minutes=1)


def _metrics(spark):
    # Made-up metric samples for the test: one busy minute and one idle minute.
    rows = [
        (T0, "app", "RunningWorkerCount", "Spark_Driver", "PreInitCapacity", 1.0),
        (T0, "app", "RunningWorkerCount", "Spark_Executor", "PreInitCapacity", 3.0),
        (T0, "app", "RunningWorkerCount", "Spark_Executor", "PreInitCapacity", 3.0),
        (T0, "app", "CPUAllocated", "Spark_Executor", "PreInitCapacity", 8.0),
        (T0, "app", "CPUAllocated", "Spark_Executor", "OnDemandCapacity", None),
        (T0, "app", "IdleWorkerCount", None, None, 2.0),
        (T0, "app", "SuccessJobs", None, None, 4.0),
        (T1, "app", "RunningWorkerCount", "Spark_Driver", "PreInitCapacity", 0.0),
        (T1, "app", "IdleWorkerCount", None, None, 0.0),
    ]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def test_rollup_totals_and_idle_workers(spark):
    out = {(r["minute"].minute, r["capacity_type"], r["worker_type"]): r for r in capacity_rollup(_metrics(spark)).collect()}
    assert out[(0, "PreInitCapacity", "Spark_Executor")]["workers"] == 6.0
    assert out[(0, "PreInitCapacity", None)]["workers"] == 1.0 + 6.0 + 2.0
    assert out[(0, "PreInitCapacity", None)]["cpu"] == 8.0
    assert out[(0, "OnDemandCapacity", "Spark_Executor")]["cpu"] is None
    assert out[(0, "OnDemandCapacity", None)]["workers"] is None


def test_utilization_and_idle_minute(spark):
    out = {r["minute"].minute: r for r in worker_utilization(_metrics(spark)).collect()}
    assert out[0]["running"] == 7.0 and out[0]["idle"] == 2.0
    assert abs(out[0]["utilization"] - 700 / 9) < 1e-9
    assert out[1]["utilization"] is None
    gauge = worker_utilization_gauge(_metrics(spark)).first()
    assert gauge["a1"] == 0.5 and gauge["a2"] == 3.0 and gauge["a3"] == 1.0


def test_outcomes_completeness_and_hours(spark):
    o = job_outcomes_daily(_metrics(spark)).first()
    assert (o["success"], o["failed"], o["cancelled"], o["success_rate"]) == (4.0, 0.0, 0.0, 1.0)
    c = {r["minute"].minute: r for r in metric_minute_completeness(_metrics(spark)).collect()}
    assert c[0]["samples"] == 7 and c[0]["present"] == 6 and c[0]["repeated"] == 1 and c[0]["null_values"] == 1
    assert c[0]["missing"] == 25 - 6 and c[1]["missing"] == 23
    hours = capacity_usage_hours(_metrics(spark)).where(
        (F.col("worker_type") == "Spark_Executor") & (F.col("capacity_type") == "PreInitCapacity")
    ).first()
    assert abs(hours["vcpu_hours"] - 8.0 / 60) < 1e-12


def test_capacity_rollup_keeps_samples_without_pool_or_worker_type(spark):
    at = dt.datetime(2026, 6, 15, 13, 0, 5, tzinfo=dt.timezone.utc)
    samples = [("a", "CPUAllocated", "Spark_Driver", None, 4.0), ("a", "CPUAllocated", None, None, 2.0), ("a", "IdleWorkerCount", None, None, 1.0)]
    metrics = spark.createDataFrame([(at, *s) for s in samples], "ts timestamp, application_id string, metric string, worker_type string, capacity_type string, value double")
    found = {(r.capacity_type, r.worker_type): (r.cpu, r.workers) for r in capacity_rollup(metrics).collect()}
    assert found == {(None, "Spark_Driver"): (4.0, None), (None, None): (6.0, None)}


def test_preinit_capacity_plan(spark):
    # Made-up samples: the demand is 3 (2 + 1 of two pools), 1 and 3 workers in three minutes.
    at = lambda minute, second=0: dt.datetime(2026, 6, 15, 13, minute, second)
    sample = lambda ts, pool, value, kind="Spark_Executor", metric="RunningWorkerCount": (ts, "app", metric, kind, pool, value)
    rows = [
        sample(at(0), "PreInitCapacity", 2.0), sample(at(0, 30), "PreInitCapacity", 1.0), sample(at(0), None, 0.5),
        sample(at(1), "PreInitCapacity", 1.0), sample(at(5), "OnDemandCapacity", 3.0), sample(at(6), "PreInitCapacity", None),
        sample(at(7), "PreInitCapacity", float("nan")), sample(at(8), "PreInitCapacity", -1.0), sample(at(9), "x", 9.0, None), sample(at(9), "x", 9.0, metric="CPUAllocated"),
    ]
    metrics = spark.createDataFrame(rows, "ts timestamp, application_id string, metric string, worker_type string, capacity_type string, value double")
    got = {r["workers"]: tuple(r)[3:] for r in preinit_capacity_plan(metrics).collect()}
    assert got == {0: (3, 0.0, 0.0, 7 / 60), 1: (3, 1 / 3, 0.0, 4 / 60), 3: (3, 1.0, 2 / 60, 0.0)}
