"""Rollups of the Spark applications' cluster metrics, as the operations dashboard shows them.

Metric samples have the columns `ts, application_id, metric, worker_type, capacity_type,
value`. Worker metrics carry a worker type (`Spark_Driver`, `Spark_Executor`) and a capacity
pool (`PreInitCapacity`, `OnDemandCapacity`); per-application metrics carry neither. Null
values are ignored by every sum, and a sum over no values is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.time import utc_date, utc_minute

# Metrics reported per worker type and capacity pool.
WORKER_METRICS = ("CPUAllocated", "MemoryAllocated", "StorageAllocated", "RunningWorkerCount")
# The eight job-state counters, with their output column names.
JOB_STATES = (
    ("SubmittedJobs", "submitted"),
    ("PendingJobs", "pending"),
    ("ScheduledJobs", "scheduled"),
    ("RunningJobs", "running"),
    ("SuccessJobs", "success"),
    ("FailedJobs", "failed"),
    ("CancellingJobs", "cancelling"),
    ("CancelledJobs", "cancelled"),
)
WORKER_TYPES = ("Spark_Driver", "Spark_Executor")
CAPACITY_TYPES = ("PreInitCapacity", "OnDemandCapacity")
PRE_INIT = "PreInitCapacity"
# Per-application metrics: idle workers and the eight job states.
APPLICATION_METRICS = ("IdleWorkerCount",) + tuple(m for m, _ in JOB_STATES)
# A complete minute has one sample of each per-application metric and of each worker metric
# for every worker type and pool.
SERIES_PER_MINUTE = len(APPLICATION_METRICS) + len(WORKER_METRICS) * len(WORKER_TYPES) * len(CAPACITY_TYPES)


def _sum_of(metric: str) -> F.Column:
    return F.sum(F.when(F.col("metric") == metric, F.col("value")))


def capacity_rollup(metrics: DataFrame, window: F.Column | None = None) -> DataFrame:
    """CPU, memory, storage and running workers per minute, worker type and pool, with pool totals.

    One grouping-sets aggregation gives the detail rows and the per-pool totals. Idle
    workers count toward the PreInitCapacity total only, since idle workers are
    pre-initialised ones. Samples without a worker type count in their pool's total alone, and a
    null pool is a pool of its own.
    """
    minute = utc_minute("ts") if window is None else window
    worker_rows = metrics.where(F.col("metric").isin(*WORKER_METRICS)).withColumn("_pool_sample", F.lit(1))
    idle_rows = (
        metrics.where(F.col("metric") == "IdleWorkerCount")
        .withColumn("capacity_type", F.lit(PRE_INIT))
        .withColumn("worker_type", F.lit(None).cast("string"))
        .withColumn("_pool_sample", F.lit(0))
    )
    rows = worker_rows.unionByName(idle_rows).withColumn("minute", minute)
    workers = F.sum(F.when(F.col("metric").isin("RunningWorkerCount", "IdleWorkerCount"), F.col("value")))
    out = rows.groupingSets(
        [
            ["application_id", "minute", "capacity_type", "worker_type"],
            ["application_id", "minute", "capacity_type"],
        ],
        "application_id",
        "minute",
        "capacity_type",
        "worker_type",
    ).agg(
        _sum_of("CPUAllocated").alias("cpu"),
        _sum_of("MemoryAllocated").alias("memory"),
        _sum_of("StorageAllocated").alias("storage"),
        workers.alias("workers"),
        _sum_of("RunningWorkerCount").alias("_running"),
        F.sum("_pool_sample").alias("_pool_samples"),
        F.grouping_id().alias("_level"),
    )
    detail = (F.col("_level") == 0) & (F.col("_pool_samples") > 0) & F.col("worker_type").isNotNull()
    total = (F.col("_level") == 1) & (F.col("_pool_samples") > 0)
    return out.where(detail | total).select(
        "application_id",
        "minute",
        "capacity_type",
        "worker_type",
        "cpu",
        "memory",
        "storage",
        F.when(F.col("_level") == 0, F.col("_running")).otherwise(F.col("workers")).alias("workers"),
    )


def worker_utilization(metrics: DataFrame) -> DataFrame:
    """Per application and minute, 100 * running / (running + idle) pre-initialised workers."""
    running_sample = (F.col("metric") == "RunningWorkerCount") & (F.col("capacity_type") == PRE_INIT)
    idle_sample = F.col("metric") == "IdleWorkerCount"
    rows = metrics.where(running_sample | idle_sample)
    agg = rows.groupBy("application_id", utc_minute("ts").alias("minute")).agg(
        F.sum(F.when(running_sample, F.col("value"))).alias("running"),
        F.sum(F.when(idle_sample, F.col("value"))).alias("idle"),
    )
    r = F.coalesce(F.col("running"), F.lit(0.0))
    i = F.coalesce(F.col("idle"), F.lit(0.0))
    return agg.withColumn("utilization", F.when(r + i != 0, F.lit(100.0) * r / (r + i)))


def worker_utilization_gauge(metrics: DataFrame, start=None, end=None) -> DataFrame:
    """One utilisation per application over [start, end), from average worker counts."""
    m = metrics
    if start is not None:
        m = m.where(F.col("ts") >= F.lit(start))
    if end is not None:
        m = m.where(F.col("ts") < F.lit(end))
    pre = F.col("capacity_type") == PRE_INIT
    run = F.col("metric") == "RunningWorkerCount"

    def avg0(cond):
        return F.coalesce(F.avg(F.when(cond, F.col("value"))), F.lit(0.0))

    agg = m.groupBy("application_id").agg(
        avg0(run & pre & (F.col("worker_type") == "Spark_Driver")).alias("a1"),
        avg0(run & pre & (F.col("worker_type") == "Spark_Executor")).alias("a2"),
        avg0(F.col("metric") == "IdleWorkerCount").alias("a3"),
    )
    busy = F.col("a1") + F.col("a2")
    denom = busy + F.col("a3")
    return agg.withColumn("utilization", F.when(denom != 0, F.lit(100.0) * busy / denom))


def job_state_counts(metrics: DataFrame) -> DataFrame:
    """Per application and minute, the summed counter of each of the eight job states."""
    names = [m for m, _ in JOB_STATES]
    pivoted = (
        metrics.where(F.col("metric").isin(*names))
        .groupBy("application_id", utc_minute("ts").alias("minute"))
        .pivot("metric", names)
        .agg(F.sum("value"))
    )
    return pivoted.select("application_id", "minute", *[F.col(m).alias(c) for m, c in JOB_STATES])


def job_outcomes_daily(metrics: DataFrame) -> DataFrame:
    """Per application and UTC day, jobs succeeded, failed and cancelled, and the success rate."""

    def total(metric):
        return F.coalesce(_sum_of(metric), F.lit(0.0))

    agg = metrics.groupBy("application_id", utc_date("ts").alias("day")).agg(
        total("SuccessJobs").alias("success"),
        total("FailedJobs").alias("failed"),
        total("CancelledJobs").alias("cancelled"),
    )
    done = F.col("success") + F.col("failed") + F.col("cancelled")
    return agg.withColumn("success_rate", F.when(done != 0, F.col("success") / done))


def capacity_usage_hours(metrics: DataFrame) -> DataFrame:
    """vCPU-hours and memory and storage GB-hours per application, UTC day, worker type and pool.

    Each series contributes the mean of its samples in a minute, so a repeated sample does
    not count twice.
    """
    keys = ["application_id", "metric", "worker_type", "capacity_type"]
    per_minute = (
        metrics.groupBy(*keys, utc_minute("ts").alias("minute"))
        .agg(F.avg("value").alias("value"))
    )

    def hours(metric):
        return F.coalesce(_sum_of(metric) / F.lit(60.0), F.lit(0.0))

    return per_minute.groupBy(
        "application_id", utc_date("minute").alias("day"), "worker_type", "capacity_type"
    ).agg(
        hours("CPUAllocated").alias("vcpu_hours"),
        hours("MemoryAllocated").alias("memory_gb_hours"),
        hours("StorageAllocated").alias("storage_gb_hours"),
    )


def metric_minute_completeness(metrics: DataFrame) -> DataFrame:
    """Application minutes whose samples are missing, repeated or null."""
    per_series = metrics.groupBy(
        "application_id", utc_minute("ts").alias("minute"), "metric", "worker_type", "capacity_type"
    ).agg(F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value").isNull()).alias("nulls"))
    per_minute = per_series.groupBy("application_id", "minute").agg(
        F.sum("samples").cast("long").alias("samples"),
        F.count(F.lit(1)).alias("present"),
        F.sum("nulls").cast("long").alias("null_values"),
    )
    return (
        per_minute.withColumn("missing", F.lit(SERIES_PER_MINUTE) - F.col("present"))
        .withColumn("repeated", F.col("samples") - F.col("present"))
        .where((F.col("missing") > 0) | (F.col("repeated") > 0) | (F.col("null_values") > 0))
        .select("application_id", "minute", "samples", "present", "missing", "repeated", "null_values")
    )


def preinit_capacity_plan(metrics: DataFrame) -> DataFrame:
    """What each size of the warm pool would have meant: idle hours, and hours left to on-demand workers.

    The demand of an application, worker type and minute is the sum over its pools of their largest
    sample, rounded up. One row per demand that occurred, and for no workers at all. What is windowed
    is one row per distinct demand, not per minute.
    """
    usable = (F.col("metric") == "RunningWorkerCount") & F.col("worker_type").isNotNull() & (F.col("value") >= 0) & (F.col("value") < F.lit(float("inf")))
    pair = ["application_id", "worker_type"]
    pools = metrics.where(usable).groupBy(*pair, utc_minute("ts").alias("minute"), "capacity_type").agg(F.max("value").alias("v"))
    demand = pools.groupBy(*pair, "minute").agg(F.ceil(F.sum("v")).cast("long").alias("workers"))
    sizes = demand.groupBy(*pair, "workers").agg(F.count(F.lit(1)).alias("m"))
    none = sizes.select(*pair).distinct().select(*pair, F.lit(0).cast("long").alias("workers"), F.lit(0).cast("long").alias("m"))
    every = sizes.unionByName(none).groupBy(*pair, "workers").agg(F.sum("m").alias("m"))
    all_sizes = Window.partitionBy(*pair)
    up_to = all_sizes.orderBy("workers").rowsBetween(Window.unboundedPreceding, 0)
    work = F.col("m") * F.col("workers")
    minutes, covered = F.sum("m").over(all_sizes), F.sum("m").over(up_to)
    done, total = F.sum(work).over(up_to), F.sum(work).over(all_sizes)
    return every.select(
        *pair, "workers", minutes.alias("minutes"), (covered / minutes).alias("covered"),
        ((F.col("workers") * covered - done) / 60).alias("idle_hours"),
        ((total - done - F.col("workers") * (minutes - covered)) / 60).alias("on_demand_hours"),
    )



# SQL (DuckDB, tables registered as views) stating what the rollups return.
_METRIC_MINUTES = """
    SELECT application_id, metric, worker_type, capacity_type, value,
           date_trunc('minute', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
           CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
    FROM app_metrics
"""

CAPACITY_ROLLUP_SQL = f"""
WITH m AS ({_METRIC_MINUTES}),
detail AS (
    SELECT application_id, minute, capacity_type, worker_type,
           sum(value) FILTER (WHERE metric = 'CPUAllocated') AS cpu,
           sum(value) FILTER (WHERE metric = 'MemoryAllocated') AS memory,
           sum(value) FILTER (WHERE metric = 'StorageAllocated') AS storage,
           sum(value) FILTER (WHERE metric = 'RunningWorkerCount') AS workers
    FROM m
    WHERE metric IN ('CPUAllocated', 'MemoryAllocated', 'StorageAllocated', 'RunningWorkerCount')
    GROUP BY application_id, minute, capacity_type, worker_type
),
idle AS (
    SELECT application_id, minute, sum(value) AS idle
    FROM m WHERE metric = 'IdleWorkerCount' GROUP BY application_id, minute
),
pool AS (
    SELECT application_id, minute, capacity_type, CAST(NULL AS VARCHAR) AS worker_type,
           sum(cpu) AS cpu, sum(memory) AS memory, sum(storage) AS storage, sum(workers) AS running
    FROM detail GROUP BY application_id, minute, capacity_type
)
SELECT application_id, minute, capacity_type, worker_type, cpu, memory, storage, workers FROM detail
WHERE worker_type IS NOT NULL
UNION ALL
SELECT p.application_id, p.minute, p.capacity_type, p.worker_type, p.cpu, p.memory, p.storage,
       CASE WHEN p.capacity_type = 'PreInitCapacity' AND (p.running IS NOT NULL OR i.idle IS NOT NULL)
            THEN coalesce(p.running, 0) + coalesce(i.idle, 0)
            ELSE p.running END AS workers
FROM pool p LEFT JOIN idle i ON p.application_id = i.application_id AND p.minute = i.minute
"""

WORKER_UTILIZATION_SQL = f"""
WITH m AS ({_METRIC_MINUTES}),
agg AS (
    SELECT application_id, minute,
           sum(value) FILTER (WHERE metric = 'RunningWorkerCount' AND capacity_type = 'PreInitCapacity') AS running,
           sum(value) FILTER (WHERE metric = 'IdleWorkerCount') AS idle
    FROM m
    WHERE (metric = 'RunningWorkerCount' AND capacity_type = 'PreInitCapacity') OR metric = 'IdleWorkerCount'
    GROUP BY application_id, minute
)
SELECT application_id, minute, running, idle,
       CASE WHEN coalesce(running, 0) + coalesce(idle, 0) = 0 THEN NULL
            ELSE 100.0 * coalesce(running, 0) / (coalesce(running, 0) + coalesce(idle, 0)) END AS utilization
FROM agg
"""

WORKER_UTILIZATION_GAUGE_SQL = """
WITH agg AS (
    SELECT application_id,
           coalesce(avg(value) FILTER (WHERE metric = 'RunningWorkerCount' AND capacity_type = 'PreInitCapacity'
                                         AND worker_type = 'Spark_Driver'), 0) AS a1,
           coalesce(avg(value) FILTER (WHERE metric = 'RunningWorkerCount' AND capacity_type = 'PreInitCapacity'
                                         AND worker_type = 'Spark_Executor'), 0) AS a2,
           coalesce(avg(value) FILTER (WHERE metric = 'IdleWorkerCount'), 0) AS a3
    FROM app_metrics GROUP BY application_id
)
SELECT application_id, a1, a2, a3,
       CASE WHEN a1 + a2 + a3 = 0 THEN NULL ELSE 100.0 * (a1 + a2) / (a1 + a2 + a3) END AS utilization
FROM agg
"""

JOB_STATE_COUNTS_SQL = f"""
WITH m AS ({_METRIC_MINUTES})
SELECT application_id, minute,
       sum(value) FILTER (WHERE metric = 'SubmittedJobs') AS submitted,
       sum(value) FILTER (WHERE metric = 'PendingJobs') AS pending,
       sum(value) FILTER (WHERE metric = 'ScheduledJobs') AS scheduled,
       sum(value) FILTER (WHERE metric = 'RunningJobs') AS running,
       sum(value) FILTER (WHERE metric = 'SuccessJobs') AS success,
       sum(value) FILTER (WHERE metric = 'FailedJobs') AS failed,
       sum(value) FILTER (WHERE metric = 'CancellingJobs') AS cancelling,
       sum(value) FILTER (WHERE metric = 'CancelledJobs') AS cancelled
FROM m
WHERE metric IN ('SubmittedJobs', 'PendingJobs', 'ScheduledJobs', 'RunningJobs', 'SuccessJobs',
                 'FailedJobs', 'CancellingJobs', 'CancelledJobs')
GROUP BY application_id, minute
"""

JOB_OUTCOMES_DAILY_SQL = f"""
WITH m AS ({_METRIC_MINUTES}),
agg AS (
    SELECT application_id, day,
           coalesce(sum(value) FILTER (WHERE metric = 'SuccessJobs'), 0) AS success,
           coalesce(sum(value) FILTER (WHERE metric = 'FailedJobs'), 0) AS failed,
           coalesce(sum(value) FILTER (WHERE metric = 'CancelledJobs'), 0) AS cancelled
    FROM m GROUP BY application_id, day
)
SELECT application_id, day, success, failed, cancelled,
       CASE WHEN success + failed + cancelled = 0 THEN NULL
            ELSE success / (success + failed + cancelled) END AS success_rate
FROM agg
"""

CAPACITY_USAGE_HOURS_SQL = f"""
WITH m AS ({_METRIC_MINUTES}),
per_minute AS (
    SELECT application_id, metric, worker_type, capacity_type, minute, avg(value) AS value
    FROM m
    GROUP BY application_id, metric, worker_type, capacity_type, minute
)
SELECT application_id, CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, worker_type, capacity_type,
       coalesce(sum(value) FILTER (WHERE metric = 'CPUAllocated') / 60.0, 0) AS vcpu_hours,
       coalesce(sum(value) FILTER (WHERE metric = 'MemoryAllocated') / 60.0, 0) AS memory_gb_hours,
       coalesce(sum(value) FILTER (WHERE metric = 'StorageAllocated') / 60.0, 0) AS storage_gb_hours
FROM per_minute
GROUP BY application_id, CAST(minute AT TIME ZONE 'UTC' AS DATE), worker_type, capacity_type
"""

METRIC_MINUTE_COMPLETENESS_SQL = f"""
WITH m AS ({_METRIC_MINUTES}),
per_series AS (
    SELECT application_id, minute, metric, worker_type, capacity_type,
           count(*) AS samples, count(*) FILTER (WHERE value IS NULL) AS nulls
    FROM m GROUP BY application_id, minute, metric, worker_type, capacity_type
),
per_minute AS (
    SELECT application_id, minute, sum(samples) AS samples, count(*) AS present, sum(nulls) AS null_values
    FROM per_series GROUP BY application_id, minute
)
SELECT application_id, minute, CAST(samples AS BIGINT) AS samples, present,
       {SERIES_PER_MINUTE} - present AS missing, CAST(samples - present AS BIGINT) AS repeated,
       CAST(null_values AS BIGINT) AS null_values
FROM per_minute
WHERE {SERIES_PER_MINUTE} - present > 0 OR samples - present > 0 OR null_values > 0
"""
