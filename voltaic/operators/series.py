"""Per-device reading series: selection, assembly, history, coverage and quality profiles.

Readings have the columns `deviceID, timestamp, voltage, current, temperature, irradiance`.
Device ids compare exactly: case and trailing spaces make different devices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.time import day_window, previous_day, seconds_between, utc_date, utc_day_start
from voltaic.schemas import READINGS_PER_DAY, SENSORS


def previous_day_filter(readings: DataFrame, as_of, tz: str = "UTC", ts_col: str = "timestamp") -> DataFrame:
    """Readings of the calendar day before `as_of` in time zone `tz`.

    The bounds are literals, so on Parquet the predicate is pushed into the scan.
    """
    start, end = day_window(previous_day(as_of), tz)
    return readings.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings usable for features: id, time and all four sensors present and not NaN.

    Sentinel values such as -9999 and negative irradiance stay; repeated rows stay.
    """
    ok = F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull()
    for s in SENSORS:
        ok = ok & F.col(s).isNotNull() & ~F.isnan(F.col(s))
    return readings.where(ok)


def field(name: str):
    """A one-argument lambda extracting struct field `name`, for higher-order functions."""
    return lambda r: r[name]


def device_series(readings: DataFrame, period: Column | None = None) -> DataFrame:
    """One row per (deviceID, period) holding the four sensors' time-ordered arrays.

    `period` defaults to the UTC day start of each reading. The arrays hold every reading,
    repeats included, ordered by timestamp and then by voltage, current, temperature and
    irradiance, so equal inputs always give the same series.

    Exact repeats are first collapsed into one row with a copy count, which partial
    aggregation does before any shuffle; a gateway replaying its readings many times
    therefore moves one row per distinct reading, and the copies are expanded only in the
    final arrays.
    """
    period = utc_day_start("timestamp") if period is None else period
    distinct = (
        clean_readings(readings)
        .withColumn("period", period)
        .groupBy("deviceID", "period", "timestamp", *SENSORS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    grouped = distinct.groupBy("deviceID", "period").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", *SENSORS, "copies"))).alias("_r")
    )

    def expand(sensor):
        return F.flatten(F.transform("_r", lambda r: F.array_repeat(r[sensor], r["copies"].cast("int"))))

    return grouped.select(
        "deviceID",
        "period",
        F.aggregate("_r", F.lit(0).cast("long"), lambda acc, r: acc + r["copies"]).cast("int").alias("n"),
        *[expand(s).alias(s) for s in SENSORS],
    )


def running_sensor_history(readings: DataFrame, sensor: str = "voltage", piece_seconds: int = 86_400) -> DataFrame:
    """Each reading plus the values of `sensor` of its device up to and including its time.

    Rows with equal timestamps share one list, null values are skipped, and rows without a time come
    first. The output grows with the square of a device's series length; features use `device_series`.

    A history is put together from pieces: the values of the device's earlier pieces of time, joined
    once per piece, and a running list within the reading's own piece. So the readings of a busy device
    spread over tasks, and only their pieces' start times meet in one.
    """
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["_device", "_piece"]
    # Neither key is ever null: a missing id differs from any text, and a missing time comes before all others.
    device = F.coalesce(F.concat(F.lit("="), F.col("deviceID")), F.lit(""))
    piece = F.coalesce(F.floor(F.unix_micros("timestamp") / F.lit(piece_seconds * 1_000_000)), F.lit(-(2**62)))
    # A fixed number of tasks, as adaptive execution would merge rows that are small before their lists are added.
    dealt = readings.withColumns({"_device": device, "_piece": piece}).repartition(tasks, *keys)

    known = F.when(F.col(sensor).isNotNull(), F.struct("timestamp", F.col(sensor).alias("v")))
    pieces = dealt.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(known)), field("v")).alias("v"))
    ahead = Window.partitionBy("_device").orderBy("_piece").rowsBetween(1, Window.unboundedFollowing)
    later = dealt.select(*keys).distinct().withColumn("_later", F.collect_list("_piece").over(ahead))
    earlier = (
        pieces.join(later, keys)
        .select("_device", F.explode("_later").alias("_to"), "_piece", "v")
        .groupBy("_device", "_to")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_piece", "v"))), field("v"))).alias("_earlier"))
        .withColumnRenamed("_to", "_piece")
    )
    so_far = Window.partitionBy(*keys).orderBy(F.col("timestamp").asc_nulls_first())
    running = dealt.withColumn("_own", F.collect_list(sensor).over(so_far)).join(earlier, keys, "left")
    history = F.when(F.col("_earlier").isNull(), F.col("_own")).otherwise(F.concat("_earlier", "_own"))
    return running.withColumn(f"{sensor}_window_data", history).drop(*keys, "_own", "_earlier")


def _distinct_times(readings: DataFrame, keys: list[Column | str]) -> DataFrame:
    """One row per device (and key) and distinct timestamp, with its number of readings."""
    valid = readings.where(F.col("deviceID").isNotNull() & F.col("timestamp").isNotNull())
    return valid.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("copies"))


def device_day_coverage(readings: DataFrame) -> DataFrame:
    """How completely each device reported each UTC day against the 20 s cadence."""
    times = _distinct_times(readings, ["deviceID", utc_date("timestamp").alias("day")])
    w = Window.partitionBy("deviceID", "day").orderBy("timestamp")
    gaps = times.withColumn("gap", seconds_between(F.col("timestamp"), F.lag("timestamp").over(w)))
    return gaps.groupBy("deviceID", "day").agg(
        F.sum("copies").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("distinct_times"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max("gap").alias("max_gap_seconds"),
        (F.count(F.lit(1)) / F.lit(float(READINGS_PER_DAY))).alias("coverage"),
    )


def device_reading_gaps(readings: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Every interval longer than the threshold in which a device sent no reading.

    Gaps inside a day come from a window over that device-day's distinct times; gaps that
    cross midnight come from a second window over one (first, last) row per device-day. No
    window ever holds more than one day of a device, or the list of its days.
    """
    times = _distinct_times(readings, ["deviceID", utc_date("timestamp").alias("day")])
    in_day = Window.partitionBy("deviceID", "day").orderBy("timestamp")
    within = times.select(
        "deviceID", F.col("timestamp").alias("gap_start"), F.lead("timestamp").over(in_day).alias("gap_end")
    ).where(F.col("gap_end").isNotNull())
    days = times.groupBy("deviceID", "day").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    by_day = Window.partitionBy("deviceID").orderBy("day")
    across = days.select(
        "deviceID", F.col("last").alias("gap_start"), F.lead("first").over(by_day).alias("gap_end")
    ).where(F.col("gap_end").isNotNull())
    return (
        within.unionByName(across)
        .withColumn("gap_seconds", seconds_between("gap_end", "gap_start"))
        .where(F.col("gap_seconds") > F.lit(float(threshold_seconds)))
    )


def reading_quality_profile(readings: DataFrame, sentinel: float = -9999.0) -> DataFrame:
    """Nulls, NaN, sentinel values and the range of the rest, per device, UTC day and sensor."""
    long = readings.select(
        "deviceID", utc_date("timestamp").alias("day"), *[F.col(s).cast("double").alias(s) for s in SENSORS]
    ).unpivot(["deviceID", "day"], list(SENSORS), "sensor", "v")
    v = F.col("v")
    usable = v.isNotNull() & ~F.isnan(v) & (v != F.lit(sentinel))
    return long.groupBy("deviceID", "day", "sensor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.isnan(v)).alias("nans"),
        F.count_if(v == F.lit(sentinel)).alias("sentinels"),
        F.min(F.when(usable, v)).alias("min_value"),
        F.max(F.when(usable, v)).alias("max_value"),
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading with its number of copies (null = null, NaN = NaN)."""
    cols = ["deviceID", "timestamp", *SENSORS]
    return readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


# SQL (DuckDB, tables registered as views) stating what the reading reports return.
PREVIOUS_DAY_FILTER_SQL = """
SELECT * FROM pv_readings
WHERE timestamp >= TIMESTAMPTZ '2026-06-15 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-06-16 00:00:00+00'
"""

DEVICE_SERIES_SQL = """
SELECT deviceID,
       date_trunc('day', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period,
       CAST(count(*) AS INTEGER) AS n,
       list(voltage ORDER BY timestamp, voltage, current, temperature, irradiance) AS voltage,
       list(current ORDER BY timestamp, voltage, current, temperature, irradiance) AS current,
       list(temperature ORDER BY timestamp, voltage, current, temperature, irradiance) AS temperature,
       list(irradiance ORDER BY timestamp, voltage, current, temperature, irradiance) AS irradiance
FROM pv_readings
WHERE deviceID IS NOT NULL AND timestamp IS NOT NULL
  AND voltage IS NOT NULL AND NOT isnan(voltage) AND current IS NOT NULL AND NOT isnan(current)
  AND temperature IS NOT NULL AND NOT isnan(temperature) AND irradiance IS NOT NULL AND NOT isnan(irradiance)
GROUP BY deviceID, date_trunc('day', timestamp AT TIME ZONE 'UTC')
"""

DEVICE_DAY_COVERAGE_SQL = """
WITH t AS (
    SELECT deviceID, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, timestamp, count(*) AS copies
    FROM pv_readings WHERE deviceID IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY deviceID, CAST(timestamp AT TIME ZONE 'UTC' AS DATE), timestamp
),
g AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY deviceID, day ORDER BY timestamp)) AS gap
    FROM t
)
SELECT deviceID, day, CAST(sum(copies) AS BIGINT) AS readings, count(*) AS distinct_times,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts, max(gap) / 1e6 AS max_gap_seconds,
       count(*) / 4320.0 AS coverage
FROM g GROUP BY deviceID, day
"""

DEVICE_READING_GAPS_SQL = """
WITH t AS (
    SELECT DISTINCT deviceID, timestamp FROM pv_readings WHERE deviceID IS NOT NULL AND timestamp IS NOT NULL
),
n AS (
    SELECT deviceID, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY deviceID ORDER BY timestamp) AS gap_end
    FROM t
)
SELECT deviceID, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM n WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 60
"""

READING_QUALITY_PROFILE_SQL = """
WITH long AS (
    SELECT deviceID, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, 'voltage' AS sensor, CAST(voltage AS DOUBLE) AS v FROM pv_readings
    UNION ALL SELECT deviceID, CAST(timestamp AT TIME ZONE 'UTC' AS DATE), 'current', CAST(current AS DOUBLE) FROM pv_readings
    UNION ALL SELECT deviceID, CAST(timestamp AT TIME ZONE 'UTC' AS DATE), 'temperature', CAST(temperature AS DOUBLE) FROM pv_readings
    UNION ALL SELECT deviceID, CAST(timestamp AT TIME ZONE 'UTC' AS DATE), 'irradiance', CAST(irradiance AS DOUBLE) FROM pv_readings
)
SELECT deviceID, day, sensor, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(v)) AS nans,
       count(*) FILTER (WHERE v = -9999) AS sentinels,
       min(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -9999) AS min_value,
       max(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -9999) AS max_value
FROM long GROUP BY deviceID, day, sensor
"""

DEDUPE_READINGS_SQL = """
SELECT deviceID, timestamp, voltage, current, temperature, irradiance, count(*) AS copies
FROM pv_readings GROUP BY deviceID, timestamp, voltage, current, temperature, irradiance
"""
