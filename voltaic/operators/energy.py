"""Output of panels, compared with the rest of the plant on the same day or under the same conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.time import utc_date
from voltaic.operators.series import clean_readings
from voltaic.schemas import SENSORS
from voltaic.session import checkpointed

HOURS_PER_READING = 20 / 3600
SENTINEL = -9999.0
# Conditions of light and temperature that may be sent to every task: a few MB.
MOST_CONDITIONS = 50_000


def exact_medians(rows: DataFrame, by: str, value: str, tie: str) -> DataFrame:
    """The exact median of `value` per `by` as `median`; for an even count the mean of the middle two.

    Rows are dealt into ranges of (by, value), so a large group spreads over tasks. Counts per range
    tell which ranges hold the middle; rows are numbered only within their range. `tie` splits a value
    that many rows share. Null values do not count.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Finding the ranges reads the rows once more, so they are computed before.
    known = checkpointed(rows.where(F.col(value).isNotNull()).select(by, value, tie))
    dealt = checkpointed(known.repartitionByRange(tasks, by, value, tie).withColumn("_part", F.spark_partition_id()))
    sizes = dealt.groupBy(by, "_part").agg(F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy(by)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range that holds some of it: far fewer than rows.
    ranges = sizes.select(
        by, "_part", "_size", F.sum("_size").over(group).alias("_n"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")
    )
    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor((F.col("_n") + 2) / 2)
    middle = ranges.where((lower <= F.col("_before") + F.col("_size")) & (upper > F.col("_before")))
    inside = Window.partitionBy(by, "_part").orderBy(value, tie)
    numbered = dealt.join(middle, [by, "_part"]).withColumn("_rank", F.col("_before") + F.row_number().over(inside))
    return numbered.where(F.col("_rank").isin(lower, upper)).groupBy(by).agg(F.avg(value).alias("median"))


def measured(readings: DataFrame) -> DataFrame:
    """Readings without missing or sentinel values, each once however often it was sent."""
    usable = clean_readings(readings)
    for sensor in SENSORS:
        usable = usable.where(F.col(sensor) != F.lit(SENTINEL))
    # Copies collapse before the shuffle, so a replaying gateway costs one row per reading.
    return usable.select("deviceID", "timestamp", *SENSORS).distinct()


def sunlit(readings: DataFrame) -> DataFrame:
    """Measured readings with finite values, taken while light fell on the panel."""
    finite = measured(readings).where(F.col("irradiance") > 0)
    for sensor in SENSORS:
        finite = finite.where(F.abs(sensor) < F.lit(float("inf")))
    return finite


def daily_yield(readings: DataFrame) -> DataFrame:
    """Energy (`energy_wh`) and insolation in Wh per device and UTC day, each distinct reading standing for 20 s.

    Negative irradiance counts as 0.
    """
    volts, amps, light = (F.col(c).cast("double") for c in ("voltage", "current", "irradiance"))
    return measured(readings).groupBy("deviceID", utc_date("timestamp").alias("day")).agg(
        (F.sum(volts * amps) * HOURS_PER_READING).alias("energy_wh"),
        (F.sum(F.greatest(light, F.lit(0.0))) * HOURS_PER_READING).alias("insolation"),
    )


def fault_energy_loss(readings: DataFrame, gold: DataFrame) -> DataFrame:
    """Energy each panel lost per day against the plant, beside its class in that day's gold batch.

    A panel should yield its insolation times the day's median yield per insolation. The loss is
    negative for better panels; its share is null where nothing is expected.
    """
    panels = checkpointed(daily_yield(readings))
    rates = panels.where(F.col("insolation") > 0).withColumn("_rate", F.col("energy_wh") / F.col("insolation"))
    medians = exact_medians(rates, "day", "_rate", "deviceID")
    classes = gold.select("deviceID", "day", "fault_class")
    expected = F.when(F.col("insolation") > 0, F.col("insolation") * F.col("median")).otherwise(F.lit(0.0))
    loss = F.col("expected_wh") - F.col("energy_wh")
    return (
        panels.join(medians, "day", "left").join(classes, ["deviceID", "day"], "left")
        .withColumn("expected_wh", expected)
        .select(
            "deviceID", "day", "energy_wh", "insolation", "expected_wh", loss.alias("loss_wh"),
            F.when(F.col("expected_wh") != 0, loss / F.col("expected_wh")).alias("loss_share"), "fault_class",
        )
    )


def fault_onset(readings: DataFrame) -> DataFrame:
    """When in a day each panel's power per irradiance changed most, with its yield before and after.

    The day is split at the reading time that leaves the least squared error when each part has its own
    yield; `explained` is the share of the error of a single yield that the split removes. A day that one
    yield fits all but exactly has no onset. Sums run over what a single yield leaves unexplained, as
    sums over the power itself would lose a small change to rounding.
    """
    power, light = F.col("voltage").cast("double") * F.col("current").cast("double"), F.col("irradiance").cast("double")
    of_day = Window.partitionBy("deviceID", "day")
    points = sunlit(readings).select("deviceID", utc_date("timestamp").alias("day"), "timestamp", power.alias("p"), light.alias("i")).select(
        "*", (F.sum(F.col("p") * F.col("i")).over(of_day) / F.sum(F.col("i") * F.col("i")).over(of_day)).alias("y")
    ).withColumn("r", F.col("p") - F.col("y") * F.col("i"))
    times = points.groupBy("deviceID", "day", "timestamp").agg(
        F.first("y").alias("y"), F.sum(F.col("r") * F.col("i")).alias("ri"), F.sum(F.col("i") * F.col("i")).alias("ii"),
        F.sum(F.col("r") * F.col("r")).alias("rr"), F.sum(F.col("p") * F.col("p")).alias("pp"),
    )
    earlier = of_day.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    later = of_day.orderBy(F.desc("timestamp")).rowsBetween(Window.unboundedPreceding, 0)
    before, after = (F.sum("ri").over(w) / F.sum("ii").over(w) for w in (earlier, later))
    gain = before * F.sum("ri").over(earlier) + after * F.sum("ri").over(later)
    splits = times.select(
        "*", before.alias("before"), after.alias("after"), gain.alias("gain"), F.sum("rr").over(of_day).alias("error"), F.sum("pp").over(of_day).alias("power")
    ).where(F.col("before").isNotNull())
    first_best = F.struct(F.col("gain"), -F.unix_micros("timestamp"))
    best = splits.groupBy("deviceID", "day").agg(F.max_by(F.struct("timestamp", "y", "before", "after", "gain", "error", "power"), first_best).alias("b"))
    changed = F.col("b.error") > F.lit(1e-9) * F.col("b.power")
    shift = lambda part: F.col("b.y") + F.when(changed, F.col(f"b.{part}")).otherwise(F.lit(0.0))
    return best.select(
        "deviceID", "day", F.when(changed, F.col("b.timestamp")).alias("onset"), shift("before").alias("yield_before"),
        shift("after").alias("yield_after"), F.when(changed, F.col("b.gain") / F.col("b.error")).alias("explained"),
    )


def _typical_values(values: DataFrame) -> DataFrame:
    """Per condition its number of devices and the median over them of each one's median voltage and current."""
    own = exact_medians(values.withColumn("_of", F.struct("sensor", "condition", "deviceID")), "_of", "value", "timestamp")
    own = checkpointed(own.select(F.struct("_of.sensor", "_of.condition").alias("_of"), "_of.deviceID", F.col("median").alias("value")))
    devices = own.groupBy("_of").agg(F.count(F.lit(1)).alias("devices"))
    medians = exact_medians(own, "_of", "value", "deviceID").join(devices, "_of")
    of = lambda sensor: F.max(F.when(F.col("_of.sensor") == sensor, F.col("median")))
    return medians.groupBy(F.col("_of.condition").alias("condition")).agg(
        F.max("devices").alias("devices"), of("voltage").alias("typical_voltage"), of("current").alias("typical_current")
    )


def electrical_deviation(readings: DataFrame, light_step: float = 50.0, heat_step: float = 5.0) -> DataFrame:
    """Each panel's daily voltage and current as a share of what other panels give under the same conditions.

    A low voltage at normal current points to shorted cells or bypassed strings, a low current at normal
    voltage to shade, dirt or an open string. Readings of any panel and day share a condition if
    irradiance and temperature fall into the same steps. A panel counts once in a condition's typical
    values, however often it reports. `compared` readings have at least one other panel in their condition
    and typical values above 0; both ratios are medians over them, null if there are none.
    """
    step = lambda sensor, width: F.floor(F.col(sensor).cast("double") / F.lit(width))
    condition = F.struct(step("irradiance", light_step).alias("light"), step("temperature", heat_step).alias("heat"))
    points = checkpointed(sunlit(readings).select(
        "deviceID", utc_date("timestamp").alias("day"), "timestamp", condition.alias("condition"),
        F.col("voltage").cast("double").alias("voltage"), F.col("current").cast("double").alias("current"),
    ))
    by_sensor = lambda rows, ids: rows.unpivot(ids, ["voltage", "current"], "sensor", "value")
    typical = checkpointed(_typical_values(by_sensor(points, ["deviceID", "timestamp", "condition"])))
    usable = typical.where((F.col("devices") > 1) & (F.col("typical_voltage") > 0) & (F.col("typical_current") > 0))
    if usable.count() <= MOST_CONDITIONS:
        usable = F.broadcast(usable)
    ratios = points.join(usable, "condition").select(
        F.struct("deviceID", "day").alias("_day"), "timestamp",
        (F.col("voltage") / F.col("typical_voltage")).alias("voltage"), (F.col("current") / F.col("typical_current")).alias("current"),
    )
    ratios = checkpointed(by_sensor(ratios, ["_day", "timestamp"]).withColumn("_of", F.struct("_day", "sensor")))
    medians = exact_medians(ratios, "_of", "value", "timestamp")
    of = lambda sensor: F.max(F.when(F.col("_of.sensor") == sensor, F.col("median"))).alias(f"{sensor}_ratio")
    compared = ratios.where(F.col("sensor") == "voltage").groupBy("_day").agg(F.count(F.lit(1)).alias("compared"))
    found = medians.groupBy(F.col("_of._day").alias("_day")).agg(of("voltage"), of("current")).join(compared, "_day")
    days = points.groupBy("deviceID", "day").agg(F.count(F.lit(1)).alias("readings"))
    return days.join(found.select("_day.*", "compared", "voltage_ratio", "current_ratio"), ["deviceID", "day"], "left").select(
        "deviceID", "day", "readings", F.coalesce("compared", F.lit(0)).cast("long").alias("compared"), "voltage_ratio", "current_ratio"
    )
