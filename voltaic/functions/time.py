"""Time arithmetic on UTC instants, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def parse_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def previous_day(as_of) -> dt.date:
    """The calendar day before the run date."""
    return parse_date(as_of) - dt.timedelta(days=1)


def day_window(day, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """[local midnight of `day`, local midnight of the next day) as aware datetimes.

    A daylight-saving day in `tz` therefore spans 23 or 25 hours.
    """
    zone = ZoneInfo(tz)
    d = parse_date(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=zone)
    nxt = d + dt.timedelta(days=1)
    end = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    return start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)


def day_bounds_ms(as_of, tz: str = "UTC") -> tuple[int, int]:
    """First and last millisecond of the day before `as_of`, as epoch milliseconds."""
    start, end = day_window(previous_day(as_of), tz)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000) - 1


def batch_label(topic: str, as_of, tz: str = "UTC") -> str:
    """`{topic}_{start}_to_{end}.parquet` naming the day before `as_of`, times to the second."""
    start_ms, end_ms = day_bounds_ms(as_of, tz)
    fmt = "%Y-%m-%dT%H-%M-%S"
    start = dt.datetime.fromtimestamp(start_ms / 1000, dt.timezone.utc).strftime(fmt)
    end = dt.datetime.fromtimestamp(end_ms // 1000, dt.timezone.utc).strftime(fmt)
    return f"{topic}_{start}_to_{end}.parquet"


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / MICROS_PER_DAY).cast("int"))


def utc_day_start(ts: Column | str) -> Column:
    """Timestamp of 00:00 UTC on the day of `ts`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / MICROS_PER_DAY) * MICROS_PER_DAY)


def utc_minute(ts: Column | str) -> Column:
    """`ts` truncated to the minute."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / MICROS_PER_MINUTE) * MICROS_PER_MINUTE)


def date_start(day: Column | str) -> Column:
    """Timestamp of 00:00 UTC on a date column."""
    c = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(c).cast("long") * MICROS_PER_DAY)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """`later - earlier` in seconds, keeping microseconds."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)
