"""UTC calendar expressions that do not depend on the session time zone.

Days, weeks, months and hours are derived from the instant (microseconds since
the epoch), so the same job gives the same calendar in any session time zone.
Filters on raw timestamp columns should compare against ``utc_ts`` literals so
that Parquet predicate pushdown still applies.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_ts(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal for midnight (or the given time) UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=dt.timezone.utc))


def as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def utc_date(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_start(date: Column | str) -> Column:
    date = F.col(date) if isinstance(date, str) else date
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Monday of the week of a date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_sub(date, F.weekday(date))


def utc_hour(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)).cast("long") * F.lit(_HOUR_US))


def month_index(date: Column | str) -> Column:
    """year * 12 + month, so that differences are whole calendar months."""
    date = F.col(date) if isinstance(date, str) else date
    return F.year(date) * 12 + F.month(date)


def months_between_idx(later: Column | str, earlier: Column | str) -> Column:
    return (month_index(later) - month_index(earlier)).cast("int")


def seconds_between(end: Column | str, start: Column | str) -> Column:
    end = F.col(end) if isinstance(end, str) else end
    start = F.col(start) if isinstance(start, str) else start
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def whole_days_between(end: Column | str, start: Column | str) -> Column:
    """Floor of the elapsed days between two instants."""
    end = F.col(end) if isinstance(end, str) else end
    start = F.col(start) if isinstance(start, str) else start
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(_DAY_US)).cast("int")


def utc_iso(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC, with microseconds and a Z suffix."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day_us = F.pmod(F.unix_micros(ts), F.lit(_DAY_US))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", utc_date(ts).cast("string"),
        F.floor(day_us / F.lit(_HOUR_US)).cast("int"),
        F.floor(F.pmod(day_us, F.lit(_HOUR_US)) / F.lit(60_000_000)).cast("int"),
        F.floor(F.pmod(day_us, F.lit(60_000_000)) / F.lit(1_000_000)).cast("int"),
        F.pmod(day_us, F.lit(1_000_000)).cast("int"))


def calendar(spark, start: str | dt.date, end_exclusive: str | dt.date, step: str = "day",
             name: str = "day"):
    """One-column frame of the days, Monday weeks or month starts in [start, end)."""
    first = as_date(start)
    if step == "week":
        first = first - dt.timedelta(days=first.weekday())
    elif step == "month":
        first = first.replace(day=1)
    interval = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[step]
    last = as_date(end_exclusive) - dt.timedelta(days=1)
    if last < first:
        return spark.range(0).select(F.lit(first).alias(name))
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr(interval))).alias(name))
            .where(F.col(name) < F.lit(as_date(end_exclusive))))


def date_range(start: str | dt.date, end_exclusive: str | dt.date, step: str = "day") -> list[dt.date]:
    """Calendar of days, Monday weeks or month starts in [start, end)."""
    start, end = as_date(start), as_date(end_exclusive)
    out = []
    if step == "day":
        d = start
        while d < end:
            out.append(d)
            d += dt.timedelta(days=1)
    elif step == "week":
        d = start - dt.timedelta(days=start.weekday())
        while d < end:
            out.append(d)
            d += dt.timedelta(days=7)
    elif step == "month":
        d = start.replace(day=1)
        while d < end:
            out.append(d)
            d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    else:
        raise ValueError(step)
    return out
