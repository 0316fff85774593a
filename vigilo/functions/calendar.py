"""Calendar arithmetic on epoch seconds in a named time zone.

Monitoring tables store time as epoch seconds.  Partitions and retention
cutoffs follow *local* calendar days, weeks and months, so a day lasts
82,800 to 90,000 seconds around daylight-saving changes and must never be
taken as 86,400 seconds.

All column expressions here are independent of the session time zone:
``from_utc_timestamp`` and ``to_utc_timestamp`` shift instants by the zone's
offset arithmetically, and dates are built from day numbers.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month")


def local_date(clock: Column, tz: str) -> Column:
    """Local calendar date (DateType) of an epoch-seconds column."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(clock), tz))
    return F.date_from_unix_date(F.floor(local_seconds / F.lit(86400)).cast("int"))


def local_time_text(ts: Column, tz: str) -> Column:
    """``HH:MM:SS YYYY/MM/DD`` wall-clock text of a timestamp in ``tz``."""
    seconds = F.unix_seconds(F.from_utc_timestamp(ts, tz))
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    tod = F.pmod(seconds, F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", (tod / 3600).cast("int"), ((tod / 60) % 60).cast("int"), (tod % 60).cast("int"))
    return F.concat(clock, F.lit(" "), F.date_format(day, "yyyy/MM/dd"))


def local_midnight_epoch(date: Column, tz: str) -> Column:
    """Epoch second of 00:00 local time on a DateType column."""
    wall = F.timestamp_seconds(F.unix_date(date).cast("bigint") * F.lit(86400))
    return F.unix_seconds(F.to_utc_timestamp(wall, tz))


def period_start(date: Column, period: str) -> Column:
    """First local date of the day, Monday-based week or month holding ``date``."""
    if period == "day":
        return date
    if period == "week":
        return F.date_sub(date, F.weekday(date))
    if period == "month":
        return F.trunc(date, "month")
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def next_period_start(start: Column, period: str) -> Column:
    if period == "day":
        return F.date_add(start, 1)
    if period == "week":
        return F.date_add(start, 7)
    if period == "month":
        return F.add_months(start, 1)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def partition_name(start: Column, period: str) -> Column:
    """Partition label: ``p2024_01_15`` (day), ``p2024_01_w03`` (week), ``p2024_01`` (month).

    The week number is that of the week's Monday within its year, counted
    from 1 for days 1-7 of the year.
    """
    if period == "day":
        return F.concat(F.lit("p"), F.date_format(start, "yyyy_MM_dd"))
    if period == "week":
        week = F.floor((F.dayofyear(start) - 1) / 7) + 1
        return F.concat(F.lit("p"), F.date_format(start, "yyyy_MM"), F.lit("_w"), F.lpad(week.cast("string"), 2, "0"))
    if period == "month":
        return F.concat(F.lit("p"), F.date_format(start, "yyyy_MM"))
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def partition_columns(clock: Column, period: str, tz: str) -> tuple[Column, Column]:
    """``(part, bound)`` for an epoch-seconds column: label and exclusive upper bound."""
    start = period_start(local_date(clock, tz), period)
    return partition_name(start, period), local_midnight_epoch(next_period_start(start, period), tz)


def _local_start(now: int, tz: str, period: str) -> _dt.date:
    day = _dt.datetime.fromtimestamp(now, ZoneInfo(tz)).date()
    if period == "day":
        return day
    if period == "week":
        return day - _dt.timedelta(days=day.weekday())
    if period == "month":
        return day.replace(day=1)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def _midnight(day: _dt.date, tz: str) -> int:
    return int(_dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp())


def _add_months(day: _dt.date, months: int) -> _dt.date:
    index = day.year * 12 + day.month - 1 + months
    return _dt.date(index // 12, index % 12 + 1, 1)


def retention_cutoff(now: int, period: str, keep: int, tz: str) -> int:
    """Epoch second before which whole partitions expire.

    day: local midnight ``keep`` days before now's local date; week: the
    Monday ``keep`` weeks before now's week; month: the first of the month
    ``keep`` months before now's month.  A partition whose exclusive bound is
    at or before the cutoff holds only expired rows.
    """
    start = _local_start(now, tz, period)
    if period == "day":
        return _midnight(start - _dt.timedelta(days=keep), tz)
    if period == "week":
        return _midnight(start - _dt.timedelta(weeks=keep), tz)
    return _midnight(_add_months(start, -keep), tz)


def months_before(now: int, months: int, tz: str) -> int:
    """``now`` moved back by calendar months in local time (day clamped to month end)."""
    local = _dt.datetime.fromtimestamp(now, ZoneInfo(tz))
    index = local.year * 12 + local.month - 1 - months
    year, month = index // 12, index % 12 + 1
    last_day = (_add_months(_dt.date(year, month, 1), 1) - _dt.timedelta(days=1)).day
    moved = local.replace(year=year, month=month, day=min(local.day, last_day), tzinfo=None)
    return int(moved.replace(tzinfo=ZoneInfo(tz)).timestamp())


def partition_label(clock: int, period: str, tz: str) -> tuple[str, int]:
    """Python twin of :func:`partition_columns` for one instant (used for cutoffs and tests)."""
    start = _local_start(clock, tz, period)
    if period == "day":
        name, nxt = f"p{start:%Y_%m_%d}", start + _dt.timedelta(days=1)
    elif period == "week":
        week = (start.timetuple().tm_yday - 1) // 7 + 1
        name, nxt = f"p{start:%Y_%m}_w{week:02d}", start + _dt.timedelta(days=7)
    else:
        name, nxt = f"p{start:%Y_%m}", _add_months(start, 1)
    return name, _midnight(nxt, tz)
