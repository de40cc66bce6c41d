"""UTC calendar arithmetic that does not depend on the session time zone.

Timestamps are instants.  Spark's ``to_date``/``hour`` read them in the
session zone, so report days and hours are computed from epoch microseconds
instead, which keeps the plan inside whole-stage codegen and gives the same
answer on every cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC; a reading at midnight starts its day."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date((_floor_to(micros, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC day, 0-23."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(_floor_to(micros, MICROS_PER_HOUR))


def utc_iso_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC, always six fraction digits."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        (of_day / MICROS_PER_HOUR).cast("int"),
        (F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / (60 * MICROS_PER_SECOND)).cast("int"),
        (F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast("int"),
        F.pmod(micros, F.lit(MICROS_PER_SECOND)),
    )


def day_start(day: dt.date | str) -> dt.datetime:
    """Midnight UTC of a date, as an aware datetime usable in pushed-down filters."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)


def on_utc_days(ts: Column | str, first: dt.date | str, last: dt.date | str | None = None) -> Column:
    """``first <= UTC date of ts <= last`` written as an instant range.

    The range form reaches the Parquet reader as pushed filters, unlike a
    predicate on a derived date column.
    """
    last = first if last is None else last
    lo = day_start(first)
    hi = day_start(last) + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def wall_clock(ts: Column | str, zone: str = "UTC") -> Column:
    """The instant shifted so that its UTC fields read as wall-clock time in ``zone``.

    ``utc_date``/``utc_hour`` of the result are the local date and hour; for
    ``UTC`` the instant is returned unchanged.
    """
    c = _col(ts)
    return c if zone in ("UTC", "Z", "+00:00") else F.from_utc_timestamp(c, zone)


def local_date(ts: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of an instant in ``zone`` (UTC by default)."""
    return utc_date(wall_clock(ts, zone))


def local_hour(ts: Column | str, zone: str = "UTC") -> Column:
    """Hour of the day, 0-23, of an instant in ``zone`` (UTC by default)."""
    return utc_hour(wall_clock(ts, zone))
