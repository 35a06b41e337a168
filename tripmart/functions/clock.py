"""Wall-clock arithmetic on TIMESTAMP_NTZ values that never consults the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def minute_index(ts: Column) -> Column:
    """Minutes from 1970-01-01 00:00 to the start of the timestamp's minute, on the calendar."""
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    return days * 1440 + F.hour(ts).cast("bigint") * 60 + F.minute(ts).cast("bigint")


def trip_duration_minutes(start: Column, end: Column) -> Column:
    """Signed number of minute boundaries crossed from start to end; NULL if either is NULL.

    Both times are truncated to the minute and compared as calendar values, so a
    daylight-saving change in the session zone never adds or removes an hour.
    """
    return minute_index(end) - minute_index(start)


def ntz_to_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 as a wall-clock count (bigint)."""
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.hour(ts).cast("bigint") * 3600 + F.minute(ts).cast("bigint") * 60
    frac = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * _MICROS_PER_DAY + seconds * 1_000_000 + frac


def micros_to_ntz(micros: Column) -> Column:
    """Inverse of ntz_to_micros: a wall-clock TIMESTAMP_NTZ."""
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")
    rest = micros - days * _MICROS_PER_DAY
    secs = (rest.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), secs)


def week_start(ts: Column) -> Column:
    """The Monday on or before the wall-clock date of ts (NULL stays NULL)."""
    return F.trunc(F.to_date(ts), "week")


def month_start(ts: Column) -> Column:
    """First day of the wall-clock month of ts."""
    return F.trunc(F.to_date(ts), "month")
