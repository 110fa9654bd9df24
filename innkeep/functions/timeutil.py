"""UTC time arithmetic that does not depend on the session time zone.

Every table stores instants; dates are UTC calendar dates. Spark's own
``to_date``/``date_trunc`` follow ``spark.sql.session.timeZone``, so these
helpers go through epoch numbers instead and give the same answer under any
session setting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _to_utc(value) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def epoch_micros(value) -> int:
    """Microseconds since the epoch of a UTC instant given as text or datetime."""
    d = _to_utc(value) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant (naive values are read as UTC)."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def date_lit(value) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def add_minutes(ts: Column, minutes: Column) -> Column:
    """Instant plus a whole number of minutes."""
    return F.timestamp_micros(F.unix_micros(ts) + minutes.cast("long") * F.lit(MICROS_PER_MINUTE))


def minutes_after_midnight(d: Column, minutes: Column) -> Column:
    """The instant ``minutes`` after 00:00 UTC of date ``d``."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)
                              + minutes.cast("long") * F.lit(MICROS_PER_MINUTE))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when before)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def weekday_sun0(d: Column) -> Column:
    """Weekday with 0 = Sunday .. 6 = Saturday."""
    return F.dayofweek(d) - F.lit(1)


def iso_millis_z(ts: Column) -> Column:
    """``2026-08-01T00:00:00.000Z`` text of an instant, in UTC."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    rem = micros - F.floor(micros / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    hh = F.floor(rem / F.lit(MICROS_PER_HOUR))
    mm = F.floor((rem % F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE))
    ss = F.floor((rem % F.lit(MICROS_PER_MINUTE)) / F.lit(1_000_000))
    ms = F.floor((rem % F.lit(1_000_000)) / F.lit(1000))
    return F.format_string("%sT%02d:%02d:%02d.%03dZ", F.date_format(day, "yyyy-MM-dd"),
                           hh.cast("int"), mm.cast("int"), ss.cast("int"), ms.cast("int"))


def day_spine(spark, first, last, name: str = "day"):
    """One row per date from ``first`` to ``last`` inclusive (a small generated table)."""
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last))).alias(name))
