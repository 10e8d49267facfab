"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` says."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_midnight_after(day: Column | str, days: int) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``day + days``."""
    return (F.unix_date(_col(day)).cast("long") + F.lit(days)) * F.lit(_MICROS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    d = _col(day)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
