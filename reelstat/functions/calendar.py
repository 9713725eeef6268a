"""Calendar parts of epoch-second times, independent of the session time zone.

Dates come from integer day numbers, so the result is the UTC calendar date
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_day(seconds: Column) -> Column:
    return F.floor(seconds / SECONDS_PER_DAY)


def epoch_date(seconds: Column) -> Column:
    """UTC date of an epoch-second time."""
    return F.date_from_unix_date(epoch_day(seconds).cast("int"))


def epoch_year(seconds: Column) -> Column:
    return F.year(epoch_date(seconds))


def epoch_month(seconds: Column) -> Column:
    """UTC calendar month as ``YYYY-MM``."""
    d = epoch_date(seconds)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def day_start(seconds: Column) -> Column:
    """Epoch seconds of the UTC midnight at or before the time."""
    return epoch_day(seconds) * SECONDS_PER_DAY


def hour_start(seconds: Column) -> Column:
    return F.floor(seconds / 3600) * 3600


def arrived_later_than(received_at: Column, event_seconds: Column, limit: int) -> Column:
    """True when the arrival timestamp is more than ``limit`` seconds after
    the epoch-second event time, compared to the microsecond; null when the
    event time is null. Whole seconds and the sub-second part are compared
    separately, so no value is rounded."""
    whole = F.unix_seconds(received_at)
    fraction = F.unix_micros(received_at) - whole * 1_000_000
    delay = F.try_subtract(whole, event_seconds)
    return (delay > limit) | ((delay == limit) & (fraction > 0))


def arrival_delay_seconds(received_at: Column, event_seconds: Column) -> Column:
    """Whole seconds from the event time to the arrival (fraction dropped)."""
    return F.try_subtract(F.unix_seconds(received_at), event_seconds)
