"""UTC date and time arithmetic that is independent of the session time zone."""

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

LATE_AFTER = timedelta(hours=24)
NIGHT_ENDS_AT_HOUR = 5


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def get_dates_within_span(days: Iterable[date], span: timedelta) -> set[date]:
    """Return `days` and all dates overlapping the `span` after each (before, if negative)."""
    offsets = range(min(math.floor(span / DAY), 0), max(math.ceil(span / DAY), 0) + 1)
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {date.fromordinal(n) for n in ordinals if 0 < n <= date.max.toordinal()}


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by exactly `offset`, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the `width`-sized bucket, counted from the epoch (negative before it)."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the `width`-sized bucket containing `timestamp`."""
    return F.timestamp_micros(time_bucket_index(timestamp, width) * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def end_of_day(day: date) -> Column:
    """Return the exclusive end of a UTC day, i.e. 00:00 on the next day."""
    return F.timestamp_micros((F.unix_date(F.lit(day)) + 1) * to_micros(DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def is_night(timestamp: Column | str) -> Column:
    """Return true if the time of day is before 05:00 UTC."""
    return utc_hour(timestamp) < NIGHT_ENDS_AT_HOUR


def is_late(paid_at: Column | str, received_at: Column | str) -> Column:
    """Return true if a payment arrived more than 24 hours after it was made."""
    return F.unix_micros(received_at) - F.unix_micros(paid_at) > to_micros(LATE_AFTER)
