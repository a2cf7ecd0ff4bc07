"""Wall-clock arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and give incorrect
results around daylight saving transitions. These expressions avoid that conversion, as does adding a ``timedelta``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_start(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def duration_in_units(duration: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals in ``duration``."""
    return F.call_function("div", duration, F.lit(unit))


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains ``timestamp``."""
    return duration_in_units(timestamp - day_start(date.min), bucket_size)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(F.to_date(timestamp), "week")


def weeks_between(start: Column, end: Column) -> Column:
    """Return the start dates (Mondays) of all weeks that overlap the period."""
    return F.sequence(week_start(start), week_start(end), F.lit(timedelta(weeks=1)))


def month_start(timestamp: Column | str) -> Column:
    """Return the date of the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")
