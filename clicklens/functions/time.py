"""Time expressions on zone-less click times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(c: str | Column) -> Column:
    """Hour of the day, 0-23, as written (no zone shift)."""
    return F.hour(_col(c))


def day_of(c: str | Column) -> Column:
    """Day of the month, 1-31; it repeats across months on purpose."""
    return F.dayofmonth(_col(c))


def minute_of(c: str | Column) -> Column:
    return F.minute(_col(c))


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ.

    Put together from the parts of the time as written: differences of timestamps are
    taken in the session's zone, where an hour may be missing.
    """
    time = _col(c)
    days = F.date_diff(time.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def round_to_hour(c: str | Column) -> Column:
    """Round to the nearest whole hour; an exact half goes to the even hour.

    The hour count since the epoch is rounded half-to-even, so 00:30:00 becomes
    00:00:00 and 01:30:00 becomes 02:00:00.  Neither ``date_trunc`` nor a
    tumbling window rounds to nearest, hence the arithmetic.
    """
    hours = F.bround(epoch_seconds(c) / F.lit(3600), 0).cast("long")
    return F.timestamp_add("HOUR", hours, F.expr(EPOCH))


def hour_start(c: str | Column) -> Column:
    """The whole hour in which a time falls, as written, whatever the session's zone."""
    return F.timestamp_add("HOUR", F.floor(epoch_seconds(c) / F.lit(3600)), F.expr(EPOCH))


def delay_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, NULL when either is NULL."""
    return epoch_seconds(end) - epoch_seconds(start)


def add_time_parts(df, time_col: str = "click_time"):
    """Add ``hour``, ``day`` and ``minute`` columns read from ``time_col``."""
    return df.withColumns({
        "hour": hour_of(time_col),
        "day": day_of(time_col),
        "minute": minute_of(time_col),
    })
