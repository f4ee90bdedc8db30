"""UTC date and time functions. They use epoch microseconds and ignore the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    lit,
    pmod,
    rlike,
    timestamp_micros,
    unix_micros,
    when,
)

from hirelake.functions import ColumnOrName

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
TREND_PERIOD = timedelta(days=30)
_FIRST_MONDAY_OFFSET = timedelta(days=4)

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"

# Maps each accepted ISO format to the suffix that makes it a full timestamp with an offset.
_ISO_SUFFIX_BY_PATTERN = {
    _DATE + _TIME + _OFFSET: "",
    _DATE + _TIME: "Z",
    _DATE: "T00:00:00Z",
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Return null if invalid."""
    normalized = coalesce(
        *(
            when(rlike(text, lit(pattern + r"\z")), concat(text, lit(suffix)))
            for pattern, suffix in _ISO_SUFFIX_BY_PATTERN.items()
        )
    )
    return normalized.try_cast("timestamp_ltz")


def floor_time(
    timestamp: ColumnOrName, step: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Round a timestamp down to a multiple of ``step``, counted from the epoch plus ``offset``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros - to_micros(offset), lit(to_micros(step)))
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to Monday 00:00 UTC of its week."""
    return floor_time(timestamp, WEEK, _FIRST_MONDAY_OFFSET)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Count whole periods from ``start`` to ``end``, truncating toward zero."""
    return call_function("div", micros_between(start, end), lit(to_micros(period)))


def elapsed_days(timestamp: ColumnOrName, as_of: datetime) -> Column:
    """Count whole 24-hour periods up to ``as_of``: 0 for future timestamps, null for null."""
    days = greatest(periods_between(timestamp, lit(as_of), DAY), lit(0))
    return when(isnotnull(timestamp), days).cast("int")


def calendar_days(timestamp: ColumnOrName, as_of: datetime) -> Column:
    """Count UTC calendar days from ``timestamp`` to ``as_of``, negative for future dates."""
    return periods_between(
        floor_time(timestamp, DAY), floor_time(lit(as_of), DAY), DAY
    ).cast("int")


def in_current_period(as_of: datetime) -> Column:
    """Check whether ``posted_at`` is in the last 30 days or in the future."""
    return col("posted_at") >= as_of - TREND_PERIOD


def in_prior_period(as_of: datetime) -> Column:
    """Check whether ``posted_at`` is 30 to 60 days old. The 30-day boundary is in both periods."""
    return col("posted_at").between(as_of - 2 * TREND_PERIOD, as_of - TREND_PERIOD)


def in_either_period(as_of: datetime) -> Column:
    """Check whether ``posted_at`` is in either trend period. Supports predicate pushdown."""
    return col("posted_at") >= as_of - 2 * TREND_PERIOD
