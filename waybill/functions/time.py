"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone.

Spark's `timestampdiff`, `date_trunc` and `unix_micros` interpret these values in the session time
zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, lit, make_dt_interval, trunc, unix_date

MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(value: date | datetime | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Return an interval literal of `count` hours."""
    return make_dt_interval(lit(0), lit(count))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(date(1970, 1, 1)), timestamp)


def hours_between(start: Column, end: Column) -> Column:
    """Return the duration from `start` to `end` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_day(timestamp: Column) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return unix_date(timestamp.cast("date"))


def day_range(start: date, end: date) -> range:
    """Return the `epoch_day` values from `start` to `end`, inclusive."""
    epoch = date(1970, 1, 1).toordinal()
    return range(start.toordinal() - epoch, end.toordinal() - epoch + 1)


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return epoch_day(timestamp).cast("long") * 24 + hour(timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def decay_weight(age: Column, half_life: float) -> Column:
    """Return an exponential decay weight, plus an epsilon so it never underflows to zero."""
    return F.pow(0.5, age / half_life) + 1e-100
