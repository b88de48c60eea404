"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

# Spark stores dates as int32 days since the Unix epoch, which covers 5.8 million years. This limit
# leaves headroom to add or subtract any ordinary date without overflow.
LAST_DAY_NUMBER = 2**31 - 2**22

MONTH_BUCKETS = 120


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using fixed-width buckets of ``seconds``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def month_of(date_col: Column | str = "usage_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(date_col, "month").alias("month")


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def inclusive_sequence(start: Column, end: Column) -> Column:
    """Return an array of the integers or dates from ``start`` to ``end``, inclusive.

    If ``start > end``, the result is null rather than a descending sequence.
    """
    return F.when(start <= end, F.sequence(start, end))


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer or date in ``[start, end]``, or no rows if ``start > end``."""
    return F.explode(inclusive_sequence(start, end))


def explode_months(start: Column | str, end: Column | str) -> Column:
    """Generate one row per calendar month that overlaps the date range ``[start, end]``."""
    month_diff = _month_number(end) - _month_number(start)
    start_month = F.trunc(start, "month")
    return F.explode(
        F.transform(
            inclusive_sequence(F.lit(0), month_diff),
            lambda n: F.add_months(start_month, n),
        )
    )


def month_bucket(date_col: Column | str) -> Column:
    """Return a month index that wraps every ten years, for use as a join key."""
    return F.pmod(_month_number(date_col), F.lit(MONTH_BUCKETS))


def explode_month_buckets(start: Column | str, end: Column | str) -> Column:
    """Generate one row per distinct ``month_bucket`` in an inclusive date range of any length."""
    start_month = _month_number(start)
    months = inclusive_sequence(
        start_month, F.least(_month_number(end), start_month + MONTH_BUCKETS - 1)
    )
    return F.explode(
        F.transform(months, lambda month: F.pmod(month, F.lit(MONTH_BUCKETS)))
    )


def _month_number(date_col: Column | str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def months_in_range(start: date, end: date) -> list[date]:
    """List the months in a date range. Driver-side equivalent of ``explode_months``."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]
