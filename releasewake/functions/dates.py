"""Date arithmetic that is independent of the session time zone.

Months are compared using a *month index*, the number of months since January of year 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BEFORE, AFTER = PERIODS = ("before", "after")
SECONDS_PER_DAY = 86_400

_EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"
_LEADING_DATE_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:T|\z)"


def month_index(year_col: str = "year", month_col: str = "month") -> Column:
    """Compute the month index from year and month columns, or null if either is null."""
    return F.col(year_col).cast("long") * 12 + F.col(month_col) - 1


def year_of(index: Column) -> Column:
    """Return the calendar year of a month index."""
    return F.floor(index / 12).cast("int")


def month_of(index: Column) -> Column:
    """Return the calendar month (1-12) of a month index."""
    return (F.pmod(index, F.lit(12)) + 1).cast("int")


def first_day_of(index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return F.make_date(year_of(index), month_of(index), F.lit(1))


def has_year_and_month() -> Column:
    """Check whether an archive row's ``year`` and ``month`` are both non-null."""
    return F.col("year").isNotNull() & F.col("month").isNotNull()


def period_of(index: Column) -> Column:
    """Label months before ``release_index`` as ``'before'`` and all others as ``'after'``."""
    return F.when(index < F.col("release_index"), BEFORE).otherwise(AFTER)


def is_before_release() -> Column:
    """Check whether the row's ``period`` is the pre-release period."""
    return F.col("period") == BEFORE


def explode_periods() -> Column:
    """Explode each row into one row per ``period``."""
    return F.explode(F.lit(list(PERIODS))).alias("period")


def created_seconds() -> Column:
    """Parse ``created_utc`` as epoch seconds, returning null unless it is 1-10 ASCII digits."""
    created_utc = F.col("created_utc")
    return F.when(
        created_utc.rlike(_EPOCH_SECONDS_PATTERN), created_utc.try_cast("long")
    )


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def month_index_of(date: Column) -> Column:
    """Return the month index of a date."""
    return F.year(date).cast("long") * 12 + F.month(date) - 1


def parse_iso_date(timestamp: Column) -> Column:
    """Parse the date part of an ISO timestamp, returning null for invalid dates.

    The time and UTC offset are ignored because conversion could move a release into another month.
    """
    return F.regexp_extract(timestamp, _LEADING_DATE_PATTERN, 1).try_cast("date")


def date_parts(date: Column) -> list[Column]:
    """Split a date into ``year``, ``month`` and ``day`` columns."""
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.day(date).alias("day"),
    ]


def parse_release_date(timestamp: Column) -> Column:
    """Parse an ISO timestamp's date as ``struct<year, month, day>``; fields are null if invalid."""
    return F.struct(*date_parts(parse_iso_date(timestamp)))
