"""Filters for archive rows. Names must match exactly, nulls never match and duplicates are kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasewake.functions.dates import (
    is_before_release,
    has_year_and_month,
    month_index,
    period_of,
)
from releasewake.operators.joins import fits_broadcast, lookup, bloom_prefilter
from releasewake.operators.releases import community_names, release_months

# The study's default scope: the year 2016 and all years from 2019, in March, April, September
# and October.
STUDY_YEARS = (2016,)
STUDY_SINCE = 2019
STUDY_MONTHS = (3, 4, 9, 10)


def filter_tracked(df: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keep rows from the communities listed in the ``subreddit`` column of ``tracked``.

    The input is scanned once. If the list is too large to broadcast, only rows that pass
    `bloom_prefilter` are shuffled.
    """
    names = community_names(tracked)
    candidates = (
        df if fits_broadcast(names) else bloom_prefilter(df, names, "subreddit")
    )
    return lookup(candidates, names, "subreddit", "left_semi", count_keys=False).select(
        df.columns
    )


def filter_years(
    df: DataFrame, years: Sequence[int] = STUDY_YEARS, since: int | None = STUDY_SINCE
) -> DataFrame:
    """Keep rows from the listed years and, unless it is ``None``, from ``since`` onward."""
    is_listed = F.col("year").isin(list(years))
    return df.filter(
        is_listed if since is None else is_listed | (F.col("year") >= since)
    )


def filter_months(df: DataFrame, months: Sequence[int] = STUDY_MONTHS) -> DataFrame:
    """Keep rows from the listed months of any year."""
    return df.filter(F.col("month").isin(list(months)))


def filter_community(df: DataFrame, name: str) -> DataFrame:
    """Keep rows from one community."""
    return df.filter(F.col("subreddit") == name)


def filter_release_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Keep rows from one calendar month."""
    return df.filter((F.col("year") == year) & (F.col("month") == month))


def with_period(
    df: DataFrame, releases: DataFrame, count_keys: bool = True
) -> DataFrame:
    """Add ``release_index`` and ``period`` to the rows of tracked communities.

    Rows from other communities or without a year and month are dropped. ``count_keys`` is passed
    through to `lookup`.
    """
    dated_df = df.filter(has_year_and_month())
    tracked_df = lookup(
        dated_df, release_months(releases), "subreddit", count_keys=count_keys
    )
    return tracked_df.withColumn("period", period_of(month_index()))


def filter_before(df: DataFrame, releases: DataFrame) -> DataFrame:
    """Keep each tracked community's rows from months earlier than its release month."""
    return with_period(df, releases).filter(is_before_release()).select(df.columns)


def filter_after(df: DataFrame, releases: DataFrame) -> DataFrame:
    """Keep each tracked community's rows from its release month onward."""
    return with_period(df, releases).filter(~is_before_release()).select(df.columns)
