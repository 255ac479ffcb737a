"""The release dimension: one date per community, and the calendar derived from it.

A release table has the columns ``subreddit, year, month, day``. Duplicate rows are allowed, but a
community must have only one date. Rows without a date are excluded from all analyses.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from releasewake.functions.dates import (
    month_index,
    month_of,
    parse_release_date,
    year_of,
)
from releasewake.functions.metadata import extract_air_date
from releasewake.operators.joins import lookup, prefilter_by_broadcast
from releasewake.sources.schemas import RELEASES, TITLES

# A release is compared with the previous month only if it falls on or before this day. For later
# releases, the calendar's previous year and month hold the sentinel value.
CUTOFF_DAY = 10
NO_PREVIOUS_MONTH = -1


def create_release_table(
    spark: SparkSession, rows: Iterable[tuple[str, int, int, int]]
) -> DataFrame:
    """Create a release table from manually maintained ``(subreddit, year, month, day)`` tuples."""
    return _create_small_table(spark, rows, RELEASES)


def create_title_table(
    spark: SparkSession, rows: Iterable[tuple[str, int]]
) -> DataFrame:
    """Create a title table from manually maintained ``(subreddit, title_id)`` tuples."""
    return _create_small_table(spark, rows, TITLES)


def _create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    # Spark has size statistics for Arrow tables, so a small input passes the broadcast size check.
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def distinct_releases(releases: DataFrame) -> DataFrame:
    """Deduplicate releases and drop rows with a missing community or date."""
    return releases.select(RELEASES.names).dropna().distinct()


def community_names(df: DataFrame) -> DataFrame:
    """Return the distinct ``subreddit`` values."""
    return df.select("subreddit").distinct()


def collect_communities(releases: DataFrame) -> DataFrame:
    """Return each community in a release table with its row count, ``n_listed``."""
    return releases.groupBy("subreddit").agg(F.count("*").alias("n_listed"))


def is_early_release(cutoff_day: int = CUTOFF_DAY) -> Column:
    """Check whether the release falls early enough in its month to compare whole months."""
    return F.col("day") <= cutoff_day


def release_dates(releases: DataFrame) -> DataFrame:
    """Return one row per community with its ``release_date``."""
    date = F.make_date("year", "month", "day")
    return distinct_releases(releases).select("subreddit", date.alias("release_date"))


def release_months(releases: DataFrame) -> DataFrame:
    """Return one row per community with the month index of its release, ``release_index``."""
    return distinct_releases(releases).select(
        "subreddit", month_index().alias("release_index")
    )


def broadcast_months(months: DataFrame) -> DataFrame:
    """Broadcast a table with at most one narrow row per release month or previous month.

    Release dates are valid dates, so there are at most 120,000 such months at any data volume.
    """
    return F.broadcast(months)


def release_calendar(releases: DataFrame, cutoff_day: int = CUTOFF_DAY) -> DataFrame:
    """Return each release with its comparison baseline, ``previous_month`` and ``previous_year``."""
    previous_index = F.when(is_early_release(cutoff_day), month_index() - 1)
    return distinct_releases(releases).withColumns(
        {
            "previous_month": F.coalesce(
                month_of(previous_index), F.lit(NO_PREVIOUS_MONTH)
            ),
            "previous_year": F.coalesce(
                year_of(previous_index), F.lit(NO_PREVIOUS_MONTH)
            ),
        }
    )


def release_metadata(titles: DataFrame, title_docs: DataFrame) -> DataFrame:
    """Join each community's title to its first air date.

    Returns ``subreddit, title_id, aired_from, year, month, day``. A missing document or an invalid
    date yields nulls, so the result can be used directly as a release table.
    """
    air_dates = (
        prefilter_by_broadcast(title_docs, titles, "title_id")
        .select("title_id", extract_air_date(F.col("payload")).alias("aired_from"))
        .distinct()
    )
    return (
        lookup(
            titles.select("subreddit", "title_id").distinct(),
            air_dates,
            "title_id",
            "left",
        )
        .withColumn("date", parse_release_date(F.col("aired_from")))
        .select("subreddit", "title_id", "aired_from", "date.*")
    )
