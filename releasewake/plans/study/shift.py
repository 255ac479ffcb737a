"""Test whether each community's monthly activity was lower before its release than after.

The whole release month counts as after. Months with no rows are omitted from the samples rather
than counted as zero, so the samples also work for a subset covering only some months of each year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import (
    explode_periods,
    is_before_release,
    month_of,
    year_of,
)
from releasewake.operators.activity import (
    explode_sources,
    monthly_counts_by_source,
    relative_to_release,
)
from releasewake.operators.rank_tests import mann_whitney_u
from releasewake.operators.releases import distinct_releases
from releasewake.sources.tables import TableReader

SERIES_KEYS = ("subreddit", "source")


def monthly_activity(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return ``n_rows`` per tracked community, source and month, with the month's ``period``."""
    monthly_counts = monthly_counts_by_source(submissions, comments, releases)
    return relative_to_release(monthly_counts, releases).select(
        *SERIES_KEYS,
        year_of(F.col("month_index")).alias("year"),
        month_of(F.col("month_index")).alias("month"),
        "period",
        "n_rows",
    )


def monthly_samples(activity: DataFrame, releases: DataFrame) -> DataFrame:
    """Collect `monthly_activity` into sorted ``counts`` for every community, source and period."""
    keys = [*SERIES_KEYS, "period"]
    samples = activity.groupBy(*keys).agg(
        F.sort_array(F.collect_list("n_rows")).alias("counts")
    )
    return (
        _all_series(releases)
        .select(*SERIES_KEYS, explode_periods())
        .join(samples, keys, "left")
        .withColumn("counts", F.coalesce("counts", F.array()))
    )


def monthly_rank_tests(
    activity: DataFrame, keys: Sequence[str] = SERIES_KEYS, alternative: str = "less"
) -> DataFrame:
    """Run a Mann-Whitney U test on each series in `monthly_activity`."""
    return mann_whitney_u(
        activity, keys, "n_rows", is_before_release(), alternative, short_samples=True
    )


def shift_tests(activity: DataFrame, releases: DataFrame) -> DataFrame:
    """Run one-sided `monthly_rank_tests`, returning a row even for series with no activity."""
    return (
        _all_series(releases)
        .join(monthly_rank_tests(activity), list(SERIES_KEYS), "left")
        .fillna(0, ["n_before", "n_after"])
    )


def activity_shift_report(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Test every community's post and comment counts for an increase, scanning each archive once.

    The p-values are unadjusted; `two_sided_shift_tests` corrects for multiple testing.
    """
    return shift_tests(monthly_activity(submissions, comments, releases), releases)


def _all_series(releases: DataFrame) -> DataFrame:
    return distinct_releases(releases).select("subreddit", explode_sources())


def run_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracked communities' monthly posts and comments, marked as before or after release."""
    tables = TableReader(spark, data_dir)
    return monthly_activity(tables.submissions, tables.comments, tables.releases)


def run_monthly_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four samples of monthly counts used in each community's rank tests."""
    activity = run_monthly_activity(spark, data_dir)
    return monthly_samples(activity, TableReader(spark, data_dir).releases)


def run_activity_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each community's monthly activity was lower before its release than after."""
    tables = TableReader(spark, data_dir)
    return activity_shift_report(tables.submissions, tables.comments, tables.releases)
