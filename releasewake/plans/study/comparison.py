"""Compare each community's activity in its release month with the previous month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import month_index, month_of, period_of, year_of
from releasewake.operators.comparison import (
    compare_months,
    filter_compared_months,
    monthly_post_stats,
)
from releasewake.operators.joins import lookup
from releasewake.operators.releases import (
    CUTOFF_DAY,
    distinct_releases,
    is_early_release,
    release_calendar,
)
from releasewake.sources.tables import TableReader

# Labels for the two bars in a comparison chart.
BEFORE_LABEL = "Before Release"
AFTER_LABEL = "After Release"

_MEASURE_COLUMNS = {"count": "total_comments", "sum": "comment_sum"}


def release_comparison(
    submissions: DataFrame, releases: DataFrame, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Compare the two months in one scan of the posts; see `compare_months` for the columns."""
    calendar = release_calendar(releases, cutoff_day)
    monthly_stats = monthly_post_stats(
        filter_compared_months(submissions, calendar), releases
    )
    return compare_months(monthly_stats, calendar)


def comparison_series(comparison: DataFrame, measure: str = "count") -> DataFrame:
    """Unpivot a `release_comparison` to ``subreddit, label, value``, one row per chart bar.

    Args:
        measure: ``'count'`` for the number of posts, or ``'sum'`` for their total comments.
    """
    if measure not in _MEASURE_COLUMNS:
        raise ValueError(
            f"The measure must be one of {tuple(_MEASURE_COLUMNS)}, not {measure!r}."
        )
    column = _MEASURE_COLUMNS[measure]
    value_columns = [
        F.col(f"previous_{column}").alias(BEFORE_LABEL),
        F.col(f"release_{column}").alias(AFTER_LABEL),
    ]
    return comparison.unpivot("subreddit", value_columns, "label", "value")


def release_window_posts(submissions: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the release-month and previous-month posts used in the comparison."""
    index = F.col("month_index")
    release_index = F.col("release_index")
    first_index = F.when(is_early_release(), release_index - 1).otherwise(release_index)
    windows = (
        distinct_releases(releases)
        .withColumn("release_index", month_index())
        .withColumn("month_index", F.explode(F.sequence(first_index, release_index)))
        .select(
            "subreddit",
            F.make_date("year", "month", "day").alias("release_date"),
            year_of(index).alias("year"),
            month_of(index).alias("month"),
            period_of(index).alias("period"),
        )
    )
    join_keys = ["subreddit", "year", "month"]
    detail_columns = ["author", "title", "score", "num_comments"]
    posts = lookup(
        submissions.select("id", *join_keys, *detail_columns), windows, join_keys
    )
    return posts.select("id", *join_keys, "period", "release_date", *detail_columns)


def run_release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's activity in its release month and the previous month."""
    tables = TableReader(spark, data_dir)
    return release_comparison(tables.submissions, tables.releases)


def run_comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind the before/after bar charts."""
    return comparison_series(run_release_comparison(spark, data_dir))


def run_release_window_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts from each community's release month and previous month."""
    tables = TableReader(spark, data_dir)
    return release_window_posts(tables.submissions, tables.releases)
