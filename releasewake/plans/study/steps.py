"""Standalone jobs for each step of the study, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import parse_release_date
from releasewake.functions.metadata import extract_air_date
from releasewake.operators import comparison, filters
from releasewake.operators.chi_square import chi_square_test, expected_frequencies
from releasewake.operators.releases import collect_communities, distinct_releases
from releasewake.plans.study.catalog import run_release_calendar
from releasewake.plans.study.independence import (
    TABLE_LAYOUT,
    run_baseline_comment_totals,
)
from releasewake.plans.study.shift import monthly_rank_tests, run_monthly_activity
from releasewake.sources.jsonlines import read_archive, write_json_gzip
from releasewake.sources.schemas import SUBMISSIONS
from releasewake.sources.scratch import materialize, create_scratch_dir
from releasewake.sources.tables import TableReader

# The post id, followed by the columns that the study's results depend on.
_POST_COLUMNS = ["id", "subreddit", "year", "month", "num_comments"]


def run_release_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the release table with its declared schema, keeping duplicates."""
    return TableReader(spark, data_dir).releases


def run_distinct_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated release table."""
    return distinct_releases(TableReader(spark, data_dir).releases)


def run_collect_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tracked community with its number of rows in the release table."""
    return collect_communities(TableReader(spark, data_dir).releases)


def run_extract_air_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unparsed first air date from each title document."""
    aired_from = extract_air_date(F.col("payload")).alias("aired_from")
    return TableReader(spark, data_dir).title_docs.select("title_id", aired_from)


def run_parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title document's first air date into year, month and day."""
    return (
        run_extract_air_date(spark, data_dir)
        .withColumn("date", parse_release_date(F.col("aired_from")))
        .select("title_id", "aired_from", "date.*")
    )


def run_write_json_gzip(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the post archive to gzip JSON Lines and read it back."""
    path = f"{store or create_scratch_dir(spark)}/submissions"
    write_json_gzip(TableReader(spark, data_dir).submissions, path)
    return read_archive(spark, path, SUBMISSIONS)


def run_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts with only the columns that the study uses."""
    return TableReader(spark, data_dir).submissions.select(_POST_COLUMNS)


def run_filter_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts to the communities in the release table."""
    posts = run_project_columns(spark, data_dir)
    return filters.filter_tracked(posts, TableReader(spark, data_dir).releases)


def run_filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts to the years covered by the study."""
    return filters.filter_years(run_project_columns(spark, data_dir))


def run_filter_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts to the months of the year covered by the study."""
    return filters.filter_months(run_project_columns(spark, data_dir))


def run_filter_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts to the community with the most posts."""
    posts = run_project_columns(spark, data_dir)
    return filters.filter_community(posts, *_most_common(posts, "subreddit"))


def run_filter_release_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts to the calendar month with the most releases."""
    year, month = _most_common(run_distinct_releases(spark, data_dir), "year", "month")
    return filters.filter_release_month(
        run_project_columns(spark, data_dir), year, month
    )


def run_filter_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked communities' posts from before their release month."""
    posts = run_project_columns(spark, data_dir)
    return filters.filter_before(posts, TableReader(spark, data_dir).releases)


def run_filter_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked communities' posts from their release month onwards."""
    posts = run_project_columns(spark, data_dir)
    return filters.filter_after(posts, TableReader(spark, data_dir).releases)


def run_join_release_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts from each community's release month."""
    posts = run_project_columns(spark, data_dir)
    return comparison.join_release_month(posts, run_release_calendar(spark, data_dir))


def run_join_previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts from each community's previous month."""
    posts = run_project_columns(spark, data_dir)
    return comparison.join_previous_month(posts, run_release_calendar(spark, data_dir))


def run_join_pooled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts in each community's pooled baseline with their frequency weights."""
    posts = run_filter_before(spark, data_dir)
    return comparison.join_pooled_baseline(posts, run_release_calendar(spark, data_dir))


def run_count_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each community's posts in its release month."""
    posts = run_join_release_month(spark, data_dir)
    return comparison.count_by_community(posts, "release_total_comments")


def run_join_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month comparison by joining separate counts for the two months."""
    previous_month_posts = run_join_previous_month(spark, data_dir)
    return comparison.join_period_totals(
        run_count_by_community(spark, data_dir),
        comparison.count_by_community(previous_month_posts, "previous_total_comments"),
    )


def run_baseline_comment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's comment total under the pooled baseline."""
    posts = run_project_columns(spark, data_dir)
    return comparison.baseline_comment_total(
        posts, run_release_calendar(spark, data_dir)
    )


def run_release_comment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's comment total in its release month."""
    posts = run_project_columns(spark, data_dir)
    return comparison.release_comment_total(
        posts, run_release_calendar(spark, data_dir)
    )


def run_contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed counts of both period-by-community contingency tables."""
    return comparison.contingency_table(run_baseline_comment_totals(spark, data_dir))


def run_expected_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both contingency tables with the counts expected under independence."""
    return expected_frequencies(
        materialize(run_contingency_table(spark, data_dir)), **TABLE_LAYOUT
    )


def run_chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on each non-empty contingency table."""
    return chi_square_test(
        materialize(run_contingency_table(spark, data_dir)), **TABLE_LAYOUT
    )


def run_mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test on each monthly series that has activity."""
    return monthly_rank_tests(run_monthly_activity(spark, data_dir))


def _most_common(df: DataFrame, *columns: str) -> tuple:
    """Return the most frequent non-null value combination (smallest on ties), or nulls if none."""
    counts = df.dropna(subset=columns).groupBy(*columns).count()
    top_row = counts.orderBy(F.desc("count"), *columns).first()
    return top_row[:-1] if top_row else (None,) * len(columns)
