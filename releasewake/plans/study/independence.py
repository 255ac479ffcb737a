"""Test whether the before/after split of comment volume differs between communities.

All results derive from `comment_totals` and are computed for two baselines. ``'pooled'`` uses the
previous months of all releases; ``'own'`` uses each community's own previous month and is
recommended for new analyses. Comments are attributed to the month of their post.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.distributions import snap_to_zero
from releasewake.operators.chi_square import chi_square_test, expected_frequencies
from releasewake.operators.comparison import (
    BASELINES,
    comment_totals,
    contingency_table,
    monthly_post_stats,
)
from releasewake.operators.releases import release_calendar
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

TABLE_LAYOUT = {
    "row": "period",
    "column": "subreddit",
    "observed": "observed",
    "keys": ["baseline"],
}


def baseline_comment_totals(submissions: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute `comment_totals` for every release in one pass over the posts."""
    return comment_totals(
        monthly_post_stats(submissions, releases), release_calendar(releases)
    )


def contingency_cells(totals: DataFrame) -> DataFrame:
    """Return each cell's expected count and Pearson residual, to show what drives the test."""
    residual = F.try_divide(F.col("observed") - F.col("expected"), F.sqrt("expected"))
    cells = expected_frequencies(contingency_table(totals), **TABLE_LAYOUT)
    return cells.withColumn("residual", snap_to_zero(residual))


def independence_tests(totals: DataFrame) -> DataFrame:
    """Run one chi-square test per baseline and count the communities used and dropped."""
    test_results = chi_square_test(contingency_table(totals), **TABLE_LAYOUT)
    baselines = totals.agg(F.count("*").alias("n_releases")).withColumn(
        "baseline", F.explode(F.lit(list(BASELINES)))
    )
    n_communities = F.coalesce("n_columns", F.lit(0))
    return baselines.join(test_results, "baseline", "left").select(
        "baseline",
        "statistic",
        "dof",
        "p_value",
        n_communities.alias("n_communities"),
        (F.col("n_releases") - n_communities).alias("n_dropped"),
    )


def independence_report(submissions: DataFrame, releases: DataFrame) -> DataFrame:
    """Run `independence_tests` on the posts' comment counts."""
    return independence_tests(
        materialize(baseline_comment_totals(submissions, releases))
    )


def run_baseline_comment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's release-month comment total with its pooled and own baselines."""
    tables = TableReader(spark, data_dir)
    return baseline_comment_totals(tables.submissions, tables.releases)


def run_contingency_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period-by-community contingency tables of comment totals with expected counts."""
    return contingency_cells(materialize(run_baseline_comment_totals(spark, data_dir)))


def run_independence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the before/after split of comment volume differs between communities."""
    tables = TableReader(spark, data_dir)
    return independence_report(tables.submissions, tables.releases)
