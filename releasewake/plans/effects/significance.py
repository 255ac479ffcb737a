"""Per-community significance tests for two-sided activity shifts, comment scores and flairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import is_before_release
from releasewake.operators.activity import period_counts
from releasewake.operators.chi_square import chi_square_test
from releasewake.operators.joins import lookup
from releasewake.operators.rank_tests import benjamini_hochberg, mann_whitney_u, n_pairs
from releasewake.operators.releases import distinct_releases
from releasewake.plans.study.shift import monthly_activity, monthly_rank_tests
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader


def two_sided_shift_tests(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Test each community's monthly posts and comments for a shift in either ``direction``.

    ``q_value`` is the Benjamini-Hochberg adjusted p-value, which controls the false discovery rate
    across tests of the same source. Series with an empty sample are excluded.
    """
    activity = monthly_activity(submissions, comments, releases)
    u_deviation = F.col("u_statistic") - n_pairs() / 2
    direction = (
        F.when(u_deviation < 0, "up").when(u_deviation > 0, "down").otherwise("none")
    )
    tests = materialize(
        monthly_rank_tests(activity, alternative="two-sided")
        .dropna(subset=["method"])
        .select("subreddit", "source", direction.alias("direction"), "p_value")
    )
    q_values = materialize(benjamini_hochberg(tests, ["source"]))
    return lookup(tests, q_values, ["source", "p_value"]).select(
        *tests.columns, "q_value"
    )


def comment_score_rank_test(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Test whether individual comments scored lower before the release than after it.

    ``effect`` is the probability that a pre-release comment outscores a post-release one, counting
    ties as half. With samples this large, the effect size is more informative than the p-value.
    """
    scores = period_counts(comments, releases, score=F.col("score"))
    tests = mann_whitney_u(
        scores, ["subreddit"], "score", is_before_release(), frequency=F.col("n_rows")
    )
    return (
        distinct_releases(releases)
        .select("subreddit")
        .join(tests, "subreddit", "left")
        .fillna(0, ["n_before", "n_after"])
        .withColumn("effect", F.try_divide("u_statistic", n_pairs()))
    )


def flair_independence_tests(submissions: DataFrame, releases: DataFrame) -> DataFrame:
    """Run a chi-square test on each community's contingency table of posts by period and flair."""
    flair_counts = materialize(
        period_counts(submissions, releases, flair=F.col("link_flair_text"))
    )
    tests = chi_square_test(flair_counts, "period", "flair", "n_rows", ["subreddit"])
    return tests.withColumnsRenamed({"n_observed": "n_posts", "n_columns": "n_flairs"})


def run_two_sided_shift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-sided shift tests for every community, controlling the false discovery rate."""
    tables = TableReader(spark, data_dir)
    return two_sided_shift_tests(tables.submissions, tables.comments, tables.releases)


def run_comment_score_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether comments scored lower before each release than after."""
    tables = TableReader(spark, data_dir)
    return comment_score_rank_test(tables.comments, tables.releases)


def run_flair_independence_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each community's distribution of post flairs changed after its release."""
    tables = TableReader(spark, data_dir)
    return flair_independence_tests(tables.submissions, tables.releases)
