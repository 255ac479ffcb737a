"""Month-over-month lift in the release month: rankings, paired tests and totals by genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewake.functions.dates import month_index_of
from releasewake.operators.activity import (
    aligned_counts,
    explode_sources,
    monthly_counts,
    monthly_counts_by_source,
    union_sources,
)
from releasewake.operators.joins import lookup
from releasewake.operators.ordering import magnitude_band, sum_before
from releasewake.operators.rank_tests import wilcoxon_signed_rank
from releasewake.operators.releases import is_early_release, release_months
from releasewake.plans.study.catalog import followed_titles
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

NO_GENRE = "(none)"

_COMPARISON_OFFSETS = range(-1, 1)


def _with_comparison_counts(
    monthly: DataFrame, releases: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the ``previous_rows`` and ``release_rows`` monthly counts to each release."""
    counts = F.col("counts")
    return aligned_counts(monthly, releases, _COMPARISON_OFFSETS, keys).select(
        *releases.columns,
        counts[0].alias("previous_rows"),
        counts[1].alias("release_rows")
    )


def release_lift_ranking(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Rank communities by ``lift``, the ratio of release-month to previous-month activity.

    ``site_lift`` is the same ratio over the whole site, and ``adjusted_lift`` is
    ``lift / site_lift``. Equal lifts share a rank.
    """
    activity = union_sources(submissions, comments, "subreddit", "year", "month")
    lift = F.col("lift")
    monthly = monthly_counts(activity, needed_for=releases)
    pairs = _with_comparison_counts(monthly, release_months(releases), ["subreddit"])
    lifts = materialize(
        pairs.withColumn("lift", F.try_divide("release_rows", "previous_rows"))
    )
    lift_counts = lifts.dropna(subset=["lift"]).groupBy("lift").count()
    ranks = sum_before(
        lift_counts, [], [lift.desc()], F.col("count"), "n_ahead", -magnitude_band(lift)
    )
    with_site_lift = lookup(lifts, _site_lifts(activity), "release_index", "left")
    return lookup(
        with_site_lift, materialize(ranks), "lift", "left", skewed_like=lifts
    ).select(
        "subreddit",
        "previous_rows",
        "release_rows",
        "lift",
        "site_lift",
        F.try_divide("lift", "site_lift").alias("adjusted_lift"),
        (F.col("n_ahead") + 1).alias("lift_rank"),
    )


def _site_lifts(activity: DataFrame) -> DataFrame:
    """Compute site-wide lift, with one row for each month that follows an active month."""
    next_month_window = Window.orderBy("month_index").rangeBetween(1, 1)
    next_month_count = F.coalesce(F.sum("n_rows").over(next_month_window), F.lit(0))
    return monthly_counts(activity, keys=[]).select(
        (F.col("month_index") + 1).alias("release_index"),
        (next_month_count / F.col("n_rows")).alias("site_lift"),
    )


def paired_release_test(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Test whether release months have more activity than the preceding months.

    Runs one Wilcoxon signed-rank test per source. Only releases early in their month are included.
    """
    early_releases = release_months(releases.filter(is_early_release())).select(
        "*", explode_sources()
    )
    monthly = monthly_counts_by_source(submissions, comments, releases)
    differences = _with_comparison_counts(
        monthly, early_releases, ["subreddit", "source"]
    ).select("source", (F.col("release_rows") - F.col("previous_rows")).alias("growth"))
    # Placeholder rows with null growth are ignored by the test but keep every source in the result.
    sources = releases.sparkSession.range(1).select(explode_sources())
    observations = materialize(differences).unionByName(
        sources, allowMissingColumns=True
    )
    return wilcoxon_signed_rank(observations, ["source"], F.col("growth"))


def genre_lift(
    comments: DataFrame, titles: DataFrame, title_docs: DataFrame
) -> DataFrame:
    """Sum previous-month and release-month comments by genre and compute the lift."""
    genres = F.when(F.size("genres") > 0, F.col("genres")).otherwise(F.lit([NO_GENRE]))
    releases = (
        followed_titles(titles, title_docs)
        .dropna(subset=["aired_from"])
        .select(
            "subreddit",
            month_index_of(F.col("aired_from")).alias("release_index"),
            genres.alias("genres"),
        )
    )
    return (
        _with_comparison_counts(
            monthly_counts(comments, needed_for=titles), releases, ["subreddit"]
        )
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_communities"),
            F.count_if(F.col("release_rows") > F.col("previous_rows")).alias("n_grown"),
            F.sum("previous_rows").alias("previous_comments"),
            F.sum("release_rows").alias("release_comments"),
        )
        .withColumn("lift", F.try_divide("release_comments", "previous_comments"))
    )


def run_release_lift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by their growth in the release month."""
    tables = TableReader(spark, data_dir)
    return release_lift_ranking(tables.submissions, tables.comments, tables.releases)


def run_paired_release_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether release-month activity exceeds previous-month activity across communities."""
    tables = TableReader(spark, data_dir)
    return paired_release_test(tables.submissions, tables.comments, tables.releases)


def run_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the release-month lift in comments for each genre."""
    tables = TableReader(spark, data_dir)
    return genre_lift(tables.comments, tables.titles, tables.title_docs)
