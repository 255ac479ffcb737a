"""Measure whether a release adds activity or only displaces it from other communities."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewake.functions.text import has_author
from releasewake.operators.activity import array_sum, monthly_counts
from releasewake.operators.joins import lookup, bloom_prefilter
from releasewake.operators.releases import release_months
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

WINDOW_MONTHS = 6


def established_author_changes(
    comments: DataFrame, releases: DataFrame, window_months: int = WINDOW_MONTHS
) -> DataFrame:
    """Compute each established author's change in comment count from pre- to post-release.

    The pre-release window is the ``window_months`` before a community's release month. The
    post-release window has the same length and starts in that month. An established author
    commented in the community before the pre-release window, and in any community during either
    window. ``home_change`` is the change within the community and ``away_change`` is the change
    across all others. Deleted accounts and rows without a community, author or month are ignored.
    Comments are not deduplicated.

    ``away_change`` is the author's total change minus ``home_change``. This avoids a self-join on
    author, so an account active in many communities produces only one row per community.
    """

    def in_windows(month: Column) -> Column:
        return (month - F.col("release_index")).between(
            -window_months, window_months - 1
        )

    def signed_count(month: Column, n_rows: Column) -> Column:
        signed = F.when(month < F.col("release_index"), -n_rows).otherwise(n_rows)
        return F.when(in_windows(month), signed).otherwise(0)

    index = F.col("month_index")
    n_rows = F.col("n_rows")
    monthly = materialize(
        monthly_counts(comments.filter(has_author()), ["subreddit", "author"])
    )
    prefiltered = bloom_prefilter(monthly, releases, "subreddit")
    established_authors = (
        lookup(prefiltered, release_months(releases), "subreddit", count_keys=False)
        .groupBy("subreddit", "author", "release_index")
        .agg(
            F.min(index).alias("first_index"),
            F.sum(signed_count(index, n_rows)).alias("home_change"),
        )
        .filter(F.col("first_index") < F.col("release_index") - window_months)
    )
    # Each timeline has at most one entry per month, so it stays small even for very active authors.
    timelines = (
        monthly.groupBy("author", index)
        .agg(F.sum(n_rows).alias("n_rows"))
        .groupBy("author")
        .agg(F.collect_list(F.struct(index, n_rows)).alias("timeline"))
    )
    total_change = array_sum(
        F.transform("timeline", lambda m: signed_count(m["month_index"], m["n_rows"]))
    )
    return (
        lookup(materialize(established_authors), timelines, "author")
        .filter(F.exists("timeline", lambda month: in_windows(month["month_index"])))
        .withColumn("away_change", total_change - F.col("home_change"))
        .select("subreddit", "author", "home_change", "away_change")
    )


def audience_displacement(
    comments: DataFrame, releases: DataFrame, window_months: int = WINDOW_MONTHS
) -> DataFrame:
    """Count each community's authors by the directions of their `established_author_changes`.

    A large ``share`` with ``home_trend`` up and ``away_trend`` down means that the release mostly
    displaced activity. Trend combinations with no established authors are omitted.
    """
    n_authors = F.col("n_authors")
    return (
        established_author_changes(comments, releases, window_months)
        .groupBy("subreddit", _trend("home"), _trend("away"))
        .agg(F.count("*").alias("n_authors"))
        .withColumn(
            "share", n_authors / F.sum(n_authors).over(Window.partitionBy("subreddit"))
        )
    )


def _trend(prefix: str) -> Column:
    change = F.col(f"{prefix}_change")
    direction = F.when(change > 0, "up").when(change < 0, "down").otherwise("same")
    return direction.alias(f"{prefix}_trend")


def run_audience_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether established authors who comment more post-release comment less elsewhere."""
    tables = TableReader(spark, data_dir)
    return audience_displacement(tables.comments, tables.releases)
