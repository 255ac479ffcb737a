"""Moderation rates and score distributions before and after a release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import explode_periods
from releasewake.functions.text import DELETED, REMOVED
from releasewake.operators.activity import union_sources
from releasewake.operators.filters import with_period
from releasewake.operators.releases import distinct_releases
from releasewake.sources.tables import TableReader

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def moderation_shift(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute the rates of removed, deleted, controversial and moderator comments per period.

    Comments are deduplicated by ID, and a flag is set if it is true in any crawl of the comment.
    """
    flags = {
        "removed_rate": F.col("body") == REMOVED,
        "deleted_rate": F.col("body") == DELETED,
        "controversial_rate": F.col("controversiality") > 0,
        "moderator_rate": F.col("distinguished") == "moderator",
    }
    crawls = comments.dropna(subset=["id"]).select(
        "subreddit",
        "year",
        "month",
        "id",
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in flags.items()
        ),
    )
    group_keys = ["subreddit", "period"]
    rates = (
        with_period(crawls, releases)
        .groupBy(*group_keys, "id")
        .agg(*(F.max(name).alias(name) for name in flags))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_comments"),
            *(F.avg(name).alias(name) for name in flags),
        )
    )
    all_groups = distinct_releases(releases).select("subreddit", explode_periods())
    return all_groups.join(rates, group_keys, "left").fillna(0, ["n_comments"])


def approx_score_quantiles(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Estimate the median and upper quantiles of scores using fixed-size, mergeable sketches.

    Each estimate is an observed score whose rank is within 0.1% of the requested quantile.
    """
    scores = union_sources(
        submissions, comments, "subreddit", "year", "month", "score"
    ).dropna()
    estimates = F.percentile_approx(
        "score", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_period(scores, releases)
        .groupBy("subreddit", "source", "period")
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def run_moderation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare removed, deleted and controversial comment rates before and after each release."""
    tables = TableReader(spark, data_dir)
    return moderation_shift(tables.comments, tables.releases)


def run_approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles before and after each release."""
    tables = TableReader(spark, data_dir)
    return approx_score_quantiles(tables.submissions, tables.comments, tables.releases)
