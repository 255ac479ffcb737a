"""Compare the release month with a baseline month.

The ``join_*`` functions work on individual posts, for inspecting the rows behind a metric. The
others take `monthly_post_stats`, so that all metrics of a study come from one scan of the archive.
Every ``calendar`` argument is the result of `release_calendar`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.functions.dates import (
    AFTER,
    BEFORE,
    PERIODS,
    month_index,
    month_of,
    year_of,
)
from releasewake.operators.activity import monthly_counts
from releasewake.operators.joins import lookup
from releasewake.operators.releases import NO_PREVIOUS_MONTH, broadcast_months

BASELINES = ("pooled", "own")

_COMMUNITY_MONTH = ("subreddit", "year", "month")


def _previous_month_rows(calendar: DataFrame) -> DataFrame:
    """Return calendar rows that have a previous month, with ``year`` and ``month`` set to it."""
    return calendar.filter(F.col("previous_month") != NO_PREVIOUS_MONTH).withColumns(
        {"year": F.col("previous_year"), "month": F.col("previous_month")}
    )


def _pooled_weights(calendar: DataFrame) -> DataFrame:
    """For each month, count the releases that have it as their previous month."""
    by_month = _previous_month_rows(calendar).groupBy(
        month_index().alias("month_index")
    )
    return broadcast_months(by_month.agg(F.count("*").alias("weight")))


def _compared_months(calendar: DataFrame) -> DataFrame:
    has_previous = F.col("previous_month") != NO_PREVIOUS_MONTH
    return calendar.select(
        "subreddit",
        month_index().alias("release_index"),
        F.when(has_previous, month_index() - 1).alias("previous_index"),
    )


def _sum_for_month(month_col: str, measure_col: str) -> Column:
    return F.sum(F.when(F.col("month_index") == F.col(month_col), F.col(measure_col)))


def filter_compared_months(submissions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep posts from the calendar months used by any comparison, regardless of community.

    If the archive is partitioned by year and month, Spark prunes the other years and months.
    """
    index = F.col("month_index")
    previous_index = F.col("previous_index")
    # Dynamic partition pruning requires a filter on this side of the join. This filter drops the
    # releases that have no comparison.
    months = (
        _compared_months(calendar)
        .select(
            F.explode(F.array(previous_index, previous_index + 1)).alias("month_index")
        )
        .filter(index >= 0)
        .select(year_of(index).alias("year"), month_of(index).alias("month"))
        .distinct()
    )
    return submissions.join(broadcast_months(months), ["year", "month"], "left_semi")


def join_release_month(submissions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the posts from each community's release month, with its calendar columns."""
    return lookup(submissions, calendar, _COMMUNITY_MONTH)


def join_previous_month(submissions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the posts from each community's previous month, with its calendar columns."""
    return lookup(submissions, _previous_month_rows(calendar), _COMMUNITY_MONTH)


def join_pooled_baseline(earlier_posts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the posts from the month before any release, regardless of community.

    A post counts once for each such release. That count is stored as ``weight``; duplicating the
    row instead would make the result grow with posts times releases.
    """
    indexed_posts = earlier_posts.withColumn("month_index", month_index())
    return indexed_posts.join(_pooled_weights(calendar), "month_index").drop(
        "month_index"
    )


def count_by_community(posts: DataFrame, alias: str) -> DataFrame:
    """Count each community's posts with a non-null ``num_comments``, as column ``alias``."""
    return posts.groupBy("subreddit").agg(F.count("num_comments").alias(alias))


def join_period_totals(
    release_totals: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Inner join two per-community aggregates on ``subreddit``."""
    return release_totals.join(previous_totals, "subreddit")


def monthly_post_stats(
    submissions: DataFrame, needed_for: DataFrame | None = None
) -> DataFrame:
    """Return `monthly_counts` of posts, with ``n_counted`` and ``comment_sum`` added.

    These are the non-null count and the sum of ``num_comments``.
    """
    return monthly_counts(
        submissions,
        measures=[
            F.count("num_comments").alias("n_counted"),
            F.sum("num_comments").alias("comment_sum"),
        ],
        needed_for=needed_for,
    )


def compare_months(monthly_stats: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare the release month and previous month for each community with posts in both.

    Despite their names, the ``*_total_comments`` columns count *posts* with a non-null
    ``num_comments``. The ``*_comment_sum`` columns hold the sum of ``num_comments``.
    """
    return (
        monthly_stats.join(_compared_months(calendar), "subreddit")
        .filter(
            F.col("month_index").between(
                F.col("previous_index"), F.col("release_index")
            )
        )
        .groupBy("subreddit")
        .agg(
            _sum_for_month("release_index", "n_counted").alias(
                "release_total_comments"
            ),
            _sum_for_month("previous_index", "n_counted").alias(
                "previous_total_comments"
            ),
            _sum_for_month("release_index", "comment_sum").alias("release_comment_sum"),
            _sum_for_month("previous_index", "comment_sum").alias(
                "previous_comment_sum"
            ),
        )
        .dropna(subset=["release_total_comments", "previous_total_comments"])
    )


def comment_totals(monthly_stats: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum ``num_comments`` for each release. A total is null if it has no values to sum.

    ``release_total`` covers the release month and ``own_total`` the previous month.
    ``pooled_total`` covers every earlier month, once for each release of *any* community that has
    it as its previous month, so it depends on which other communities are studied.
    """
    weighted_stats = monthly_stats.join(
        _pooled_weights(calendar), "month_index", "left"
    )
    is_earlier = F.col("month_index") < F.col("release_index")
    return (
        _compared_months(calendar)
        .join(weighted_stats, "subreddit", "left")
        .groupBy("subreddit")
        .agg(
            F.sum(F.when(is_earlier, F.col("comment_sum") * F.col("weight"))).alias(
                "pooled_total"
            ),
            _sum_for_month("previous_index", "comment_sum").alias("own_total"),
            _sum_for_month("release_index", "comment_sum").alias("release_total"),
        )
    )


def baseline_comment_total(
    submissions: DataFrame, calendar: DataFrame, baseline: str = "pooled"
) -> DataFrame:
    """Return each community's comment ``total`` for the ``'pooled'`` or ``'own'`` baseline."""
    if baseline not in BASELINES:
        raise ValueError(f"The baseline must be one of {BASELINES}, not {baseline!r}.")
    totals = comment_totals(monthly_post_stats(submissions, calendar), calendar)
    return totals.select("subreddit", F.col(f"{baseline}_total").alias("total"))


def release_comment_total(submissions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each community's comment ``total`` for the posts from its release month."""
    totals = comment_totals(monthly_post_stats(submissions, calendar), calendar)
    return totals.select("subreddit", F.col("release_total").alias("total"))


def totals_by_baseline(totals: DataFrame) -> DataFrame:
    """Unpivot `comment_totals` to one ``before`` and ``after`` pair per ``baseline`` and community.

    A pair is ``usable`` in a contingency table unless it has a null, a negative or two zeros.
    """
    before, after = F.col(BEFORE), F.col(AFTER)
    is_usable = (before >= 0) & (after >= 0) & ((before > 0) | (after > 0))
    baseline_cols = [F.col(f"{name}_total").alias(name) for name in BASELINES]
    return (
        totals.withColumnRenamed("release_total", AFTER)
        .unpivot(["subreddit", AFTER], baseline_cols, "baseline", BEFORE)
        .withColumn("usable", F.coalesce(is_usable, F.lit(False)))
    )


def contingency_table(totals: DataFrame) -> DataFrame:
    """Unpivot the usable `comment_totals` to ``baseline, subreddit, period, observed`` cells."""
    usable_totals = totals_by_baseline(totals).filter("usable")
    return usable_totals.unpivot(
        ["baseline", "subreddit"], list(PERIODS), "period", "observed"
    )
