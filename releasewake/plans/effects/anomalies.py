"""Detect change points and spikes independently of release dates, then relate them to releases.

Window partitions hold one row per month or day of a community, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewake.functions.dates import created_seconds, first_day_of, utc_date
from releasewake.operators.activity import monthly_counts
from releasewake.operators.ordering import top_per_group
from releasewake.operators.releases import release_dates, release_months
from releasewake.sources.tables import TableReader

MIN_SERIES_MONTHS = 12

BASELINE_DAYS = 28
SPIKE_FACTOR = 4
MIN_SPIKE_COMMENTS = 10


def activity_change_points(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Find the change point in each community's monthly comment count using Pettitt's statistic.

    A split's score is the number of increasing minus decreasing pairs of months that span it. This
    equals the sum, over the months before the split, of the number of months with a higher count
    minus the number with a lower count, so two rankings and a running sum replace the pairwise
    comparison. Missing months count as 0. The score increases linearly across a gap of missing
    months, so only the splits at either end of the gap need to be evaluated.
    """
    community_window = Window.partitionBy("subreddit")
    ordered_window = community_window.orderBy("month_index")
    index = F.col("month_index")
    n_rows = F.col("n_rows")
    n_months = F.col("n_months")
    n_active = F.col("n_active")
    n_higher = F.rank().over(community_window.orderBy(n_rows.desc())) - 1
    n_lower = (
        F.rank().over(community_window.orderBy(n_rows)) - 1 + (n_months - n_active)
    )
    gap_increment = (F.col("next_index") - index - 1) * n_active
    gap_boundaries = F.array(
        F.struct(
            (index + 1).alias("cut"),
            (F.col("score") - gap_increment).alias("shift_score"),
        ),
        F.struct(F.col("next_index").alias("cut"), F.col("score").alias("shift_score")),
    )
    candidate_splits = (
        monthly_counts(comments)
        .withColumns(
            {
                "n_months": F.max(index).over(community_window)
                - F.min(index).over(community_window)
                + 1,
                "n_active": F.count("*").over(community_window),
                "next_index": F.lead(index).over(ordered_window),
            }
        )
        .filter(n_months >= MIN_SERIES_MONTHS)
        .withColumn("balance", n_higher - n_lower)
        .withColumn(
            "score", F.sum(F.col("balance") + gap_increment).over(ordered_window)
        )
        .filter(F.col("next_index").isNotNull())
        .select("subreddit", n_months, F.inline(gap_boundaries))
    )
    return (
        top_per_group(
            candidate_splits, ["subreddit"], [F.abs("shift_score").desc(), "cut"], 1
        )
        .join(release_months(releases), "subreddit", "left")
        .select(
            "subreddit",
            n_months.cast("int"),
            first_day_of(F.col("cut")).alias("change_month"),
            "shift_score",
            (F.col("cut") - F.col("release_index"))
            .cast("int")
            .alias("months_from_release"),
        )
    )


def daily_activity_spikes(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Find the UTC days when a community's comment count spiked above its trailing daily mean."""
    baseline_window = (
        Window.partitionBy("subreddit")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    n_comments = F.col("n_comments")
    n_recent = F.col("n_recent")
    return (
        comments.groupBy(
            "subreddit", utc_date(created_seconds()).alias("activity_date")
        )
        .agg(F.count("*").alias("n_comments"))
        .dropna()
        .withColumn(
            "n_recent", F.coalesce(F.sum(n_comments).over(baseline_window), F.lit(0))
        )
        .filter(n_comments >= MIN_SPIKE_COMMENTS)
        .filter(n_comments * BASELINE_DAYS > n_recent * SPIKE_FACTOR)
        .join(release_dates(releases), "subreddit", "left")
        .select(
            "subreddit",
            "activity_date",
            n_comments,
            (n_recent / BASELINE_DAYS).alias("baseline"),
            F.datediff("activity_date", "release_date").alias("days_from_release"),
        )
    )


def run_activity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each community's strongest activity change point and its offset from the release."""
    tables = TableReader(spark, data_dir)
    return activity_change_points(tables.comments, tables.releases)


def run_daily_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in daily comment counts and their offsets from the release."""
    tables = TableReader(spark, data_dir)
    return daily_activity_spikes(tables.comments, tables.releases)
