"""Robustness checks on the release effect: pre-existing trends, seasonality and decay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.operators.activity import (
    array_sum,
    covered_series,
    monthly_counts_by_source,
    relative_to_release,
)
from releasewake.operators.rank_tests import mann_whitney_u
from releasewake.plans.study.shift import SERIES_KEYS
from releasewake.sources.tables import TableReader

PLACEBO_LEAD_MONTHS = 12
BASELINE_MONTHS = 6
FOLLOW_UP_MONTHS = 12


def placebo_shift_tests(
    submissions: DataFrame,
    comments: DataFrame,
    releases: DataFrame,
    lead_months: int = PLACEBO_LEAD_MONTHS,
) -> DataFrame:
    """Run the study's rank test at a placebo release date, using only pre-release months.

    No release occurred on that date, so a small p-value indicates a pre-existing upward trend,
    which weakens the evidence from the actual test. Series with an empty sample are excluded.
    """
    monthly = monthly_counts_by_source(submissions, comments, releases)
    offset = F.col("month_offset")
    pre_release = relative_to_release(monthly, releases).filter(offset < 0)
    is_before_placebo = offset < -lead_months
    return mann_whitney_u(
        pre_release, SERIES_KEYS, "n_rows", is_before_placebo, short_samples=True
    ).dropna()


def seasonal_release_lift(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Compare each community's release-month lift with the same months a year earlier.

    Releases cluster at the start of a season, when a community may be more active every year.
    ``seasonal_lift`` is this year's month-over-month comment ratio divided by last year's, with
    add-one smoothing on every count.
    """
    offsets = range(-13, 1)
    named_offsets = {
        "last_previous": -13,
        "last_release": -12,
        "previous": -1,
        "release": 0,
    }
    counts = {
        name: F.col("counts")[offsets.index(offset)]
        for name, offset in named_offsets.items()
    }

    def compute_lift(year_prefix: str) -> Column:
        return (counts[f"{year_prefix}release"] + 1) / (
            counts[f"{year_prefix}previous"] + 1
        )

    return covered_series(comments, releases, offsets).select(
        "subreddit",
        *(count.alias(f"{name}_comments") for name, count in counts.items()),
        (compute_lift("") / compute_lift("last_")).alias("seasonal_lift"),
    )


def release_boost_decay(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute peak monthly comments and the boost's half-life in the year from each release.

    ``baseline`` is the mean of the six pre-release months, and ``peak_offset`` is the earliest
    month with the maximum count. ``half_life_months`` is the time from the peak until the excess
    over baseline first falls to half or less; it is null if there is no excess or it does not
    halve within the year.
    """
    offsets = range(-BASELINE_MONTHS, FOLLOW_UP_MONTHS)
    post_counts = F.slice("counts", BASELINE_MONTHS + 1, FOLLOW_UP_MONTHS)
    baseline = F.col("baseline")
    peak = F.col("peak_comments")
    peak_offset = F.col("peak_offset")
    has_halved = F.transform(
        post_counts, lambda n, i: (i > peak_offset) & (2 * n <= peak + baseline)
    )
    halved_offset = F.nullif(F.array_position(has_halved, True), F.lit(0)) - 1
    return (
        covered_series(comments, releases, offsets)
        .withColumns(
            {
                "baseline": array_sum(F.slice("counts", 1, BASELINE_MONTHS))
                / BASELINE_MONTHS,
                "peak_comments": F.array_max(post_counts),
                "peak_offset": F.array_position(post_counts, F.array_max(post_counts))
                - 1,
            }
        )
        .withColumn(
            "half_life_months", F.when(peak > baseline, halved_offset - peak_offset)
        )
        .drop("release_index", "counts")
    )


def run_placebo_shift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the rank test also detects an increase a year before each release."""
    tables = TableReader(spark, data_dir)
    return placebo_shift_tests(tables.submissions, tables.comments, tables.releases)


def run_seasonal_release_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release month's lift relative to the same season a year earlier."""
    tables = TableReader(spark, data_dir)
    return seasonal_release_lift(tables.comments, tables.releases)


def run_release_boost_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and half-life of each release's boost in comments."""
    tables = TableReader(spark, data_dir)
    return release_boost_decay(tables.comments, tables.releases)
