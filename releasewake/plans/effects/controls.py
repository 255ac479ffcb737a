"""Separate release effects from site-wide growth, using communities without a release as controls.

The early window is the six months before a release month; the late window is that month and the
next five. Controls depend only on the release month, so they are computed once per month rather
than joined to each release.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewake.functions.distributions import snap_to_zero
from releasewake.operators.activity import monthly_counts, relative_to_release
from releasewake.operators.joins import lookup
from releasewake.operators.releases import (
    broadcast_months,
    community_names,
    release_months,
)
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

WINDOW_MONTHS = 6
MIN_EARLY_COMMENTS = 10

_WINDOW = range(-WINDOW_MONTHS, WINDOW_MONTHS)


def untracked_around_releases(
    monthly: DataFrame, releases: DataFrame, titles: DataFrame, offsets: range
) -> DataFrame:
    """Align untracked communities' monthly rows to each release month within ``offsets``.

    A community is untracked if it appears in neither ``releases`` nor ``titles``. Adds
    ``release_index`` and ``month_offset``. Rows are repartitioned by community before the explode,
    so grouping them by community and release month needs no further shuffle.
    """
    tracked = community_names(
        releases.select("subreddit").union(titles.select("subreddit"))
    )
    release_indexes = broadcast_months(
        release_months(releases).select("release_index").distinct()
    )
    return (
        monthly.repartition("subreddit")
        .join(tracked, "subreddit", "left_anti")
        .withColumn("month_offset", F.explode(F.lit(list(offsets))))
        .withColumn("release_index", F.col("month_index") - F.col("month_offset"))
        .join(release_indexes, "release_index", "left_semi")
    )


def _window_metrics(monthly: DataFrame) -> DataFrame:
    """Aggregate window volumes and the change in mean log count by community and release month."""
    is_early = F.col("month_offset") < 0
    n_rows = F.col("n_rows")
    signed_log_count = F.when(is_early, -F.log1p(n_rows)).otherwise(F.log1p(n_rows))
    return (
        monthly.filter(F.col("month_offset").between(_WINDOW[0], _WINDOW[-1]))
        .groupBy("subreddit", "release_index")
        .agg(
            F.sum(F.when(is_early, n_rows).otherwise(0)).alias("early"),
            F.sum(F.when(is_early, 0).otherwise(n_rows)).alias("late"),
            (F.sum(signed_log_count) / WINDOW_MONTHS).alias("change"),
        )
    )


def _treated_and_controls(
    comments: DataFrame, releases: DataFrame, titles: DataFrame, min_early: int
) -> tuple[DataFrame, DataFrame]:
    monthly = materialize(monthly_counts(comments))
    treated = _window_metrics(relative_to_release(monthly, releases))
    controls = _window_metrics(
        untracked_around_releases(monthly, releases, titles, _WINDOW)
    )
    has_min_volume = F.col("early") >= min_early
    return treated.filter(has_min_volume), controls.filter(has_min_volume)


def difference_in_differences(
    comments: DataFrame, releases: DataFrame, titles: DataFrame
) -> DataFrame:
    """Compute each community's change in mean ln(1 + monthly comments), net of its controls.

    ``effect`` is the community's change minus the controls' mean change. Both treated and control
    communities need at least `MIN_EARLY_COMMENTS` comments in the early window.
    """
    treated, controls = _treated_and_controls(
        comments, releases, titles, MIN_EARLY_COMMENTS
    )
    control_stats = controls.groupBy("release_index").agg(
        F.count("*").alias("n_controls"), F.avg("change").alias("control_change")
    )
    return treated.join(
        broadcast_months(control_stats), "release_index", "left"
    ).select(
        "subreddit",
        snap_to_zero(F.col("change")).alias("own_change"),
        F.coalesce("n_controls", F.lit(0)).alias("n_controls"),
        snap_to_zero(F.col("control_change")).alias("control_change"),
        snap_to_zero(F.col("change") - F.col("control_change")).alias("effect"),
    )


def matched_controls(
    comments: DataFrame, releases: DataFrame, titles: DataFrame
) -> DataFrame:
    """Match each community to the untracked one closest in early volume, breaking ties by name.

    The nearest candidate is a neighbour in the sorted list of a release month's distinct volumes.
    For n archive rows that list has fewer than sqrt(2 n) entries.
    """
    treated, controls = _treated_and_controls(comments, releases, titles, min_early=1)
    keys = ["release_index", "early"]
    candidates = controls.select(
        *keys, F.struct("subreddit", "early", "late").alias("candidate")
    )
    distinct_volumes = (
        candidates.unionByName(treated.select(keys), allowMissingColumns=True)
        .groupBy(keys)
        .agg(F.min("candidate").alias("candidate"))
    )

    def find_nearest(order: Column) -> Column:
        running_window = Window.partitionBy("release_index").orderBy(order)
        return F.last("candidate", ignorenulls=True).over(running_window)

    def add_distance(candidate_col: str) -> Column:
        control = F.col(candidate_col)
        distance = F.abs(control["early"] - F.col("early"))
        match = F.struct(distance.alias("distance"), control.alias("control"))
        return F.when(control.isNotNull(), match)

    matches = distinct_volumes.select(
        *keys,
        find_nearest(F.asc("early")).alias("below"),
        find_nearest(F.desc("early")).alias("above")
    ).select(
        *keys,
        F.least(add_distance("below"), add_distance("above"))["control"].alias("match")
    )
    return lookup(treated, materialize(matches), keys).select(
        "subreddit",
        F.col("early").alias("own_early"),
        F.col("late").alias("own_late"),
        F.col("match.subreddit").alias("control"),
        F.col("match.early").alias("control_early"),
        F.col("match.late").alias("control_late"),
    )


def run_difference_in_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each release's effect net of the change in communities without a release."""
    tables = TableReader(spark, data_dir)
    return difference_in_differences(tables.comments, tables.releases, tables.titles)


def run_matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tracked community to the untracked one closest in pre-release comment volume."""
    tables = TableReader(spark, data_dir)
    return matched_controls(tables.comments, tables.releases, tables.titles)
