"""Activity time series aligned to each release: by month, by day and by airing phase."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewake.functions.dates import created_seconds, utc_date
from releasewake.functions.text import known_author
from releasewake.operators.activity import (
    archive_months,
    counts_by_source,
    explode_sources,
    relative_to_release,
    union_sources,
)
from releasewake.operators.joins import lookup, bloom_prefilter
from releasewake.operators.ordering import sum_before
from releasewake.operators.releases import release_dates, release_months
from releasewake.plans.study.catalog import followed_titles
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

MONTH_OFFSETS = range(-12, 13)
DAY_OFFSETS = range(-30, 30)
PHASES = ("before", "airing", "after")


def _explode_offsets(offsets: range, name: str) -> Column:
    return F.explode(F.sequence(F.lit(offsets[0]), F.lit(offsets[-1]))).alias(name)


def event_study_curve(
    submissions: DataFrame,
    comments: DataFrame,
    releases: DataFrame,
    offsets: range = MONTH_OFFSETS,
) -> DataFrame:
    """Compute mean and median activity across communities at each month offset from release.

    A community is included at an offset whenever the archive covers that month, with a count of 0
    if it was inactive. The median is exact and is computed from a histogram of the counts. For n
    archive rows the histogram has fewer than sqrt(2 n) bins, as distinct counts sum to at most n.
    """
    group_keys = ["source", "month_offset"]
    activity = union_sources(submissions, comments, "subreddit", "year", "month")
    monthly = archive_months(activity, ["subreddit", "source"]).rows
    histogram = (
        relative_to_release(monthly, releases)
        .filter(F.col("month_offset").between(offsets[0], offsets[-1]))
        .groupBy(
            "source", F.col("month_offset").cast("int").alias("month_offset"), "n_rows"
        )
        .count()
    )
    ranked = sum_before(
        histogram, group_keys, [F.desc("n_rows")], F.col("count"), "n_busier"
    )
    n_communities = F.col("n_communities")

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    def count_at(position: Column) -> Column:
        """Return the count at a 0-based descending rank, or 0 beyond the active communities."""
        in_bin = (position - F.col("n_busier")).between(0, F.col("count") - 1)
        return sum_or_zero(F.when(in_bin, F.col("n_rows")))

    middle_sum = count_at(F.floor((n_communities - 1) / 2)) + count_at(
        F.floor(n_communities / 2)
    )
    return (
        _count_covered_releases(monthly, releases, offsets)
        .join(ranked, group_keys, "left")
        .groupBy(*group_keys, n_communities)
        .agg(
            sum_or_zero(F.col("count")).alias("n_active"),
            sum_or_zero(F.col("count") * F.col("n_rows")).alias("total_rows"),
            F.try_divide(
                sum_or_zero(F.col("count") * F.col("n_rows")), n_communities
            ).alias("mean_rows"),
            F.when(n_communities > 0, middle_sum / 2).alias("median_rows"),
        )
    )


def _count_covered_releases(
    monthly: DataFrame, releases: DataFrame, offsets: range
) -> DataFrame:
    """For each source and offset, count releases whose offset month is in the archive's range."""
    # One row per source, so always safe to broadcast.
    archive_bounds = monthly.groupBy("source").agg(
        F.min("month_index").alias("earliest"), F.max("month_index").alias("latest")
    )
    placeholder = releases.sparkSession.range(1).select(F.lit(0).alias("count"))
    release_counts = release_months(releases).groupBy("release_index").count()
    month = F.col("release_index") + F.col("month_offset")
    n_covered = F.when(
        month.between(F.col("earliest"), F.col("latest")), F.col("count")
    ).otherwise(0)
    return (
        release_counts.unionByName(placeholder, allowMissingColumns=True)
        .select("*", explode_sources())
        .join(F.broadcast(archive_bounds), "source", "left")
        .select("*", _explode_offsets(offsets, "month_offset"))
        .groupBy("source", "month_offset")
        .agg(F.sum(n_covered).alias("n_communities"))
    )


def daily_release_window(
    submissions: DataFrame,
    comments: DataFrame,
    releases: DataFrame,
    offsets: range = DAY_OFFSETS,
) -> DataFrame:
    """Count posts, comments and distinct authors per UTC day around the exact release date."""
    date_spine = materialize(
        release_dates(releases)
        .select("*", _explode_offsets(offsets, "day_offset"))
        .withColumn("activity_date", F.date_add("release_date", "day_offset"))
    )
    join_keys = ["subreddit", "activity_date"]
    activity = union_sources(
        submissions,
        comments,
        "subreddit",
        known_author().alias("author"),
        utc_date(created_seconds()).alias("activity_date"),
    )
    daily = (
        bloom_prefilter(activity, date_spine, join_keys)
        .groupBy(join_keys)
        .agg(*counts_by_source(), F.count_distinct("author").alias("n_authors"))
    )
    running_window = Window.partitionBy("subreddit").orderBy("day_offset")
    metric_columns = ["n_posts", "n_comments", "n_authors"]
    return (
        date_spine.join(daily, join_keys, "left")
        .fillna(0, metric_columns)
        .select(
            "subreddit",
            "day_offset",
            "activity_date",
            *metric_columns,
            F.sum(F.col("n_posts") + F.col("n_comments"))
            .over(running_window)
            .alias("running_rows"),
        )
    )


def airing_phase_activity(
    comments: DataFrame, titles: DataFrame, title_docs: DataFrame
) -> DataFrame:
    """Count comments and distinct authors in equal-length spans before, during and after airing."""
    n_days = F.col("n_days")
    airings = materialize(
        followed_titles(titles, title_docs).select(
            "subreddit",
            "aired_from",
            (F.datediff("aired_to", "aired_from") + 1).alias("n_days"),
        )
    ).filter(n_days > 0)
    dated_comments = comments.select(
        "subreddit",
        known_author().alias("author"),
        utc_date(created_seconds()).alias("date"),
    )
    phase_counts = (
        lookup(
            bloom_prefilter(dated_comments, airings, "subreddit"), airings, "subreddit"
        )
        .withColumn(
            "step", F.floor(F.try_divide(F.datediff("date", "aired_from"), n_days)) + 1
        )
        .filter(F.col("step").between(0, len(PHASES) - 1))
        .groupBy("subreddit", "step")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_distinct("author").alias("n_authors"),
        )
    )
    first_date = F.date_add("aired_from", (F.col("step") - 1) * n_days).alias(
        "first_date"
    )
    return (
        airings.select("*", F.posexplode(F.lit(list(PHASES))).alias("step", "phase"))
        .join(phase_counts, ["subreddit", "step"], "left")
        .select("subreddit", "phase", first_date, n_days, "n_comments", "n_authors")
        .fillna(0, ["n_comments", "n_authors"])
    )


def run_event_study_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median monthly activity from a year before release to a year after."""
    tables = TableReader(spark, data_dir)
    return event_study_curve(tables.submissions, tables.comments, tables.releases)


def run_daily_release_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily activity around each exact release date."""
    tables = TableReader(spark, data_dir)
    return daily_release_window(tables.submissions, tables.comments, tables.releases)


def run_airing_phase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comment activity before, during and after each title's airing period."""
    tables = TableReader(spark, data_dir)
    return airing_phase_activity(tables.comments, tables.titles, tables.title_docs)
