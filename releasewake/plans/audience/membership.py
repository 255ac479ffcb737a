"""Community membership metrics: active authors, newcomers, retention and concentration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewake.functions.dates import (
    SECONDS_PER_DAY,
    created_seconds,
    month_index,
    month_of,
    year_of,
)
from releasewake.functions.text import has_author, known_author
from releasewake.operators.activity import (
    counts_by_source,
    period_counts,
    union_sources,
)
from releasewake.operators.joins import lookup, prefilter_by_broadcast, bloom_prefilter
from releasewake.operators.ordering import as_of_join, sum_before
from releasewake.operators.releases import release_dates, release_months
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

COHORT_OFFSETS = range(-6, 6)
FOLLOW_UP_MONTHS = 12
ARRIVAL_DAYS = 90
NO_ORIGIN = "(none)"

_MONTHLY_KEYS = ["subreddit", "year", "month"]


def activity_rollup(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Roll up post counts, comment counts, total score and exact distinct authors.

    Returns one row per community and month, with year and community subtotals and a grand total.
    """
    level = (
        F.when(F.grouping("subreddit") == 1, "all")
        .when(F.grouping("year") == 1, "community")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        union_sources(
            submissions,
            comments,
            *_MONTHLY_KEYS,
            known_author().alias("author"),
            "score",
        )
        .dropna(subset=_MONTHLY_KEYS)
        .rollup(_MONTHLY_KEYS)
        .agg(
            level.alias("level"),
            *counts_by_source(),
            F.coalesce(F.sum("score"), F.lit(0)).alias("total_score"),
            F.count_distinct("author").alias("n_authors"),
        )
        .select(
            "level", *_MONTHLY_KEYS, "n_posts", "n_comments", "total_score", "n_authors"
        )
    )


def _authored_rows(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    return (
        union_sources(submissions, comments, *_MONTHLY_KEYS, "author")
        .filter(has_author())
        .dropna()
    )


def monthly_newcomers(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Count new, continuing and returning authors per community and month.

    Continuing authors were also active in the previous month. ``n_ever`` is the cumulative count
    of distinct authors. Each author's collected set has at most one entry per month, so it stays
    small even for very active authors.
    """
    index = F.col("month_index")
    months = F.col("months")
    cumulative_window = Window.partitionBy("subreddit").orderBy(index)
    return (
        _authored_rows(submissions, comments)
        .groupBy("subreddit", "author")
        .agg(F.collect_set(month_index()).alias("months"))
        .withColumn("month_index", F.explode_outer(months))
        .groupBy("subreddit", index)
        .agg(
            F.count("*").alias("n_authors"),
            F.count_if(index == F.array_min(months)).alias("n_new"),
            F.count_if(F.array_contains(months, index - 1)).alias("n_continuing"),
        )
        .select(
            "subreddit",
            year_of(index).alias("year"),
            month_of(index).alias("month"),
            "n_authors",
            "n_new",
            "n_continuing",
            (F.col("n_authors") - F.col("n_new") - F.col("n_continuing")).alias(
                "n_returning"
            ),
            F.sum("n_new").over(cumulative_window).alias("n_ever"),
        )
    )


def release_cohort_retention(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Compute monthly retention for the cohorts of authors who joined around a release.

    ``cohort_offset`` is an author's first active month relative to their community's release
    month. Cohorts are pooled across communities.
    """
    cohort_offset = F.col("cohort_offset")
    retained_counts = (
        F.count_if(F.array_contains("offsets", cohort_offset + months_since))
        for months_since in range(FOLLOW_UP_MONTHS + 1)
    )
    members = (
        bloom_prefilter(_authored_rows(submissions, comments), releases, "subreddit")
        .groupBy("subreddit", "author")
        .agg(F.collect_set(month_index()).alias("months"))
    )
    return (
        lookup(members, release_months(releases), "subreddit", count_keys=False)
        .withColumn(
            "offsets",
            F.transform("months", lambda month: month - F.col("release_index")),
        )
        .withColumn("cohort_offset", F.array_min("offsets"))
        .filter(cohort_offset.between(COHORT_OFFSETS[0], COHORT_OFFSETS[-1]))
        .groupBy(cohort_offset.cast("int").alias("cohort_offset"))
        .agg(
            F.count("*").alias("cohort_size"), F.array(*retained_counts).alias("active")
        )
        .select("*", F.posexplode("active").alias("months_since", "n_active"))
        .select(cohort_offset, "months_since", "cohort_size", "n_active")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def newcomer_origins(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Count each community's newcomers by the community where they last commented before joining.

    A newcomer's first comment in the community falls in the 90 days starting on its release date.
    Ties within the same second are broken by taking the smallest community name as the ``origin``.
    """
    comment_events = (
        comments.filter(has_author())
        .select("subreddit", "author", created_seconds().alias("time"))
        .dropna()
    )
    seconds_since_release = (
        F.col("time") - F.unix_date("release_date").cast("long") * SECONDS_PER_DAY
    )
    newcomers = materialize(
        lookup(comment_events, release_dates(releases), "subreddit")
        .groupBy("subreddit", "author", "release_date")
        .agg(F.min("time").alias("time"))
        .filter(seconds_since_release.between(0, ARRIVAL_DAYS * SECONDS_PER_DAY - 1))
        .drop("release_date")
    )
    history = (
        prefilter_by_broadcast(comment_events, newcomers, "author")
        .groupBy("author", "time")
        .agg(F.min("subreddit").alias("origin"))
    )
    origin_counts = materialize(
        as_of_join(newcomers, history, "author")
        .join(
            history.withColumnRenamed("time", "event_time"),
            ["author", "event_time"],
            "left",
        )
        .groupBy("subreddit", F.coalesce("origin", F.lit(NO_ORIGIN)).alias("origin"))
        .agg(F.count("*").alias("n_authors"))
    )
    totals = origin_counts.groupBy("subreddit").agg(
        F.sum("n_authors").alias("n_newcomers")
    )
    share = F.col("n_authors") / F.col("n_newcomers")
    return lookup(origin_counts, totals, "subreddit").select(
        *origin_counts.columns, share.alias("share")
    )


def author_concentration(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of comments per author and the top decile's share, by period.

    Both are derived from a histogram of per-author comment counts, which has fewer than sqrt(2 n)
    entries for a community with n comments.
    """
    group_keys = ["subreddit", "period"]
    volume = F.col("volume")
    n_tied = F.col("n_tied")
    n_higher = F.col("n_busier")
    n_comments = F.col("n_comments")
    n_authors = F.col("n_authors")
    group_window = Window.partitionBy(group_keys)
    histogram = (
        period_counts(comments, releases, author=known_author())
        .withColumnRenamed("n_rows", "volume")
        .groupBy(*group_keys, volume)
        .agg(F.count("*").alias("n_tied"))
        .withColumn("n_comments", F.sum(volume * n_tied).over(group_window))
        .withColumn("n_authors", F.sum(n_tied).over(group_window))
    )
    # In the sum of pairwise differences, each volume is added once per author with a lower volume
    # and subtracted once per author with a higher volume.
    n_lower = n_authors - n_higher - n_tied
    pairwise_diff_sum = F.sum((volume * n_tied).cast("double") * (n_lower - n_higher))
    n_top_decile = F.least(
        n_tied, F.greatest(F.ceil(n_authors / 10) - n_higher, F.lit(0))
    )
    return (
        sum_before(histogram, group_keys, [volume.desc()], n_tied, "n_busier")
        .groupBy(*group_keys, n_comments, n_authors)
        .agg(
            (pairwise_diff_sum / n_authors / n_comments).alias("gini"),
            (F.sum(volume * n_top_decile) / n_comments).alias("top_decile_share"),
        )
    )


def run_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per community and month, with exact subtotals."""
    tables = TableReader(spark, data_dir)
    return activity_rollup(tables.submissions, tables.comments)


def run_monthly_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each community's growth comes from new authors."""
    tables = TableReader(spark, data_dir)
    return monthly_newcomers(tables.submissions, tables.comments)


def run_release_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention between authors who joined around a release and earlier cohorts."""
    tables = TableReader(spark, data_dir)
    return release_cohort_retention(
        tables.submissions, tables.comments, tables.releases
    )


def run_newcomer_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the communities that each release's newcomers came from."""
    tables = TableReader(spark, data_dir)
    return newcomer_origins(tables.comments, tables.releases)


def run_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each community's comments are among its most active authors."""
    tables = TableReader(spark, data_dir)
    return author_concentration(tables.comments, tables.releases)
