"""Streaming jobs that update the study's counts and rank tests as posts and comments arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from releasewake.functions.dates import is_before_release, month_index
from releasewake.operators.activity import (
    counts_by_source,
    monthly_counts,
    relative_to_release,
    union_sources,
)
from releasewake.operators.filters import with_period
from releasewake.operators.releases import is_early_release
from releasewake.plans.study.shift import monthly_rank_tests
from releasewake.sources.keyed_table import KeyedTable
from releasewake.sources.scratch import create_scratch_dir
from releasewake.sources.tables import TableReader
from releasewake.streaming.runner import first_arrivals, start_upsert_stream


def get_monthly_activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `start_monthly_activity`."""
    schema = "subreddit string, year int, month int, n_posts bigint, n_comments bigint"
    return KeyedTable(spark, path, schema, ["subreddit", "year", "month"])


def start_monthly_activity(
    submissions: DataFrame,
    comments: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Count distinct posts and comments per subreddit and month, deduplicating re-crawls."""
    counts = (
        union_sources(submissions, comments, *table.keys, "id")
        .dropna()
        # Shuffle data compresses better with low-cardinality columns first and the subreddit
        # name, which varies most in length, last.
        .select("year", "month", "source", "id", "subreddit")
        .transform(first_arrivals)
        .groupBy(*table.keys)
        .agg(*counts_by_source())
    )
    return start_upsert_stream(table, counts, interval)


def get_release_comparison_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `start_release_comparison`."""
    schema = """subreddit string, release_total_comments bigint, previous_total_comments bigint,
        comparable boolean"""
    return KeyedTable(spark, path, schema, ["subreddit"])


def start_release_comparison(
    submissions: DataFrame,
    releases: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Count posts with non-null ``num_comments`` in each release month and the previous month.

    A subreddit is ``comparable`` once both months have a post; its counts then match the batch job.
    """
    posts = submissions.select("subreddit", "year", "month", "num_comments")
    has_num_comments = F.col("num_comments").isNotNull()
    comparison = (
        with_period(posts, releases.filter(is_early_release()))
        .filter((month_index() - F.col("release_index")).between(-1, 0))
        .groupBy("subreddit")
        .agg(
            F.count_if(has_num_comments & ~is_before_release()).alias(
                "release_total_comments"
            ),
            F.count_if(has_num_comments & is_before_release()).alias(
                "previous_total_comments"
            ),
            (F.some(is_before_release()) & F.some(~is_before_release())).alias(
                "comparable"
            ),
        )
    )
    return start_upsert_stream(table, comparison, interval)


def get_shift_monitor_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `start_shift_monitor`."""
    schema = """subreddit string, n_comments bigint, n_before bigint, n_after bigint,
        u_statistic double, p_value double, method string"""
    return KeyedTable(spark, path, schema, ["subreddit"])


def start_shift_monitor(
    comments: DataFrame,
    releases: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Recompute the one-sided rank test for each subreddit with comments in a micro-batch.

    The underlying monthly counts are also persisted, so late-arriving comments update past months.
    """
    month_keys = ["subreddit", "month_index"]
    counts_table = KeyedTable(
        table.spark,
        f"{table.path}/_months",
        "subreddit string, month_index bigint, n_rows bigint",
        month_keys,
        combine=lambda counts: counts.groupBy(month_keys).agg(
            F.sum("n_rows").alias("n_rows")
        ),
    )

    def update_rank_tests(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(monthly_counts(batch_df, needed_for=releases), batch_id)
        updated_subreddits = (
            counts_table.written_in(batch_id).select("subreddit").distinct()
        )
        activity = relative_to_release(
            counts_table.read(matching=updated_subreddits), releases
        )
        comment_counts = activity.groupBy("subreddit").agg(
            F.sum("n_rows").alias("n_comments")
        )
        test_results = monthly_rank_tests(activity, ["subreddit"])
        table.upsert(comment_counts.join(test_results, "subreddit"), batch_id)

    return start_upsert_stream(
        table,
        comments.select("subreddit", "year", "month"),
        interval,
        update_rank_tests,
    )


def run_stream_monthly_activity(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream both archives and return distinct post and comment counts per subreddit and month."""
    reader = TableReader(spark, data_dir)
    table = get_monthly_activity_table(spark, store or create_scratch_dir(spark))
    query = start_monthly_activity(
        reader.submission_stream, reader.comment_stream, table
    )
    query.awaitTermination()
    return table.read()


def run_stream_release_comparison(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the posts and return the comparison of each release month with the previous month."""
    reader = TableReader(spark, data_dir)
    table = get_release_comparison_table(spark, store or create_scratch_dir(spark))
    start_release_comparison(
        reader.submission_stream, reader.releases, table
    ).awaitTermination()
    return table.read()


def run_stream_shift_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the comments and return each subreddit's pre- vs. post-release rank test result."""
    reader = TableReader(spark, data_dir)
    table = get_shift_monitor_table(spark, store or create_scratch_dir(spark))
    start_shift_monitor(
        reader.comment_stream, reader.releases, table
    ).awaitTermination()
    return table.read()
