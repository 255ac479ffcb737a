"""Thread-level analyses: top release-month posts, first-reply latency and stratified sampling."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.concurrency import run_in_parallel
from releasewake.functions.dates import (
    created_seconds,
    month_index,
    month_index_of,
    period_of,
    utc_date,
)
from releasewake.functions.text import post_id_of
from releasewake.operators.comparison import join_release_month
from releasewake.operators.filters import with_period
from releasewake.operators.joins import lookup, prefilter_by_broadcast
from releasewake.operators.ordering import (
    as_of_join,
    magnitude_band,
    sum_before,
    top_per_group,
)
from releasewake.operators.releases import distinct_releases, release_months
from releasewake.sources.jsonlines import read_archive, write_json_gzip
from releasewake.sources.outputs import JobOutput, checksum, source_files
from releasewake.sources.scratch import Checkpoint, materialize, create_scratch_dir
from releasewake.sources.tables import TableReader

N_TOP_POSTS = 5
THREADS_PER_STRATUM = 10

_STRATUM_KEYS = ["subreddit", "period"]


def top_release_posts(
    submissions: DataFrame, releases: DataFrame, k: int = N_TOP_POSTS
) -> DataFrame:
    """Return each release month's ``k`` most commented posts and their ``share`` of its comments.

    Posts are deduplicated by keeping the crawl with the most comments.
    """
    detail_columns = ["num_comments", "score", "title"]
    valid_submissions = submissions.dropna(subset=["id", "num_comments"])
    crawls = valid_submissions.select(
        "subreddit", "year", "month", "id", *detail_columns
    )
    posts = materialize(
        join_release_month(crawls, distinct_releases(releases))
        .groupBy("subreddit", "id")
        .agg(F.max(F.struct(*detail_columns)).alias("best"))
        .select("subreddit", "id", "best.*")
    )
    totals = posts.groupBy("subreddit").agg(F.sum("num_comments").alias("total"))
    share = F.when(F.col("total") > 0, F.col("num_comments") / F.col("total")).alias(
        "share"
    )
    return (
        top_per_group(posts, ["subreddit"], [F.desc("num_comments"), "id"], k)
        .join(totals, "subreddit")
        .select("subreddit", "position", "id", "title", "score", "num_comments", share)
    )


def first_reply_latency(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Count answered posts and compute the exact median and p90 first-reply latency, by period.

    A post's timestamp is the earliest across its crawls. Comments dated before it are ignored.
    """
    created_time = created_seconds().alias("time")
    crawls = submissions.select("subreddit", "id", created_time).dropna()
    posts = materialize(
        lookup(crawls, release_months(releases), "subreddit")
        .groupBy("subreddit", "id", "release_index")
        .agg(F.min("time").alias("time"))
        .withColumn("period", period_of(month_index_of(utc_date(F.col("time")))))
        .drop("release_index")
    )
    replies = comments.select(
        post_id_of(F.col("link_id")).alias("id"), created_time
    ).dropna()
    histogram = materialize(
        as_of_join(
            posts,
            prefilter_by_broadcast(replies, posts, "id").distinct(),
            "id",
            forward=True,
        )
        .groupBy(*_STRATUM_KEYS, (F.col("event_time") - F.col("time")).alias("wait"))
        .agg(F.count("*").alias("n_waiting"))
    )
    latency = F.col("wait")
    frequency = F.col("n_waiting")
    totals = histogram.groupBy(_STRATUM_KEYS).agg(
        F.sum(frequency).alias("n_posts"),
        F.sum(F.when(latency.isNull(), 0).otherwise(frequency)).alias("n_answered"),
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col("n_faster") + frequency) * 100 >= F.col(
            "n_answered"
        ) * percent
        return F.min(F.when(reaches_rank, latency))

    n_answered = F.when(latency.isNotNull(), frequency)
    ranked = sum_before(
        histogram,
        _STRATUM_KEYS,
        [latency],
        n_answered,
        "n_faster",
        magnitude_band(latency),
    )
    return (
        lookup(ranked, totals, _STRATUM_KEYS)
        .groupBy(*_STRATUM_KEYS, "n_posts", "n_answered")
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
    )


def stratified_thread_sample(
    submissions: DataFrame,
    comments: DataFrame,
    releases: DataFrame,
    output_dir: str,
    sample_size: int = THREADS_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` full threads per community and period, writing gzip JSON Lines.

    The posts with the smallest seeded hashes are selected, so row order and duplicates don't affect
    the sample. All crawls of the sampled posts are written to ``output_dir/submissions``, and all
    their comments to ``output_dir/comments``. Returns one row per sampled post, where ``weight`` is
    the number of posts it represents. Rerunning an interrupted job resumes it.
    """
    posts = materialize(
        with_period(
            submissions.select("subreddit", "id", "year", "month").dropna(), releases
        )
        .groupBy("subreddit", "id", "release_index")
        .agg(period_of(F.min(month_index())).alias("period"))
    )
    strata = posts.groupBy(_STRATUM_KEYS).agg(F.count("*").alias("stratum_size"))
    sampling_hash = F.xxhash64(F.lit(seed), "subreddit", "id")
    checkpoint = Checkpoint(
        top_per_group(posts, _STRATUM_KEYS, [sampling_hash, "id"], sample_size)
        .join(strata, _STRATUM_KEYS)
        .select("subreddit", "id", "period", "stratum_size")
        .withColumn(
            "weight",
            F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size)),
        ),
        checksum=checksum(),
    )
    spark = comments.sparkSession
    sampled = checkpoint.rows
    job_inputs = checkpoint.totals, source_files(submissions), source_files(comments)
    job_output = JobOutput(spark, output_dir, "thread_sample", *job_inputs)

    thread_id = post_id_of(F.col("link_id"))
    sampled_ids = sampled.select(F.col("id").alias("thread")).distinct()
    keyed_comments = comments.withColumn("thread", thread_id)
    samples_by_source = {
        "submissions": lookup(submissions, sampled, ["subreddit", "id"], "left_semi"),
        "comments": lookup(keyed_comments, sampled_ids, "thread", "left_semi").drop(
            "thread"
        ),
    }
    run_in_parallel(
        spark,
        [
            partial(
                job_output.step, source, partial(write_json_gzip, df, replace=False)
            )
            for source, df in samples_by_source.items()
        ],
    )
    comment_counts = (
        read_archive(spark, f"{output_dir}/comments", comments.schema)
        .groupBy(thread_id.alias("thread"))
        .agg(F.count_distinct("id").alias("n_comments"))
        .withColumnRenamed("thread", "id")
    )
    return (
        sampled.join(comment_counts, "id", "left")
        .select(*sampled.columns, "n_comments")
        .fillna(0)
    )


def run_top_release_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most commented posts of each release month."""
    tables = TableReader(spark, data_dir)
    return top_release_posts(tables.submissions, tables.releases)


def run_first_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answered post counts and first-reply latency before and after each release."""
    tables = TableReader(spark, data_dir)
    return first_reply_latency(tables.submissions, tables.comments, tables.releases)


def run_stratified_thread_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Draw a reproducible sample of ten full threads per community and period."""
    tables = TableReader(spark, data_dir)
    return stratified_thread_sample(
        tables.submissions,
        tables.comments,
        tables.releases,
        output_dir or create_scratch_dir(spark),
    )
