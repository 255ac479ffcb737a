"""Streaming jobs that track the latest comment versions, early replies and activity bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from releasewake.functions.dates import created_seconds
from releasewake.functions.text import post_id_of
from releasewake.operators.joins import lookup, bloom_prefilter
from releasewake.sources.keyed_table import KeyedTable
from releasewake.sources.schemas import COMMENTS
from releasewake.sources.scratch import materialize, create_scratch_dir, scratch_scope
from releasewake.sources.tables import TableReader
from releasewake.streaming.runner import start_upsert_stream

EARLY_REPLY_WINDOW_SECONDS = 3_600

BURST_LENGTH, BURST_STEP = "1 hour", "15 minutes"
MIN_BURST_COMMENTS = 5

# Deduplication keeps the crawl that sorts highest by these columns; nulls sort lowest.
_DEDUP_ORDER_COLUMNS = ["retrieved_on", "score", "body", "subreddit", "author"]
_EARLY_REPLY_SCHEMA = (
    "post_id string, comment_id string, post_time bigint, delay_seconds bigint"
)
_POST_SCHEMA = "post_id string, post_time bigint"
_REPLY_SCHEMA = "post_id string, comment_id string, time bigint"


def _get_latest_crawls(crawls: DataFrame) -> DataFrame:
    """Return the latest crawl for each id, with ``n_versions`` summed over all of its rows."""
    other_columns = [
        name for name in COMMENTS.names if name not in (*_DEDUP_ORDER_COLUMNS, "id")
    ]
    latest_crawl = F.max(F.struct(*_DEDUP_ORDER_COLUMNS, *other_columns))
    return (
        crawls.groupBy("id")
        .agg(latest_crawl.alias("winner"), F.sum("n_versions").alias("n_versions"))
        .select("id", "winner.*", "n_versions")
    )


def get_latest_comments_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `start_latest_comments`: comment columns plus ``n_versions``."""
    schema = StructType(list(COMMENTS)).add("n_versions", "long")
    return KeyedTable(spark, path, schema, ["id"], combine=_get_latest_crawls)


def start_latest_comments(
    comments: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest crawl of each comment; a late-arriving older crawl never overwrites it.

    The table deduplicates across batches with the same rule used within a batch. The stream can
    therefore be stateless, which avoids a second copy of the whole archive in the state store.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_get_latest_crawls(batch_df), batch_id)

    crawls = comments.dropna(subset=["id"]).withColumn("n_versions", F.lit(1))
    return start_upsert_stream(table, crawls, interval, upsert_batch)


def _get_append_only_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    return KeyedTable(
        spark, path, schema, StructType.fromDDL(schema).names, merge_keys=()
    )


def join_early_replies(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Join posts to their first-hour replies, splitting skewed join keys across tasks."""
    delay = (F.col("time") - F.col("post_time")).alias("delay_seconds")
    return (
        lookup(replies, posts, "post_id")
        .select("post_id", "comment_id", "post_time", delay)
        .filter(F.col("delay_seconds").between(0, EARLY_REPLY_WINDOW_SECONDS))
    )


def start_early_replies(
    submissions: DataFrame,
    comments: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each comment made within an hour of its post to the matches table, exactly once.

    Either side of the join may arrive first, so the deduplicated ids and timestamps of both are
    stored in tables next to the matches. Each micro-batch scans these tables, but shuffles only
    the rows for threads in that batch.
    """

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession

        def append_new_rows(name: str, schema: str) -> tuple[DataFrame, DataFrame]:
            table = _get_append_only_table(spark, f"{output_dir}/{name}", schema)
            existing = table.read(before=batch_id)
            incoming = deduped_batch.select(table.keys).dropna()
            possible_duplicates = bloom_prefilter(existing, incoming, table.keys)
            table.upsert(
                incoming.join(possible_duplicates, table.keys, "left_anti"), batch_id
            )
            return existing, table.written_in(batch_id)

        with scratch_scope(spark):
            deduped_batch = materialize(batch_df.distinct())
            old_posts, new_posts = append_new_rows("posts", _POST_SCHEMA)
            old_replies, new_replies = append_new_rows("replies", _REPLY_SCHEMA)
            candidate_posts = new_posts.unionByName(
                bloom_prefilter(old_posts, new_replies, "post_id")
            )
            candidate_replies = bloom_prefilter(old_replies, new_posts, "post_id")
            new_matches = join_early_replies(candidate_posts, new_replies).union(
                join_early_replies(new_posts, candidate_replies)
            )
            matches_table.upsert(new_matches, batch_id)

    posts = submissions.select(
        F.col("id").alias("post_id"), created_seconds().alias("post_time")
    )
    replies = comments.select(
        post_id_of(F.col("link_id")).alias("post_id"),
        F.col("id").alias("comment_id"),
        created_seconds().alias("time"),
    )
    events = posts.dropna().unionByName(replies.dropna(), allowMissingColumns=True)
    matches_table = _get_append_only_table(
        comments.sparkSession, f"{output_dir}/matches", _EARLY_REPLY_SCHEMA
    )
    return start_upsert_stream(matches_table, events, interval, join_batch)


def read_early_replies(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the matches that `start_early_replies` has committed so far."""
    return _get_append_only_table(
        spark, f"{output_dir}/matches", _EARLY_REPLY_SCHEMA
    ).read()


def get_busy_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `start_busy_windows`; ``window_start`` is in epoch seconds."""
    schema = (
        "subreddit string, window_start bigint, n_comments bigint, top_score bigint"
    )
    return KeyedTable(spark, path, schema, ["subreddit", "window_start"])


def start_busy_windows(
    comments: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Detect one-hour sliding event-time windows where a subreddit reaches `MIN_BURST_COMMENTS`."""
    bursts = (
        comments.dropna(subset=["subreddit"])
        .select(
            "subreddit", "score", F.timestamp_seconds(created_seconds()).alias("time")
        )
        .groupBy("subreddit", F.window("time", BURST_LENGTH, BURST_STEP))
        .agg(F.count("*").alias("n_comments"), F.max("score").alias("top_score"))
        .filter(F.col("n_comments") >= MIN_BURST_COMMENTS)
        .withColumn("window_start", F.unix_seconds("window.start"))
    )
    return start_upsert_stream(table, bursts, interval)


def run_stream_latest_comments(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream all crawls and return the latest version of each comment."""
    table = get_latest_comments_table(spark, store or create_scratch_dir(spark))
    start_latest_comments(
        TableReader(spark, data_dir).comment_stream, table
    ).awaitTermination()
    return table.read().select("id", *_DEDUP_ORDER_COLUMNS, "n_versions")


def run_stream_early_replies(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream both archives and return the comments made within an hour of their post."""
    reader = TableReader(spark, data_dir)
    output_dir = store or create_scratch_dir(spark)
    start_early_replies(
        reader.submission_stream, reader.comment_stream, output_dir
    ).awaitTermination()
    return read_early_replies(spark, output_dir)


def run_stream_busy_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the comments and return each subreddit's high-activity windows."""
    table = get_busy_windows_table(spark, store or create_scratch_dir(spark))
    start_busy_windows(
        TableReader(spark, data_dir).comment_stream, table
    ).awaitTermination()
    return table.read()
