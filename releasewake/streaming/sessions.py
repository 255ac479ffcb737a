"""Incremental sessionization of comments by subreddit and author.

Spark's built-in session windows either drop late rows or rewrite all sessions in every
micro-batch. Since sessions can be merged in any order, each micro-batch here writes only the
sessions for its own comments, and the table merges them with existing ones within the session gap.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from releasewake.functions.dates import created_seconds
from releasewake.functions.text import has_author
from releasewake.sources.keyed_table import KeyedTable
from releasewake.sources.scratch import create_scratch_dir
from releasewake.sources.tables import TableReader
from releasewake.streaming.runner import start_upsert_stream

SESSION_GAP_SECONDS = 1_800

_SESSION_KEYS = ["subreddit", "author"]


def get_author_sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `start_author_sessions`; timestamps are in epoch seconds."""
    schema = "subreddit string, author string, first_time long, last_time long, n_comments long"
    keys = [*_SESSION_KEYS, "first_time"]
    return KeyedTable(
        spark, path, schema, keys, combine=_merge_intervals, merge_keys=_SESSION_KEYS
    )


def start_author_sessions(
    comments: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Sessionize comments with a maximum 30-minute gap; a late comment may merge two sessions."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_merge_intervals(_preaggregate_intervals(batch_df)), batch_id)

    events = (
        comments.filter(has_author())
        .select(*_SESSION_KEYS, created_seconds().alias("time"))
        .dropna()
    )
    return start_upsert_stream(table, events, interval, upsert_batch)


def _preaggregate_intervals(comments: DataFrame) -> DataFrame:
    """Aggregate comments into one interval per session key and 30-minute tumbling window.

    Comments in the same group always share a session. Partial aggregation runs before the shuffle,
    so even a bot produces at most 48 intervals per subreddit and day to sort.
    """
    return comments.groupBy(
        *_SESSION_KEYS, F.floor(F.col("time") / SESSION_GAP_SECONDS)
    ).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count("*").alias("n_comments"),
    )


def _merge_intervals(spans: DataFrame) -> DataFrame:
    """Merge intervals with the same session key that overlap or fall within the session gap."""
    window = Window.partitionBy(_SESSION_KEYS).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("first_time") - prev_max_end > SESSION_GAP_SECONDS, F.lit(True)
    )
    return (
        spans.withColumn("opening", F.when(is_new_session, F.col("first_time")))
        .withColumn("first_time", F.max("opening").over(window))
        .groupBy(*_SESSION_KEYS, "first_time")
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("n_comments").alias("n_comments"),
        )
    )


def run_stream_author_sessions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the comments and return each author's sessions per subreddit."""
    table = get_author_sessions_table(spark, store or create_scratch_dir(spark))
    start_author_sessions(
        TableReader(spark, data_dir).comment_stream, table
    ).awaitTermination()
    return table.read()
