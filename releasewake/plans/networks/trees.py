"""Depth and subtree size metrics for comment reply trees of arbitrary depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.text import POST_PREFIX, comment_id_of
from releasewake.operators.forests import node_depths, subtree_sizes
from releasewake.sources.tables import TableReader


def _build_reply_forest(comments: DataFrame) -> DataFrame:
    """Build one node per comment id, using the minimum ``parent_id`` if duplicates conflict."""
    parent_id = F.min("parent_id")
    return (
        comments.dropna(subset=["id"])
        .groupBy("id")
        .agg(
            comment_id_of(parent_id).alias("parent"),
            parent_id.startswith(POST_PREFIX).alias("answers_post"),
        )
    )


def reply_depths(comments: DataFrame) -> DataFrame:
    """Return each comment's root comment and its ``depth`` below that root.

    ``status`` is ``rooted`` if the root replies to a post and ``broken`` if the root's parent is
    missing. It is ``cycle`` if the parent chain loops, in which case root and depth are null.
    """
    status = (
        F.when(F.col("root").isNull(), "cycle")
        .when(F.col("root.answers_post"), "rooted")
        .otherwise("broken")
    )
    return node_depths(_build_reply_forest(comments)).select(
        "id",
        F.col("root.id").alias("top_id"),
        F.col("depth").cast("int"),
        status.alias("status"),
    )


def reply_cascade_sizes(comments: DataFrame) -> DataFrame:
    """Return the child count, descendant count and subtree height of each comment with replies."""
    return subtree_sizes(_build_reply_forest(comments)).withColumn(
        "height", F.col("height").cast("int")
    )


def run_reply_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's depth and root, and whether its parent chain reaches a post."""
    return reply_depths(TableReader(spark, data_dir).comments)


def run_reply_cascade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the reply subtree under each comment."""
    return reply_cascade_sizes(TableReader(spark, data_dir).comments)
