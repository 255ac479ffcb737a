"""PageRank and k-core analysis of the author reply network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.text import comment_id_of, has_author
from releasewake.operators.filters import with_period
from releasewake.operators.graphs import k_core, page_rank
from releasewake.operators.joins import lookup
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

CORE_DEGREE = 3
NETWORK_KEYS = ["subreddit", "period"]


def replies_between_authors(comments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per crawled reply from ``src`` to another author ``dst``'s ``parent`` comment.

    ``keys`` are additional join keys on which the reply and its parent must match.
    """
    authored = comments.filter(has_author())
    parents = authored.select(
        *keys, F.col("id").alias("parent"), F.col("author").alias("dst")
    )
    children = authored.select(
        *keys,
        comment_id_of(F.col("parent_id")).alias("parent"),
        F.col("author").alias("src")
    )
    replies = lookup(children.dropna(), parents.distinct(), [*keys, "parent"])
    return replies.filter(F.col("src") != F.col("dst"))


def build_reply_edges(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Build undirected edges per community and period, weighted by distinct comments replied to."""
    records = comments.select("subreddit", "year", "month", "id", "parent_id", "author")
    tracked = materialize(
        with_period(records, releases).select(
            *NETWORK_KEYS, "id", "parent_id", "author"
        )
    )
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return (
        replies_between_authors(tracked, NETWORK_KEYS)
        .groupBy(*NETWORK_KEYS, *endpoints)
        .agg(F.count_distinct("parent").alias("weight"))
    )


def author_influence(comments: DataFrame) -> DataFrame:
    """Compute author PageRank over 20 iterations, with edges from replier to parent author."""
    ranks = page_rank(replies_between_authors(comments).select("src", "dst").distinct())
    return ranks.withColumnsRenamed({"node": "author", "rank": "influence"})


def reply_network_cores(
    comments: DataFrame, releases: DataFrame, k: int = CORE_DEGREE
) -> DataFrame:
    """Count the authors and edges in each reply network and its k-core (minimum degree ``k``)."""
    return (
        k_core(build_reply_edges(comments, releases).drop("weight"), NETWORK_KEYS, k)
        .groupBy(NETWORK_KEYS)
        .agg(
            F.count("*").alias("n_authors"),
            F.floor(F.sum("degree") / 2).alias("n_ties"),
            F.count("core_degree").alias("core_authors"),
            F.floor(F.zeroifnull(F.sum("core_degree")) / 2).alias("core_ties"),
        )
    )


def run_author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by PageRank in the reply network."""
    return author_influence(TableReader(spark, data_dir).comments)


def run_reply_network_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core size of each community's reply network before and after its release."""
    tables = TableReader(spark, data_dir)
    return reply_network_cores(tables.comments, tables.releases)
