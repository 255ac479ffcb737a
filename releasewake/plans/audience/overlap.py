"""Audience overlap between communities, excluding bots.

An account active in more than `MAX_COMMUNITIES` communities is treated as a bot and excluded from
all audiences. This also bounds the fan-out: an author links each of their communities to at most
49 others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.text import has_author
from releasewake.operators.graphs import (
    symmetrize_edges,
    connected_components,
    join_edge_endpoints,
)
from releasewake.operators.joins import lookup
from releasewake.operators.ordering import top_per_group
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

MAX_COMMUNITIES = 50

N_NEIGHBOURS = 10
MIN_SHARED_BY_NEIGHBOURS = 2

MIN_SHARED_IN_GROUP = 3
MIN_JACCARD_IN_GROUP = 0.1


def memberships(comments: DataFrame) -> DataFrame:
    """Return the distinct ``subreddit, author`` pairs of comments with a known author."""
    return (
        comments.filter(has_author()).select("subreddit", "author").dropna().distinct()
    )


def compute_audience_overlaps(
    members: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Compute audience sizes and pairwise overlaps from the output of `memberships`.

    Returns:
        ``subreddit, n_authors`` for every audience, and ``src, dst, n_shared`` with ``src < dst``
        for every pair with at least ``min_shared`` authors in common.
    """
    # Keeping one community more than the limit is enough to detect a bot.
    author_communities = materialize(
        top_per_group(members, ["author"], ["subreddit"], MAX_COMMUNITIES + 1)
        .groupBy("author")
        .agg(F.sort_array(F.collect_list("subreddit")).alias("joined"))
        .filter(F.size("joined") <= MAX_COMMUNITIES)
        .select("joined")
    )
    sizes = materialize(
        author_communities.select(F.explode("joined").alias("subreddit"))
        .groupBy("subreddit")
        .agg(F.count("*").alias("n_authors"))
    )
    dst_communities = F.slice("joined", F.col("i") + 2, MAX_COMMUNITIES)
    pairs = materialize(
        author_communities.select("joined", F.posexplode("joined").alias("i", "src"))
        .select("src", F.explode(dst_communities).alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= min_shared)
    )
    return sizes, pairs


def _with_jaccard(sizes: DataFrame, pairs: DataFrame) -> DataFrame:
    union_size = (
        F.col("source.n_authors") + F.col("target.n_authors") - F.col("n_shared")
    )
    with_sizes = join_edge_endpoints(
        pairs, sizes.withColumnRenamed("subreddit", "node")
    )
    return with_sizes.select(
        *pairs.columns, (F.col("n_shared") / union_size).alias("jaccard")
    )


def audience_overlap(comments: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """Return each community's ``k`` nearest neighbours by Jaccard similarity of audiences."""
    pairs = _with_jaccard(
        *compute_audience_overlaps(memberships(comments), MIN_SHARED_BY_NEIGHBOURS)
    )
    neighbours = symmetrize_edges(pairs).withColumnsRenamed(
        {"src": "subreddit", "dst": "neighbour"}
    )
    nearest = top_per_group(
        neighbours, ["subreddit"], [F.desc("jaccard"), "neighbour"], k
    )
    return nearest.select("subreddit", "neighbour", "position", "n_shared", "jaccard")


def community_groups(comments: DataFrame) -> DataFrame:
    """Group communities into connected components of the audience overlap graph.

    Each group is named after its first member in sort order. Statistical tests on communities in
    the same group are not independent.
    """
    sizes, pairs = compute_audience_overlaps(memberships(comments), MIN_SHARED_IN_GROUP)
    edges = _with_jaccard(sizes, pairs).filter(F.col("jaccard") >= MIN_JACCARD_IN_GROUP)
    components = connected_components(edges).toDF("subreddit", "group_name")
    group_sizes = components.groupBy("group_name").agg(
        (F.count("*") + 1).alias("group_size")
    )
    group_assignments = sizes.join(components, "subreddit", "left").withColumn(
        "group_name", F.coalesce("group_name", "subreddit")
    )
    return (
        lookup(group_assignments, group_sizes, "group_name", "left")
        .select("subreddit", "n_authors", "group_name", "group_size")
        .fillna(1, ["group_size"])
    )


def run_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each community's ten nearest neighbours by audience overlap."""
    return audience_overlap(TableReader(spark, data_dir).comments)


def run_community_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of communities connected by shared commenters."""
    return community_groups(TableReader(spark, data_dir).comments)
