"""Item-based collaborative filtering to predict which communities each author will join next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.text import has_author
from releasewake.operators.graphs import symmetrize_edges, join_edge_endpoints
from releasewake.operators.joins import lookup
from releasewake.operators.ordering import sum_before, tie_band, top_per_group
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

N_RECOMMENDATIONS = 5
FIRST_HOLDOUT_YEAR = 2022

LINK_SPAN = 10
N_NEIGHBOURS = 10
MIN_SHARED_AUTHORS = 2


def community_recommendations(
    comments: DataFrame,
    k: int = N_RECOMMENDATIONS,
    first_holdout_year: int = FIRST_HOLDOUT_YEAR,
    link_span: int = LINK_SPAN,
    n_neighbours: int = N_NEIGHBOURS,
) -> DataFrame:
    """Recommend the top ``k`` communities that each author has not commented in yet.

    Uses an item-based nearest-neighbour model trained on the years before ``first_holdout_year``.
    Two communities are similar if many authors joined one soon after the other. Each of an author's
    communities votes for its neighbours, weighted by the share of its members who link the two.
    Popularity ranks the remaining communities and breaks ties, so an author gets fewer than ``k``
    recommendations only if no candidates remain.

    Args:
        link_span: Number of subsequently joined communities to pair with each of an author's
            communities. All memberships are used, and the cost is linear in their number.
        n_neighbours: Number of nearest neighbours that each community votes for.
    """
    joined_in = F.min(F.col("year").cast("long") * 12 + F.zeroifnull("month")).alias(
        "joined_in"
    )
    first_activity = materialize(
        comments.filter(has_author() & (F.col("year") < first_holdout_year))
        .dropna(subset=["subreddit"])
        .groupBy("subreddit", "author")
        .agg(joined_in)
    )
    members = first_activity.drop("joined_in")
    popularity = materialize(_rank_by_popularity(members))
    seen_ranks = materialize(
        lookup(members, popularity, "subreddit").select("author", "place")
    )
    neighbours = _neighbour_votes(
        _links(first_activity, link_span), popularity, n_neighbours
    )
    votes = lookup(members, materialize(neighbours), "subreddit")
    scores = (
        votes.unionByName(_popular_candidates(seen_ranks, k), allowMissingColumns=True)
        .unionByName(
            seen_ranks.withColumn("is_member", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("author", "place")
        .agg(F.sum("vote").alias("score"), F.max("is_member").alias("is_member"))
        .filter(F.col("is_member").isNull())
    )
    top_k = materialize(
        top_per_group(scores, ["author"], [F.desc("score"), "place"], k)
    )
    return lookup(top_k, popularity, "place").select("author", "position", "subreddit")


def _rank_by_popularity(members: DataFrame) -> DataFrame:
    """Assign each community a unique 0-based rank, ``place``, by descending ``n_authors``."""
    author_counts = members.groupBy("subreddit").agg(F.count("*").alias("n_authors"))
    band = tie_band(-F.col("n_authors"), "subreddit")
    return sum_before(author_counts, [], [band, "subreddit"], F.lit(1), "place", band)


def _links(first_activity: DataFrame, span: int) -> DataFrame:
    """Count authors (``n_shared``) who joined ``src`` and ``dst`` at most ``span`` steps apart."""
    band = tie_band(F.col("joined_in"), "subreddit")
    order_by = [band, "subreddit"]
    history = materialize(
        sum_before(first_activity, ["author"], order_by, F.lit(1), "step", band)
    )
    next_steps = F.explode(F.sequence(F.col("step") + 1, F.col("step") + span)).alias(
        "step"
    )
    endpoints = F.least("earlier", "subreddit"), F.greatest("earlier", "subreddit")
    return (
        history.select("author", F.col("subreddit").alias("earlier"), next_steps)
        .join(history, ["author", "step"])
        .groupBy(*endpoints)
        .count()
        .toDF("src", "dst", "n_shared")
        .filter(F.col("n_shared") >= MIN_SHARED_AUTHORS)
    )


def _neighbour_votes(
    edges: DataFrame, popularity: DataFrame, n_neighbours: int
) -> DataFrame:
    """Compute each community's ``vote`` per neighbour, in integer millionths so sums are exact."""
    order_by = [F.desc("n_shared"), "dst"]
    nearest = materialize(
        top_per_group(symmetrize_edges(edges), ["src"], order_by, n_neighbours)
    )
    vote = F.floor(F.col("n_shared") / F.col("source.n_authors") * 1_000_000)
    return join_edge_endpoints(
        nearest, popularity.withColumnRenamed("subreddit", "node")
    ).select(F.col("src").alias("subreddit"), "target.place", vote.alias("vote"))


def _popular_candidates(seen_ranks: DataFrame, k: int) -> DataFrame:
    """Generate candidate ranks that cover each author's ``k`` most popular unseen communities.

    These are in the top ``k`` or within ``k`` ranks after a community the author has joined. For
    an author in n communities, all of them are in the top n + k.
    """
    rank = F.col("place")
    seen_counts = seen_ranks.groupBy("author").count()
    top_seen = lookup(seen_ranks, seen_counts, "author").filter(
        rank < F.col("count") + k
    )
    range_starts = seen_counts.withColumn("place", F.lit(-1)).unionByName(top_seen)
    return range_starts.select(
        "author", F.explode(F.sequence(rank + 1, rank + k)).alias("place")
    )


def run_community_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five communities that each author is most likely to join from 2022 on."""
    return community_recommendations(TableReader(spark, data_dir).comments)
