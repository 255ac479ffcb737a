"""Author clusters (circles) detected by label propagation, and how they change after a release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import PERIODS
from releasewake.operators.graphs import propagate_labels, join_edge_endpoints
from releasewake.operators.joins import lookup
from releasewake.plans.networks.authors import NETWORK_KEYS, build_reply_edges
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

MIN_CIRCLE_SIZE = 3
# Internal edges must account for more than this share of a circle's total weighted degree.
MIN_COHESION = 0.5
# Minimum overlap coefficient (shared members / smaller size) to match circles across periods.
MIN_CARRY_OVER = 0.2


def circle_members(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Assign authors to circles in each community's reply network, before and after its release.

    Returns ``subreddit, period, author`` with the ``circle`` id (its minimum author name) and
    the circle's ``n_authors`` and ``cohesion``.
    """
    edges = materialize(build_reply_edges(comments, releases))
    labels = materialize(propagate_labels(edges, NETWORK_KEYS))
    internal_weight = F.when(
        F.col("source.label") == F.col("target.label"), F.col("weight")
    )
    cohesion_scores = (
        join_edge_endpoints(edges, labels, NETWORK_KEYS)
        .withColumn("label", F.explode(F.array("source.label", "target.label")))
        .groupBy(*NETWORK_KEYS, "label")
        .agg((F.sum(internal_weight) / F.sum("weight")).alias("cohesion"))
    )
    circles = materialize(
        labels.groupBy(*NETWORK_KEYS, "label")
        .agg(F.min("node").alias("circle"), F.count("*").alias("n_authors"))
        .join(cohesion_scores, [*NETWORK_KEYS, "label"])
        .filter(
            (F.col("n_authors") >= MIN_CIRCLE_SIZE) & (F.col("cohesion") > MIN_COHESION)
        )
    )
    members = lookup(labels, circles, [*NETWORK_KEYS, "label"])
    return members.withColumnRenamed("node", "author").drop("label")


def author_circles(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Match circles across a release, returning one row per matched pair or unmatched circle.

    Each row has the size and cohesion of both circles, and ``n_shared`` counts common members.
    ``change`` is ``continued`` (one-to-one), ``split`` (one-to-many), ``merged`` (many-to-one),
    ``regrouped`` (split and merged), ``dissolved`` (no successor) or ``formed`` (no predecessor).
    """
    circle = F.struct("circle", "n_authors", "cohesion")
    period_circles = (
        F.max(F.when(F.col("period") == period, circle)).alias(period)
        for period in PERIODS
    )
    transitions = materialize(
        circle_members(comments, releases)
        .groupBy("subreddit", "author")
        .agg(*period_circles)
        .groupBy("subreddit", *PERIODS)
        .agg(F.count("*").alias("n_shared"))
    )
    overlap = F.col("n_shared") / F.least("before.n_authors", "after.n_authors")
    is_match = (
        F.isnotnull("before") & F.isnotnull("after") & (overlap >= MIN_CARRY_OVER)
    )
    before_circles, after_circles = (
        transitions.dropna(subset=[period])
        .groupBy("subreddit", period)
        .agg(F.count_if(is_match).alias(f"{period}_links"))
        for period in PERIODS
    )
    matches = transitions.filter(is_match)
    circle_pairs = (
        lookup(matches, before_circles, ["subreddit", "before"])
        .transform(lookup, after_circles, ["subreddit", "after"], skewed_like=matches)
        .unionByName(
            before_circles.filter(F.col("before_links") == 0), allowMissingColumns=True
        )
        .unionByName(
            after_circles.filter(F.col("after_links") == 0), allowMissingColumns=True
        )
    )

    is_split = F.col("before_links") > 1
    is_merge = F.col("after_links") > 1
    change = (
        F.when(F.col("after").isNull(), "dissolved")
        .when(F.col("before").isNull(), "formed")
        .when(is_split & is_merge, "regrouped")
        .when(is_split, "split")
        .when(is_merge, "merged")
        .otherwise("continued")
    )
    return circle_pairs.select(
        "subreddit",
        *(
            F.col(period)[field].alias(f"{field}_{period}")
            for field in ("circle", "n_authors", "cohesion")
            for period in PERIODS
        ),
        F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
        change.alias("change"),
    )


def run_author_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how author circles merge, split, dissolve and form after each release."""
    tables = TableReader(spark, data_dir)
    return author_circles(tables.comments, tables.releases)
