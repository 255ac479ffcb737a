"""Comment text analyses: rising terms after a release and cross-community mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import is_before_release
from releasewake.functions.text import fold_ascii, extract_subreddit_mentions, terms
from releasewake.operators.activity import monthly_counts, period_counts
from releasewake.operators.ordering import top_per_group
from releasewake.operators.releases import release_months
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

N_RISING_TERMS = 10
MIN_TERM_COMMENTS = 5

# Sentinel term added to every comment to get total comment counts. Real terms are never empty.
_ALL_TERMS_KEY = ""


def rising_terms(
    comments: DataFrame, releases: DataFrame, k: int = N_RISING_TERMS
) -> DataFrame:
    """Return the ``k`` terms whose comment count grew most after each community's release.

    ``lift`` is that growth relative to the growth in the community's total comments, with add-one
    smoothing on every count. Only communities with comments in both periods are included.
    """
    comment_terms = F.array_append(
        F.array_distinct(terms(F.col("body"))), _ALL_TERMS_KEY
    )
    is_total = F.col("term") == _ALL_TERMS_KEY
    period_flags = {"n_before": is_before_release(), "n_after": ~is_before_release()}
    counts = materialize(
        period_counts(comments, releases, term=F.explode(comment_terms))
        .groupBy("subreddit", "term")
        .agg(
            *(
                F.sum(F.col("n_rows") * flag.cast("int")).alias(name)
                for name, flag in period_flags.items()
            )
        )
        .filter(is_total | (F.col("n_before") + F.col("n_after") >= MIN_TERM_COMMENTS))
    )
    term_counts = counts.filter(~is_total)
    totals = (
        counts.filter(is_total & (F.least(*period_flags) > 0))
        .select("subreddit", *period_flags)
        .toDF("subreddit", "all_before", "all_after")
    )
    growth = (F.col("n_after") + 1) / (F.col("n_before") + 1)
    lift = growth * (F.col("all_before") + 1) / (F.col("all_after") + 1)
    return (
        top_per_group(term_counts, ["subreddit"], [growth.desc(), "term"], k)
        .join(totals, "subreddit")
        .select(
            "subreddit", "position", "term", "n_before", "n_after", lift.alias("lift")
        )
    )


def community_mentions(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Count mentions of each tracked community in other communities, by month relative to release.

    Mentions are extracted from each comment and then joined on name, so the cost per comment
    doesn't depend on how many communities are tracked. Matching is ASCII case-insensitive.
    """
    body = F.col("body")
    mentions = (
        comments.filter(body.contains("r/") | body.contains("R/"))
        .withColumn("named", F.explode(extract_subreddit_mentions(body)))
        .filter(F.col("named") != fold_ascii(F.col("subreddit")))
    )
    tracked = release_months(releases).withColumn(
        "named", fold_ascii(F.col("subreddit"))
    )
    offset = (F.col("month_index") - F.col("release_index")).cast("int")
    return (
        monthly_counts(mentions, ["named", "subreddit"])
        .groupBy("named", "month_index")
        .agg(F.sum("n_rows").alias("n_comments"), F.count("*").alias("n_sources"))
        .join(tracked, "named")
        .select("subreddit", offset.alias("month_offset"), "n_comments", "n_sources")
    )


def run_rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten terms whose usage grew most after each community's release."""
    tables = TableReader(spark, data_dir)
    return rising_terms(tables.comments, tables.releases)


def run_community_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly mentions of each tracked community around its release."""
    tables = TableReader(spark, data_dir)
    return community_mentions(tables.comments, tables.releases)
