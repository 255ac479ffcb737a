"""Data quality reports on the archives, to review before relying on a study's results."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from releasewake.functions.dates import first_day_of
from releasewake.functions.text import DELETED, REMOVED, fold_ascii, post_id_of
from releasewake.operators.activity import (
    counts_by_source,
    monthly_counts_by_source,
    relative_to_release,
    union_sources,
)
from releasewake.operators.releases import community_names
from releasewake.sources.schemas import PARTITION_COLUMNS, STRING
from releasewake.sources.tables import TableReader

UNKNOWN_YEAR = -1


def _column_profile(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == STRING:
        n_empty = F.count_if(value == "")
        n_erased = F.count_if(value.isin(DELETED, REMOVED))
        max_length = F.max(F.length(value))
    else:
        n_empty = n_erased = F.lit(0).cast("long")
        max_length = F.lit(None).cast("int")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count(value)).alias("n_null"),
        n_empty.alias("n_empty"),
        n_erased.alias("n_erased"),
        max_length.alias("max_length"),
    )


def archive_column_profile(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, empty and deleted/removed values per column and year, in one scan per archive."""

    def profile_source(source: str) -> DataFrame:
        df = archives[source]
        profiles = [
            _column_profile(f) for f in df.schema if f.name not in PARTITION_COLUMNS
        ]
        return (
            df.groupBy(F.coalesce("year", F.lit(UNKNOWN_YEAR)).alias("year"))
            .agg(F.array(*profiles).alias("profiles"))
            .select(F.lit(source).alias("source"), "year", F.inline_outer("profiles"))
        )

    return reduce(DataFrame.unionByName, map(profile_source, archives))


def comment_count_reconciliation(
    submissions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Reconcile each post's ``declared`` comment count with the distinct comments ``found``.

    ``status`` is ``no_post``, ``undeclared``, ``match``, ``fewer`` or ``more``. The inputs are
    unioned and aggregated rather than joined, so large threads are pre-aggregated before shuffling.
    """
    posts = submissions.select(
        F.col("id").alias("post_id"), "num_comments", F.lit(True).alias("is_post")
    )
    distinct_comments = (
        comments.select(post_id_of(F.col("link_id")).alias("post_id"), "id")
        .dropna()
        .distinct()
        .select("post_id", F.lit(False).alias("is_post"))
    )
    declared = F.col("declared")
    found = F.col("found")
    status = (
        F.when(~F.col("is_archived"), "no_post")
        .when(declared.isNull(), "undeclared")
        .when(found == declared, "match")
        .when(found < declared, "fewer")
        .otherwise("more")
    )
    return (
        posts.dropna(subset=["post_id"])
        .unionByName(distinct_comments, allowMissingColumns=True)
        .groupBy("post_id")
        .agg(
            F.max("is_post").alias("is_archived"),
            F.max("num_comments").alias("declared"),
            F.count_if(~F.col("is_post")).alias("found"),
        )
        .select("post_id", declared, found, status.alias("status"))
    )


def community_name_variants(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Find archive names that differ from a tracked name only in ASCII case or surrounding spaces.

    Exact matching misses the rows of these variants; ``n_exact`` counts the rows that do match.
    """
    normalized_name = fold_ascii(F.trim("subreddit")).alias("folded")
    variant_counts = (
        union_sources(submissions, comments, "subreddit")
        .groupBy("subreddit")
        .agg(*counts_by_source())
        .select(
            normalized_name,
            F.col("subreddit").alias("variant"),
            "n_posts",
            "n_comments",
        )
    )
    is_exact = F.col("variant") == F.col("subreddit")
    exact_count = F.when(is_exact, F.col("n_posts") + F.col("n_comments")).otherwise(0)
    return (
        community_names(releases)
        .select("subreddit", normalized_name)
        .join(variant_counts, "folded")
        .withColumn(
            "n_exact",
            F.sum(exact_count).over(Window.partitionBy("folded", "subreddit")),
        )
        .filter(~is_exact)
        .drop("folded")
    )


def activity_gaps(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Find the gaps between active months, which the rank tests silently exclude.

    ``n_months`` is the gap length; ``n_before`` counts its months before the release month.
    """
    monthly_counts = monthly_counts_by_source(submissions, comments, releases)
    window = Window.partitionBy("subreddit", "source").orderBy("month_index")
    gap_start = F.col("month_index") + 1
    next_active_month = F.col("resumed")
    n_before = F.greatest(
        F.least(next_active_month, "release_index") - gap_start, F.lit(0)
    )
    return (
        relative_to_release(monthly_counts, releases)
        .withColumn("resumed", F.lead("month_index").over(window))
        .filter(next_active_month > gap_start)
        .select(
            "subreddit",
            "source",
            first_day_of(gap_start).alias("first_month"),
            first_day_of(next_active_month - 1).alias("last_month"),
            (next_active_month - gap_start).cast("int").alias("n_months"),
            n_before.cast("int").alias("n_before"),
        )
    )


def run_archive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each archive column by year."""
    return archive_column_profile(TableReader(spark, data_dir).archives)


def run_comment_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each post's declared comment count with its archived comments."""
    tables = TableReader(spark, data_dir)
    return comment_count_reconciliation(tables.submissions, tables.comments)


def run_community_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the activity missed by exact community name matching."""
    tables = TableReader(spark, data_dir)
    return community_name_variants(tables.submissions, tables.comments, tables.releases)


def run_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each tracked community's monthly activity."""
    tables = TableReader(spark, data_dir)
    return activity_gaps(tables.submissions, tables.comments, tables.releases)
