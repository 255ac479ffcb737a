"""Monthly activity counts, the input to most analyses of the archives.

Rows are aggregated before any join. Spark's partial aggregation reduces a subreddit of any size to
one row per month in each input partition before the shuffle, so downstream work per subreddit is
bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.functions.dates import has_year_and_month, month_index, period_of
from releasewake.operators.joins import lookup, prefilter_by_broadcast, bloom_prefilter
from releasewake.operators.releases import release_months
from releasewake.sources.schemas import SOURCES
from releasewake.sources.scratch import Checkpoint


def union_sources(
    submissions: DataFrame, comments: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union the given columns of submissions and comments, tagging each row with its ``source``."""
    posts = submissions.select(F.lit("submissions").alias("source"), *columns)
    return posts.unionByName(
        comments.select(F.lit("comments").alias("source"), *columns)
    )


def explode_sources() -> Column:
    """Explode each row into one row per ``source``."""
    return F.explode(F.lit(list(SOURCES))).alias("source")


def counts_by_source() -> list[Column]:
    """Return the ``n_posts`` and ``n_comments`` aggregates for the output of `union_sources`."""
    return [
        F.count_if(F.col("source") == "submissions").alias("n_posts"),
        F.count_if(F.col("source") == "comments").alias("n_comments"),
    ]


def monthly_counts(
    df: DataFrame,
    keys: Sequence[str] = ("subreddit",),
    measures: Sequence[Column] = (),
    needed_for: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``n_rows`` and any additional measures by key and ``month_index``.

    Rows with a null key, year or month are dropped, and months with no rows are omitted.

    Args:
        needed_for: Subreddits the result will be joined to. Others may be filtered out early.
    """
    if needed_for is not None:
        df = prefilter_by_broadcast(df, needed_for, "subreddit")
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return (
        df.filter(has_year_and_month())
        .groupBy(*keys, month_index().alias("month_index"))
        .agg(F.count("*").alias("n_rows"), *measures)
    )


def monthly_counts_by_source(
    submissions: DataFrame, comments: DataFrame, needed_for: DataFrame | None = None
) -> DataFrame:
    """Compute `monthly_counts` of submissions and comments by ``subreddit`` and ``source``."""
    activity = union_sources(submissions, comments, "subreddit", "year", "month")
    return monthly_counts(activity, ["subreddit", "source"], needed_for=needed_for)


def relative_to_release(monthly: DataFrame, releases: DataFrame) -> DataFrame:
    """Filter monthly rows to tracked subreddits and add ``month_offset`` and ``period``."""
    return monthly.join(release_months(releases), "subreddit").withColumns(
        {
            "month_offset": F.col("month_index") - F.col("release_index"),
            "period": period_of(F.col("month_index")),
        }
    )


def period_counts(
    df: DataFrame, releases: DataFrame, **dimensions: Column
) -> DataFrame:
    """Compute ``n_rows`` by tracked subreddit, ``period`` and the given dimensions.

    Rows with a null dimension are dropped. Rows are always aggregated by month before the join,
    regardless of the number of releases.
    """
    months = release_months(releases)
    dimension_columns = (column.alias(name) for name, column in dimensions.items())
    prefiltered = bloom_prefilter(df, releases, "subreddit").select(
        "subreddit", "year", "month", *dimension_columns
    )
    monthly = monthly_counts(prefiltered, ["subreddit", *dimensions])
    return (
        lookup(monthly, months, "subreddit", count_keys=False)
        .groupBy(
            "subreddit", period_of(F.col("month_index")).alias("period"), *dimensions
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def counts_at_offsets(offset: Column, offsets: range) -> Column:
    """Aggregate monthly rows into an array of ``n_rows`` per offset, with 0 for missing months."""
    return F.array(
        *(F.sum(F.when(offset == k, F.col("n_rows")).otherwise(0)) for k in offsets)
    )


def aligned_counts(
    monthly: DataFrame,
    anchors: DataFrame,
    offsets: range,
    keys: Sequence[str] = ("subreddit",),
) -> DataFrame:
    """Add a ``counts`` array to each anchor for the given offsets from its ``release_index``.

    ``anchors`` must have one row per key. All anchors are kept, including those with no activity.
    """
    offset = F.col("month_index") - F.col("release_index")
    return (
        anchors.join(monthly, list(keys), "left")
        .groupBy(*anchors.columns)
        .agg(counts_at_offsets(offset, offsets).alias("counts"))
    )


def array_sum(values: Column) -> Column:
    """Sum an array of counts."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def archive_months(df: DataFrame, keys: Sequence[str] = ("subreddit",)) -> Checkpoint:
    """Checkpoint monthly counts and record the earliest and latest month.

    Counts every row that has a year and month. Unlike `monthly_counts`, null keys are included.
    """
    grouped = df.filter(has_year_and_month()).groupBy(
        *keys, month_index().alias("month_index")
    )
    counts = grouped.agg(F.count("*").alias("n_rows"))
    return Checkpoint(
        counts, earliest=F.min("month_index"), latest=F.max("month_index")
    )


def is_covered(archive: Checkpoint, offsets: range) -> Column:
    """Check whether the offsets from ``release_index`` fall within the `archive_months` range."""
    first_month, last_month = (F.col("release_index") + offsets[i] for i in (0, -1))
    return (first_month >= archive.totals["earliest"]) & (
        last_month <= archive.totals["latest"]
    )


def covered_series(df: DataFrame, releases: DataFrame, offsets: range) -> DataFrame:
    """Return `aligned_counts` for releases whose offsets are all covered by the archive."""
    archive = archive_months(df)
    anchors = release_months(releases).filter(is_covered(archive, offsets))
    return aligned_counts(archive.rows, anchors, offsets)
