"""Approximate author statistics using mergeable sketches to avoid shuffling every author name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewake.functions.dates import month_of, year_of
from releasewake.functions.text import has_author
from releasewake.operators.activity import monthly_counts
from releasewake.sources.tables import TableReader

TRAILING_MONTHS = 12
# A sketch retains 2**13 hashes. It is exact up to that cardinality and has a standard error of
# 1.1% above it.
_LOG2_SKETCH_SIZE = 13

# A cutoff midway between 0.1% and 0.2% reports every author above 0.2% and none below 0.1%.
HEAVY_SHARE = 0.0015
# A sketch with this many counters overestimates by at most 0.03% of the row count.
_N_COUNTERS = 10_000
_N_PARTIAL_SKETCHES = 256


def approx_active_authors(comments: DataFrame) -> DataFrame:
    """Estimate each community's distinct commenters per month and over the trailing year.

    A theta sketch retains the smallest hashes of its input, so duplicates and row order don't
    affect the estimate, and the trailing-year sketch is the union of the monthly sketches.
    """
    index = F.col("month_index")
    sketch = F.theta_sketch_agg(F.xxhash64("author"), _LOG2_SKETCH_SIZE).alias("sketch")
    trailing_window = (
        Window.partitionBy("subreddit")
        .orderBy(index)
        .rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    year_sketch = F.theta_union_agg("sketch", _LOG2_SKETCH_SIZE).over(trailing_window)
    return monthly_counts(comments.filter(has_author()), measures=[sketch]).select(
        "subreddit",
        year_of(index).alias("year"),
        month_of(index).alias("month"),
        F.col("n_rows").alias("n_comments"),
        F.theta_sketch_estimate("sketch").alias("month_authors"),
        F.theta_sketch_estimate(year_sketch).alias("trailing_authors"),
    )


def approx_heavy_authors(comments: DataFrame) -> DataFrame:
    """Find heavy hitters: accounts, often bots, with a large share of a year's comments.

    Includes every author with at least 0.2% of the year's comments and none with under 0.1%.
    ``n_comments`` is an estimate and ``year_comments`` is exact. The per-task frequent-items
    sketches are merged in two stages, so no single task receives one from every input partition.
    """
    n_counters = F.lit(_N_COUNTERS)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("author"), n_counters
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    top_authors = F.call_function("approx_top_k_estimate", F.col("sketch"), n_counters)
    return (
        comments.filter(has_author() & F.col("year").isNotNull())
        .select(
            "year",
            "author",
            (F.spark_partition_id() % _N_PARTIAL_SKETCHES).alias("part"),
        )
        .groupBy("year", "part")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy("year")
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("year_comments"))
        .select(
            "year", F.inline(top_authors).alias("author", "n_comments"), "year_comments"
        )
        .filter(F.col("n_comments") >= HEAVY_SHARE * F.col("year_comments"))
    )


def run_approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each community's distinct commenters per month and trailing year."""
    return approx_active_authors(TableReader(spark, data_dir).comments)


def run_approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-volume accounts that inflate each year's comment counts."""
    return approx_heavy_authors(TableReader(spark, data_dir).comments)
