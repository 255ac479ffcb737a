"""Permutation tests and bootstrap intervals per community.

Spark aggregates each community to monthly counts or a histogram, and NumPy resamples those. Random
seeds are derived from the community name, so results are deterministic regardless of row order,
partitioning and task retries.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from releasewake.concurrency import spread
from releasewake.functions.dates import is_before_release
from releasewake.functions.distributions import snap_to_zero
from releasewake.operators.activity import (
    monthly_counts,
    period_counts,
    relative_to_release,
)
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

N_PERMUTATIONS = 2_000
N_BOOTSTRAP_SAMPLES = 2_000
MIN_BOOTSTRAP_POSTS = 5
INTERVAL_QUANTILES = (0.025, 0.975)

# Each histogram is split into at most _MAX_SLICES slices, made of ranges of _VALUES_PER_RUN values.
_MAX_SLICES = 256
_VALUES_PER_RUN = 1_024


def _seed_for(seed: int, *columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def _mean_shift(total: Column, size: Column) -> list[Column]:
    """Aggregate partial sums and counts into ``n_before``, ``n_after`` and ``mean_shift``."""
    n_before, n_after = (
        F.sum(F.when(in_period, size))
        for in_period in (is_before_release(), ~is_before_release())
    )
    sum_before, sum_after = (
        F.sum(F.when(in_period, total))
        for in_period in (is_before_release(), ~is_before_release())
    )
    shift = snap_to_zero(sum_after / n_after - sum_before / n_before)
    return [
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        shift.alias("mean_shift"),
    ]


def permutation_shift_test(
    comments: DataFrame,
    releases: DataFrame,
    n_permutations: int = N_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Run a one-sided permutation test for an increase in monthly comments after each release.

    ``p_value`` is the fraction of permutations whose post-release total is at least the observed
    total. The observed split counts as one permutation, so ``p_value`` is never 0.
    """

    @F.pandas_udf(DoubleType())
    def compute_p_value(
        before: pd.Series, after: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        p_values = []
        for pre_counts, post_counts, community_seed in zip(before, after, seeds):
            pooled = np.tile(
                np.concatenate([pre_counts, post_counts]), (n_permutations, 1)
            )
            draws = np.random.default_rng(community_seed).permuted(pooled, axis=1)[
                :, : len(post_counts)
            ]
            p_values.append(
                (1 + np.sum(draws.sum(axis=1) >= post_counts.sum()))
                / (1 + n_permutations)
            )
        return pd.Series(p_values, dtype="float64")

    def collect_counts(in_period: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(in_period, F.col("n_rows"))))

    return (
        relative_to_release(monthly_counts(comments, needed_for=releases), releases)
        .transform(spread, "subreddit")
        .groupBy("subreddit")
        .agg(
            *_mean_shift(F.col("n_rows"), F.lit(1)),
            collect_counts(is_before_release()).alias("before"),
            collect_counts(~is_before_release()).alias("after"),
        )
        .dropna(subset=["mean_shift"])
        .withColumn(
            "p_value", compute_p_value("before", "after", _seed_for(seed, "subreddit"))
        )
        .drop("before", "after")
    )


def bootstrap_shift_interval(
    submissions: DataFrame,
    releases: DataFrame,
    n_samples: int = N_BOOTSTRAP_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute a 95% percentile interval for each community's change in mean comments per post.

    Resampling with replacement is a multinomial draw from the sample's histogram, so the cost
    depends on the number of distinct values rather than the number of posts. Large histograms are
    resampled in slices: all slices of a sample use a shared seed to draw the same allocation of
    posts to slices, then each resamples its own allocation independently. This gives exactly the
    same distribution as resampling the full histogram.
    """

    @F.pandas_udf(ArrayType(DoubleType()))
    def resample_slices(slices: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_resample_slice(row, n_samples) for row in slices.itertuples()]
        )

    @F.pandas_udf(ArrayType(DoubleType()))
    def compute_interval(contributions: pd.Series) -> pd.Series:
        return contributions.map(
            lambda arrays: np.quantile(
                sum(arrays), INTERVAL_QUANTILES, method="inverted_cdf"
            )
        )

    histograms = period_counts(
        submissions, releases, num_comments=F.col("num_comments")
    )
    slice_struct = F.struct(
        F.col("histogram.num_comments").alias("levels"),
        F.col("histogram.n_rows").alias("frequencies"),
        "slice_sizes",
        "slice_number",
        F.when(is_before_release(), -1).otherwise(1).alias("sign"),
        _seed_for(seed, "subreddit", "period").alias("seed"),
    )
    return (
        _histogram_slices(histograms)
        .withColumn("means", resample_slices(slice_struct))
        .groupBy("subreddit")
        .agg(
            *_mean_shift(F.col("total"), F.col("size")),
            F.sort_array(F.collect_list("means")).alias("parts"),
        )
        .where(F.col("n_before") >= MIN_BOOTSTRAP_POSTS)
        .where(F.col("n_after") >= MIN_BOOTSTRAP_POSTS)
        .withColumn("bounds", compute_interval("parts"))
        .withColumn("shift_low", snap_to_zero(F.col("bounds")[0]))
        .withColumn("shift_high", snap_to_zero(F.col("bounds")[1]))
        .drop("parts", "bounds")
    )


def _histogram_slices(histograms: DataFrame) -> DataFrame:
    """Return one row per histogram slice, with the sizes of all slices in the same sample."""
    value = F.col("num_comments")
    slice_window = Window.partitionBy("subreddit", "period").orderBy("slice")
    sample_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_keys = ["subreddit", "period", "slice"]
    slices = materialize(
        histograms.withColumn(
            "slice", F.pmod(F.floor(value / _VALUES_PER_RUN), F.lit(_MAX_SLICES))
        )
        .groupBy(slice_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(value, "n_rows"))).alias("histogram"),
            F.sum("n_rows").alias("size"),
            F.sum(value.cast("double") * F.col("n_rows")).alias("total"),
        )
    )
    # Window over the sizes only, so a sample's histogram slices are not shuffled into one task.
    sizes = slices.select(
        *slice_keys,
        F.collect_list("size").over(sample_window).alias("slice_sizes"),
        (F.row_number().over(slice_window) - 1).alias("slice_number"),
    )
    return spread(slices, *slice_keys).join(sizes, slice_keys)


def _resample_slice(row: tuple, n_samples: int) -> np.ndarray:
    """Return one slice's signed contribution to the mean shift in each bootstrap sample."""
    size = row.slice_sizes.sum()
    allocations = np.random.default_rng(row.seed).multinomial(
        size, row.slice_sizes / size, n_samples
    )
    slice_rng = np.random.default_rng([row.seed, row.slice_number + 1])
    probabilities = row.frequencies / row.frequencies.sum()
    draws = slice_rng.multinomial(allocations[:, row.slice_number], probabilities)
    return row.sign * (draws @ row.levels.astype(float)) / size


def run_permutation_shift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permutation test on each community's mean monthly comment count."""
    tables = TableReader(spark, data_dir)
    return permutation_shift_test(tables.comments, tables.releases)


def run_bootstrap_shift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap interval for each community's change in comments per post."""
    tables = TableReader(spark, data_dir)
    return bootstrap_shift_interval(tables.submissions, tables.releases)
