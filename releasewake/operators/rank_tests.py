"""Rank tests and false discovery control, for any number of groups in one plan.

Observations are first reduced to a histogram of their distinct values. Ranks, ties and test
statistics all follow from running sums over it, so no sample is ever sorted or collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.functions.distributions import exact_u_lower_tail, normal_upper_tail
from releasewake.operators.joins import lookup
from releasewake.operators.ordering import magnitude_band, max_before, sum_before

ALTERNATIVES = ("less", "greater", "two-sided")

# The exact distribution of U is used for tie-free samples of which one is at most this large.
MAX_EXACT_SAMPLE = 8
CONTINUITY_CORRECTION = 0.5


def _tie_term(n_tied: Column) -> Column:
    size = n_tied.cast("double")
    return F.sum(size * (size - 1) * (size + 1))


def mann_whitney_u(
    observations: DataFrame,
    keys: Sequence[str],
    value: str,
    is_before: Column,
    alternative: str = "less",
    short_samples: bool = False,
    frequency: Column | int = 1,
) -> DataFrame:
    """The Mann-Whitney U test of the before sample against the after sample, per group.

    Args:
        value: The numeric column to compare. Nulls are ignored.
        is_before: Tells the samples apart. Rows where it is null are ignored.
        alternative: How the before sample is suspected to differ; one of `ALTERNATIVES`.
        short_samples: Promises that a group has few rows, such as one per month. That saves the
            join which otherwise spreads each group over many tasks.
        frequency: The number of observations that a row stands for.

    Returns:
        The keys, ``n_before``, ``n_after``, ``u_statistic`` (the pairs whose before value is
        larger, ties counting half), ``p_value`` and ``method`` (``'exact'``, or ``'asymptotic'``
        with tie and continuity corrections). The last three are null if a sample is empty.
    """
    if alternative not in ALTERNATIVES:
        raise ValueError(
            f"The alternative must be one of {ALTERNATIVES}, not {alternative!r}."
        )

    def count(side: Column) -> Column:
        return F.sum(F.when(side, frequency).otherwise(0))

    histogram = (
        observations.dropna(subset=[value])
        .filter(is_before.isNotNull())
        .groupBy(*keys, value)
        .agg(count(is_before).alias("in_before"), count(~is_before).alias("in_after"))
    )
    band = None if short_samples else magnitude_band(F.col(value))
    in_before = F.col("in_before")
    in_after = F.col("in_after")
    summaries = (
        sum_before(histogram, keys, [value], in_after, "after_below", band)
        .groupBy(*keys)
        .agg(
            F.sum(in_before).alias("n_before"),
            F.sum(in_after).alias("n_after"),
            F.sum(in_before * (F.col("after_below") + in_after / 2)).alias("u"),
            _tie_term(in_before + in_after).alias("ties"),
            F.count("*").alias("n_values"),
        )
    )
    smaller = F.least("n_before", "n_after")
    is_exact = (F.col("ties") == 0) & (smaller <= MAX_EXACT_SAMPLE)
    method = F.when(smaller > 0, F.when(is_exact, "exact").otherwise("asymptotic"))
    return summaries.withColumn("method", method).select(
        *keys,
        "n_before",
        "n_after",
        F.when(smaller > 0, F.col("u")).alias("u_statistic"),
        F.when(smaller > 0, _u_p_value(alternative)).alias("p_value"),
        "method",
    )


def n_pairs() -> Column:
    """The number of before-after pairs in a row of `mann_whitney_u`."""
    return F.col("n_before").cast("double") * F.col("n_after")


def _u_p_value(alternative: str) -> Column:
    u, swapped = F.col("u"), n_pairs() - F.col("u")
    if alternative == "two-sided":
        return F.least(2 * _u_lower_tail(F.least(u, swapped)), F.lit(1.0))
    return _u_lower_tail(u if alternative == "less" else swapped)


def _u_lower_tail(u: Column) -> Column:
    is_exact = F.col("method") == "exact"
    sizes = F.least("n_before", "n_after"), F.greatest("n_before", "n_after")
    n = (F.col("n_before") + F.col("n_after")).cast("double")
    variance = n_pairs() / 12 * (n + 1 - F.try_divide("ties", n * (n - 1)))
    z = F.try_divide(u - n_pairs() / 2 + CONTINUITY_CORRECTION, F.sqrt(variance))
    # A Python function is evaluated for every row, so the other rows pass it a null.
    return (
        F.when(is_exact, exact_u_lower_tail(*sizes, F.when(is_exact, u)))
        .when(F.col("n_values") == 1, 1.0)
        .otherwise(normal_upper_tail(-z))
    )


def wilcoxon_signed_rank(
    pairs: DataFrame, keys: Sequence[str], difference: Column
) -> DataFrame:
    """The Wilcoxon signed-rank test that paired differences tend to be positive, per group.

    Zero differences are counted and then dropped. ``z`` has the tie correction but no continuity
    correction. Returns the keys, ``n_up, n_down, n_equal, w_statistic, z, p_value``.
    """
    histogram = pairs.groupBy(*keys, F.abs(difference).alias("size")).agg(
        F.count_if(difference > 0).alias("up"),
        F.count_if(difference < 0).alias("down"),
        F.count_if(difference == 0).alias("equal"),
    )
    n_tied = F.col("up") + F.col("down")
    ranked = sum_before(
        histogram, keys, ["size"], n_tied, "smaller", magnitude_band(F.col("size"))
    )
    n = (F.col("n_up") + F.col("n_down")).cast("double")
    variance = n * (n + 1) * (2 * n + 1) / 24 - F.col("ties") / 48
    return (
        ranked.groupBy(*keys)
        .agg(
            F.sum("up").alias("n_up"),
            F.sum("down").alias("n_down"),
            F.sum("equal").alias("n_equal"),
            F.sum(F.col("up") * (F.col("smaller") + (n_tied + 1) / 2)).alias(
                "w_statistic"
            ),
            _tie_term(n_tied).alias("ties"),
        )
        .withColumn(
            "z", F.try_divide(F.col("w_statistic") - n * (n + 1) / 4, F.sqrt(variance))
        )
        .withColumn("p_value", normal_upper_tail(F.col("z")))
        .drop("ties")
    )


def benjamini_hochberg(tests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The Benjamini-Hochberg ``q_value`` of each distinct ``p_value`` in each family of tests.

    ``keys`` names the one or more columns that tell the families apart.
    """
    p_value = F.col("p_value")
    histogram = tests.dropna(subset=["p_value"]).groupBy(*keys, "p_value").count()
    sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("n_tests"))
    # P-values crowd towards zero, so their bands are cut on a logarithmic scale.
    band = magnitude_band(F.log(F.greatest(p_value, F.lit(1e-320))))
    ranked = sum_before(histogram, keys, [p_value], F.col("count"), "n_smaller", band)
    # The least p per position among this and all larger p-values is the greatest negated one.
    negated = -p_value / (F.col("n_smaller") + F.col("count"))
    scanned = max_before(ranked, keys, [p_value.desc()], negated, "best_larger", -band)
    q_value = F.abs(F.greatest(negated, "best_larger")) * F.col("n_tests")
    return lookup(scanned, sizes, keys).select(
        *keys,
        "p_value",
        F.least(F.greatest(q_value, p_value), F.lit(1.0)).alias("q_value"),
    )
