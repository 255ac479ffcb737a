"""Estimate each community's counterfactual activity from a weighted combination of untracked ones.

This is the synthetic control method (Abadie, Diamond and Hainmueller, 2010) on ln(1 + monthly
posts and comments), with an intercept and ridge weights that sum to 1 but may be negative
(Ben-Michael, Feller and Rothstein, 2021). The fit depends on the donors only through their sums
and cross products, so each release month's donors are aggregated into one small matrix. This
avoids joining releases to individual donors.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.operators.activity import (
    aligned_counts,
    archive_months,
    counts_at_offsets,
    is_covered,
    union_sources,
)
from releasewake.operators.joins import lookup
from releasewake.operators.ordering import magnitude_band, sum_before
from releasewake.operators.releases import broadcast_months, release_months
from releasewake.plans.effects.controls import untracked_around_releases
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

FIT_MONTHS = 12
EFFECT_MONTHS = 6
MIN_ACTIVE_MONTHS = 3

_OFFSETS = range(-FIT_MONTHS, EFFECT_MONTHS)
_MIN_RIDGE_PENALTY = 0.01
_FIT_SCHEMA = "gaps array<double>, effect double, pre_rmse double, post_rmse double"


def synthetic_control_effect(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return one row per tracked community, with its counterfactual or the reason it was skipped.

    The donor pool is every untracked community with enough active months in the pre-release year.

    Returns:
        ``effect``: the mean gap between actual and synthetic log counts in the six months from the
        release; 0.69 is about a doubling. ``pre_rmse`` and ``post_rmse``: the root mean squared
        gap before and after the release. ``placebo_p``: the fraction of the community and its
        ``n_donors`` donors, each fitted from the other donors, whose post/pre RMSE ratio is at
        least the community's; ``placebo_effect_sd``: the standard deviation of the donors' placebo
        effects. Both are null with a single donor. ``actual`` and ``synthetic``: the 18 monthly
        log counts. ``skipped``: null for a fitted community, otherwise ``outside_archive``,
        ``too_quiet`` or ``no_donors``.
    """
    activity = union_sources(submissions, comments, "subreddit", "year", "month")
    series = materialize(_build_activity_series(activity, releases, titles))
    eligible = series.where(F.col("skipped").isNull())
    is_donor = F.col("is_donor")
    fit = F.pandas_udf(_fit_synthetic_controls, _FIT_SCHEMA)(
        "shape", "moments", is_donor
    )
    fits = materialize(
        lookup(
            eligible,
            materialize(_donor_moments(eligible.where(is_donor))),
            "release_index",
        )
        .where(F.col("n_donors") > is_donor.cast("int"))
        .select(
            "subreddit", "release_index", is_donor, "n_donors", F.inline(F.array(fit))
        )
    )
    synthetic = F.zip_with("actual", "gaps", lambda actual, gap: actual - gap)
    return (
        series.where(~is_donor)
        .join(_with_placebo_ranks(fits), "subreddit", "left")
        .select(
            "subreddit",
            *(
                "n_donors",
                "effect",
                "pre_rmse",
                "post_rmse",
                "placebo_effect_sd",
                "placebo_p",
            ),
            "actual",
            synthetic.alias("synthetic"),
            F.coalesce("skipped", F.when(F.isnull("n_donors"), "no_donors")).alias(
                "skipped"
            ),
        )
    )


def _build_activity_series(
    activity: DataFrame, releases: DataFrame, titles: DataFrame
) -> DataFrame:
    """Build the treated and donor series around each release month.

    ``actual`` holds the log counts, and ``shape`` is ``actual`` minus its pre-release mean.
    """
    archive = archive_months(activity)
    monthly = archive.rows.dropna()
    treated = aligned_counts(monthly, release_months(releases), _OFFSETS)
    donors = (
        untracked_around_releases(monthly, releases, titles, _OFFSETS)
        .groupBy("subreddit", "release_index")
        .agg(counts_at_offsets(F.col("month_offset"), _OFFSETS).alias("counts"))
    )
    lacks_coverage = ~is_covered(archive, _OFFSETS).eqNullSafe(True)
    is_sparse = (
        F.size(F.array_remove(F.slice("counts", 1, FIT_MONTHS), 0)) < MIN_ACTIVE_MONTHS
    )
    pre_mean = sum(F.get("actual", month) for month in range(FIT_MONTHS)) / FIT_MONTHS
    return (
        treated.withColumn("is_donor", F.lit(False))
        .unionByName(donors.withColumn("is_donor", F.lit(True)))
        .withColumn(
            "skipped",
            F.when(lacks_coverage, "outside_archive").when(is_sparse, "too_quiet"),
        )
        .withColumn("actual", F.transform("counts", F.log1p))
        .withColumn("shape", F.transform("actual", lambda value: value - pre_mean))
    )


def _donor_moments(donors: DataFrame) -> DataFrame:
    """Sum the flattened outer product of ``[1, *shape]`` with itself for each release month."""
    entries = F.array_prepend("shape", 1.0)
    products = F.flatten(
        F.transform(entries, lambda a: F.transform(entries, lambda b: a * b))
    )
    return (
        donors.select("release_index", F.posexplode(products).alias("cell", "product"))
        .groupBy("release_index", "cell")
        .agg(F.sum("product").alias("total"))
        .groupBy("release_index")
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "total")))["total"].alias(
                "moments"
            )
        )
        .withColumn("n_donors", F.get("moments", 0).cast("long"))
    )


def _fit_synthetic_controls(
    shapes: pd.Series, moments: pd.Series, is_donor: pd.Series
) -> pd.DataFrame:
    """Fit each community from its release month's donor moments, using leave-one-out for donors."""
    targets = np.insert(np.stack(shapes), 0, 1.0, axis=1)[:, :, None]
    sums = np.stack(moments).reshape(len(targets), targets.shape[1], -1)
    sums = sums - is_donor.to_numpy()[:, None, None] * targets * targets.transpose(
        0, 2, 1
    )
    donor_mean = sums[:, 1:, :1] / sums[:, :1, :1]
    scatter = (sums[:, 1:, 1:] - donor_mean * sums[:, :1, 1:])[:, :, :FIT_MONTHS]
    pre_scatter = scatter[:, :FIT_MONTHS]
    deviation = targets[:, 1:] - donor_mean
    # Donors share only a few latent factors, so the median eigenvalue estimates their noise level.
    ridge_penalty = (
        np.median(np.linalg.eigvalsh(pre_scatter), axis=1) + _MIN_RIDGE_PENALTY
    )
    regularized = pre_scatter + ridge_penalty[:, None, None] * np.eye(FIT_MONTHS)
    gaps = (
        deviation - scatter @ np.linalg.solve(regularized, deviation[:, :FIT_MONTHS])
    )[:, :, 0]
    pre_gaps, post_gaps = np.split(gaps, [FIT_MONTHS], axis=1)
    return pd.DataFrame(
        {
            "gaps": list(gaps),
            "effect": post_gaps.mean(axis=1),
            "pre_rmse": np.sqrt(np.mean(pre_gaps**2, axis=1)),
            "post_rmse": np.sqrt(np.mean(post_gaps**2, axis=1)),
        }
    )


def _with_placebo_ranks(fits: DataFrame) -> DataFrame:
    """Return the tracked communities' fits, ranked against their donors by post/pre RMSE ratio."""
    is_donor = F.col("is_donor")
    placebo_stddevs = fits.where(is_donor).groupBy("release_index").agg(F.std("effect"))
    rmse_ratio = F.round(F.col("post_rmse") / F.greatest("pre_rmse", F.lit(1e-6)), 6)
    order = [rmse_ratio.desc(), is_donor.desc(), "subreddit"]
    donor_indicator = is_donor.cast("long")
    band = magnitude_band(-rmse_ratio)
    p_value = F.when(
        F.col("n_donors") > 1, (F.col("n_ahead") + 1) / (F.col("n_donors") + 1)
    )
    return (
        sum_before(fits, ["release_index"], order, donor_indicator, "n_ahead", band)
        .where(~is_donor)
        .join(
            broadcast_months(
                placebo_stddevs.toDF("release_index", "placebo_effect_sd")
            ),
            "release_index",
            "left",
        )
        .withColumn("placebo_p", p_value)
    )


def run_synthetic_control_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each release's effect against a synthetic control, with placebo tests."""
    tables = TableReader(spark, data_dir)
    return synthetic_control_effect(
        tables.submissions, tables.comments, tables.releases, tables.titles
    )
