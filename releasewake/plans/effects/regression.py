"""Least-squares estimates of the release effect: per community, and over the whole panel."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.distributions import snap_to_zero
from releasewake.operators.activity import (
    array_sum,
    covered_series,
    explode_sources,
    monthly_counts_by_source,
)
from releasewake.operators.releases import release_months
from releasewake.sources.tables import TableReader

TREND_MONTHS = 12

# Sentinel labels for treatment and outcome in the cross-product matrix; the rest are month indexes.
_TREATED, _OUTCOME = 2**62, 2**62 + 1
_RANK_TOLERANCE = 1e-10
_MATRIX_ENTRY_SCHEMA = "source string, a bigint, b bigint, product double, n_cells bigint, n_treated bigint"
_PANEL_FIT_SCHEMA = (
    "source string, n_cells bigint, n_treated bigint, effect double, rmse double"
)


def interrupted_trend_fit(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Fit a segmented regression to ln(1 + monthly comments) in the two years around each release.

    The model is ``intercept + slope * t``, plus ``jump + slope_change * t`` from the release month
    (t = 0) on. This is equivalent to an independent line for each segment, so both have closed-form
    solutions. Communities are excluded if the archive doesn't cover their two-year window or they
    have no comments in it.
    """
    before = range(-TREND_MONTHS, 0)
    after = range(TREND_MONTHS)
    log_counts = F.transform("counts", lambda count: F.log1p(count))
    fits = (
        covered_series(comments, releases, range(before.start, after.stop))
        .select(
            "subreddit",
            array_sum(F.col("counts")).alias("n_comments"),
            F.slice(log_counts, 1, TREND_MONTHS).alias("early"),
            F.slice(log_counts, TREND_MONTHS + 1, TREND_MONTHS).alias("late"),
        )
        .where(F.col("n_comments") > 0)
        .transform(_fit_line, "early", before)
        .transform(_fit_line, "late", after)
    )
    estimates = {
        "intercept": F.col("early_intercept"),
        "slope": F.col("early_slope"),
        "jump": F.col("late_intercept") - F.col("early_intercept"),
        "slope_change": F.col("late_slope") - F.col("early_slope"),
        "rmse": F.sqrt(
            (F.col("early_error") + F.col("late_error")) / (2 * TREND_MONTHS)
        ),
    }
    estimate_cols = (
        snap_to_zero(value).alias(name) for name, value in estimates.items()
    )
    return fits.select("subreddit", "n_comments", *estimate_cols)


def _fit_line(series: DataFrame, name: str, times: range) -> DataFrame:
    """Fit a least-squares line to the array column ``name`` against ``times``.

    Adds ``<name>_slope``, ``<name>_intercept`` and ``<name>_error`` (the residual sum of squares).
    """

    def sum_terms(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def squared_residual(y: Column, i: Column) -> Column:
        return F.pow(y - F.col(f"{name}_intercept") - slope * (i + times.start), 2)

    slope = F.col(f"{name}_slope")
    t_mean = sum(times) / len(times)
    sum_of_squares = sum((t - t_mean) ** 2 for t in times)
    sum_of_products = sum_terms(
        F.transform(name, lambda y, i: y * (i + (times.start - t_mean)))
    )
    return (
        series.withColumn(f"{name}_slope", sum_of_products / sum_of_squares)
        .withColumn(
            f"{name}_intercept", sum_terms(F.col(name)) / len(times) - slope * t_mean
        )
        .withColumn(f"{name}_error", sum_terms(F.transform(name, squared_residual)))
    )


def panel_release_effect(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Estimate the effect on ln(monthly rows) per source, with community and month fixed effects.

    Demeaning within each community removes the community fixed effects. That leaves one unknown
    per month, so Spark only has to aggregate a months-by-months cross-product matrix, and the
    exact solution needs no iteration. ``effect`` is null if treatment is collinear with the fixed
    effects.
    """
    is_treated = F.coalesce(
        F.col("month_index") >= F.col("release_index"), F.lit(False)
    )
    cell = F.struct(
        "month_index", is_treated.alias("treated"), F.log("n_rows").alias("outcome")
    )
    series = (
        monthly_counts_by_source(submissions, comments)
        .join(release_months(releases), "subreddit", "left")
        .groupBy("subreddit", "source")
        .agg(F.collect_list(cell).alias("cells"))
        .select("source", "cells.month_index", "cells.treated", "cells.outcome")
    )
    fits = (
        series.mapInPandas(_cross_products, _MATRIX_ENTRY_SCHEMA)
        .groupBy("source", "a", "b")
        .agg(*(F.sum(name).alias(name) for name in ("product", "n_cells", "n_treated")))
        .groupBy("source")
        .applyInPandas(_solve_panel, _PANEL_FIT_SCHEMA)
        .withColumns({name: snap_to_zero(F.col(name)) for name in ("effect", "rmse")})
    )
    sources = releases.sparkSession.range(1).select(explode_sources())
    return sources.join(fits, "source", "left").fillna(0, ["n_cells", "n_treated"])


def _within_products(series: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and X'X for month indicators, treatment and outcome, demeaned by community."""
    lengths = series["month_index"].map(len).to_numpy()
    community_idx = np.repeat(np.arange(len(series)), lengths)
    months, month_idx = np.unique(
        np.concatenate(series["month_index"].to_list()), return_inverse=True
    )

    def demean(name: str) -> np.ndarray:
        values = np.concatenate(series[name].to_list()).astype(float)
        return values - (np.bincount(community_idx, values) / lengths)[community_idx]

    incidence = np.zeros((len(series), len(months)))
    incidence[community_idx, month_idx] = 1
    month_block = np.diag(incidence.sum(axis=0)) - incidence.T @ (
        incidence / lengths[:, None]
    )
    demeaned = np.array([demean("treated"), demean("outcome")])
    cross_block = np.array([np.bincount(month_idx, values) for values in demeaned])
    products = np.block(
        [[month_block, cross_block.T], [cross_block, demeaned @ demeaned.T]]
    )
    return np.append(months, [_TREATED, _OUTCOME]), products


def _cross_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the upper triangle of `_within_products` for each batch and source.

    ``n_cells`` and ``n_treated`` are set only on the last entry, so they are summed once.
    """
    for batch in batches:
        for source, series in batch.groupby("source"):
            labels, products = _within_products(series)
            treated = np.concatenate(series["treated"].to_list())
            a, b = np.triu_indices(len(labels))
            is_last = a == len(labels) - 1
            yield pd.DataFrame(
                {
                    "source": source,
                    "a": labels[a],
                    "b": labels[b],
                    "product": products[a, b],
                    "n_cells": is_last * len(treated),
                    "n_treated": is_last * treated.sum(),
                }
            )


def _solve_panel(entries: pd.DataFrame) -> pd.DataFrame:
    """Partial out the month fixed effects, then regress the outcome on treatment."""
    labels = np.unique(entries["a"])
    a = np.searchsorted(labels, entries["a"])
    b = np.searchsorted(labels, entries["b"])
    products = np.zeros((len(labels), len(labels)))
    products[a, b] = products[b, a] = entries["product"]
    month_pinv = np.linalg.pinv(products[:-2, :-2], _RANK_TOLERANCE, hermitian=True)
    residual_products = (
        products[-2:, -2:] - products[-2:, :-2] @ month_pinv @ products[:-2, -2:]
    )

    is_identified = residual_products[0, 0] > _RANK_TOLERANCE * max(
        products[-2, -2], 1.0
    )
    effect = (
        residual_products[0, 1] / residual_products[0, 0] if is_identified else None
    )
    rss = residual_products[1, 1] - (effect or 0.0) * residual_products[0, 1]
    n_cells = entries["n_cells"].sum()
    rmse = np.sqrt(rss / n_cells) if rss > _RANK_TOLERANCE * products[-1, -1] else 0.0
    return pd.DataFrame(
        [(entries["source"].iloc[0], n_cells, entries["n_treated"].sum(), effect, rmse)]
    )


def run_interrupted_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each community's level change at release, controlling for its pre-release trend."""
    tables = TableReader(spark, data_dir)
    return interrupted_trend_fit(tables.comments, tables.releases)


def run_panel_release_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled release effect, controlling for community size and site-wide activity."""
    tables = TableReader(spark, data_dir)
    return panel_release_effect(tables.submissions, tables.comments, tables.releases)
