"""Six-month comment volume forecast per community, backtested on the archive's last months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import month_of, year_of
from releasewake.operators.activity import counts_at_offsets, monthly_counts
from releasewake.operators.linear import fit_ridge
from releasewake.sources.scratch import Checkpoint, materialize
from releasewake.sources.tables import TableReader

HORIZON = 6
MIN_ACTIVE_MONTHS = 12

# Forecast origins used for training, in months before the start of the test period.
_TRAINING_ORIGIN_LAGS = (6, 9, 12, 15, 18)
_LOOKBACK_MONTHS = 24
_OFFSETS = range(-max(_TRAINING_ORIGIN_LAGS) - _LOOKBACK_MONTHS, HORIZON)
_FEATURE_WINDOWS = (1, 3, 12, _LOOKBACK_MONTHS)


def activity_forecast(comments: DataFrame) -> DataFrame:
    """Return ``actual`` and ``predicted`` comment counts for the archive's last six months.

    Only communities with at least ``MIN_ACTIVE_MONTHS`` earlier active months are included. The
    baseline is the mean of ln(1 + comments) over the preceding six months. One ridge regression
    across all communities corrects it using moving averages over shorter and longer windows, which
    captures spike decay and site-wide growth. Test months are excluded from training.
    """
    monthly = Checkpoint(monthly_counts(comments), latest=F.max("month_index"))
    test_start = (monthly.totals["latest"] or 0) - HORIZON + 1
    offset = F.col("month_index") - test_start
    active_months = F.sort_array(F.collect_list(offset))
    series = materialize(
        monthly.rows.groupBy("subreddit")
        .agg(
            counts_at_offsets(offset, _OFFSETS).alias("counts"),
            F.get(active_months, MIN_ACTIVE_MONTHS - 1).alias("established"),
        )
        .filter(F.col("established") < 0)
    )
    features = ["level", "step", *(f"excess_{window}" for window in _FEATURE_WINDOWS)]
    training_set = _build_forecast_features(
        series, [-lag for lag in _TRAINING_ORIGIN_LAGS]
    )
    correction = fit_ridge(training_set, features, F.log1p("actual") - F.col("level"))
    month_index = F.col("step").cast("long") + test_start
    return _build_forecast_features(series, [0]).select(
        "subreddit",
        year_of(month_index).alias("year"),
        month_of(month_index).alias("month"),
        "actual",
        F.greatest(F.expm1(F.col("level") + correction), F.lit(0.0)).alias("predicted"),
    )


def _build_forecast_features(series: DataFrame, origins: list[int]) -> DataFrame:
    """Build one row per community, forecast origin and step ahead, with pre-origin features."""
    origin_index = F.col("start") - _OFFSETS.start

    def mean_log_count(window: int) -> Column:
        trailing_counts = F.slice("counts", origin_index - window + 1, window)
        return (
            F.aggregate(trailing_counts, F.lit(0.0), lambda acc, x: acc + F.log1p(x))
            / window
        )

    return (
        series.withColumn("start", F.explode(F.lit(origins)))
        .filter(F.col("established") < F.col("start"))
        .withColumn("level", mean_log_count(HORIZON))
        .withColumns(
            {
                f"excess_{window}": mean_log_count(window) - F.col("level")
                for window in _FEATURE_WINDOWS
            }
        )
        .withColumn("step", F.explode(F.lit(list(range(HORIZON)))))
        .withColumn("actual", F.get("counts", origin_index + F.col("step")))
    )


def run_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual comment volume per community for the archive's last six months."""
    return activity_forecast(TableReader(spark, data_dir).comments)
