"""Regression model that predicts a post's comment count from features known at posting time."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import SECONDS_PER_DAY, created_seconds, utc_date
from releasewake.functions.text import fold_ascii
from releasewake.operators.joins import lookup
from releasewake.operators.linear import fit_ridge
from releasewake.operators.releases import release_dates
from releasewake.sources.scratch import Checkpoint, materialize
from releasewake.sources.tables import TableReader

FIRST_SCORED_YEAR = 2022

_CATEGORICAL_COLUMNS = ("subreddit", "author", "flair", "domain")
# Target encoding smoothing: the global mean is weighted as this many extra posts per category.
_PRIOR_POSTS = 20
_N_FOLDS = 5
_DECAY_DAYS = 60


def post_engagement_model(
    submissions: DataFrame,
    releases: DataFrame,
    first_scored_year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Return ``actual`` and ``predicted`` ln(1 + comments) per post from ``first_scored_year`` on.

    A ridge regression is trained on earlier posts. Community, author, flair and domain are
    target-encoded using *other* training posts with the same value, so the model size does not
    depend on their cardinality. Votes, awards and the engagement counts of scored posts are never
    used as features.
    """
    is_training = F.col("year") < first_scored_year
    posts = Checkpoint(
        _deduplicate_posts(submissions),
        mean=F.avg(F.when(is_training, F.col("actual"))),
    )
    global_mean = posts.totals["mean"] or 0.0
    residual = F.when(is_training, F.col("actual") - global_mean)
    numeric_features = _numeric_features()
    examples = materialize(
        lookup(posts.rows, release_dates(releases), "subreddit", "left")
        .select(
            "id",
            "year",
            "actual",
            *(
                F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
                for name, value in numeric_features.items()
            ),
        )
        .join(
            _target_encode_categories(posts.rows.withColumn("excess", residual)), "id"
        )
    )
    predicted_residual = fit_ridge(
        examples.filter(is_training),
        [*numeric_features, *_CATEGORICAL_COLUMNS],
        residual,
    )
    predicted = F.greatest(predicted_residual + global_mean, F.lit(0.0))
    return examples.filter(~is_training).select(
        "id", "actual", predicted.alias("predicted")
    )


def _deduplicate_posts(submissions: DataFrame) -> DataFrame:
    """Deduplicate posts by id, choosing their attributes independently of engagement counts."""
    attributes = F.struct(
        "subreddit",
        "author",
        created_seconds().alias("time"),
        fold_ascii(F.trim("link_flair_text")).alias("flair"),
        "domain",
        F.length("title").alias("title_length"),
        F.length("selftext").alias("text_length"),
        F.col("title").contains("?").alias("asks"),
        "is_self",
        "over_18",
        "stickied",
    )
    return (
        submissions.dropna(subset=["id", "year"])
        .filter(F.col("num_comments") >= 0)
        .groupBy("id")
        .agg(
            F.min("year").alias("year"),
            F.log1p(F.max("num_comments")).alias("actual"),
            F.max(attributes).alias("post"),
        )
        .select("id", "year", "actual", "post.*")
    )


def _numeric_features() -> dict[str, Column]:
    """Return numeric feature expressions for a post's format and timing, keyed by name."""
    time_angle = F.col("time") % SECONDS_PER_DAY * (2 * math.pi / SECONDS_PER_DAY)
    days_since_release = F.datediff(utc_date(F.col("time")), "release_date")
    return {
        **{flag: F.col(flag) for flag in ("asks", "is_self", "over_18", "stickied")},
        "title_size": F.log1p("title_length"),
        "text_size": F.log1p("text_length"),
        "clock_sine": F.sin(time_angle),
        "clock_cosine": F.cos(time_angle),
        "is_released": days_since_release >= 0,
        "freshness": F.when(
            days_since_release >= 0, F.exp(-days_since_release / _DECAY_DAYS)
        ),
    }


def _target_encode_categories(posts: DataFrame) -> DataFrame:
    """Encode each categorical value as the smoothed mean ``excess`` of its training posts.

    Scored posts use all training posts, while training posts use only the other folds.
    Leave-one-out encoding would leak the target for very common values.
    """
    residual = F.col("excess")
    fold = F.when(residual.isNull(), _N_FOLDS).otherwise(
        F.pmod(F.hash("id"), F.lit(_N_FOLDS))
    )
    unpivoted = posts.fillna("", list(_CATEGORICAL_COLUMNS)).unpivot(
        ["id", "excess"], list(_CATEGORICAL_COLUMNS), "category", "value"
    )
    out_of_fold_means = (
        F.sum(F.when(fold != held_out, residual))
        / (F.count_if(fold != held_out) + _PRIOR_POSTS)
        for held_out in range(_N_FOLDS + 1)
    )
    encodings = materialize(
        unpivoted.filter(residual.isNotNull())
        .groupBy("category", "value")
        .agg(F.array(*out_of_fold_means).alias("means"))
    )
    encoded = F.zeroifnull(F.get("means", fold))
    return (
        lookup(unpivoted, encodings, ["category", "value"], "left")
        .groupBy("id")
        .agg(
            *(
                F.max(F.when(F.col("category") == name, encoded)).alias(name)
                for name in _CATEGORICAL_COLUMNS
            )
        )
    )


def run_post_engagement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual comment volume for posts from 2022 on."""
    tables = TableReader(spark, data_dir)
    return post_engagement_model(tables.submissions, tables.releases)
