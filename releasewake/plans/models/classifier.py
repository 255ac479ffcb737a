"""Text classifier that predicts whether a comment was written after its community's release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import AFTER, BEFORE, PERIODS
from releasewake.functions.text import has_content, terms
from releasewake.operators.filters import with_period
from releasewake.sources.scratch import Checkpoint, materialize
from releasewake.sources.tables import TableReader

N_FOLDS = 5
# Terms are hashed into this many features, which caps the model size at about 20 MB.
N_FEATURES = 2**18

# Smoothing pseudocount per feature, split between periods in proportion to their total counts.
_PRIOR_COUNT = 20
_COMMENT_KEYS = ["subreddit", "id", "period"]


def release_language_classifier(comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Predict the out-of-fold probability ``p_after`` for each comment that has content.

    Communities are hashed into folds, and each fold is scored by a naive Bayes model trained on
    the others. The models need only term counts, so one pass over the comments trains them all.
    Both periods get equal priors, so the probability reflects the text alone.
    """
    tokens = terms(F.max("body"))
    features = F.transform(tokens, lambda term: F.pmod(F.hash(term), F.lit(N_FEATURES)))
    records = comments.select("subreddit", "id", "year", "month", "body").dropna()
    documents = materialize(
        with_period(records.filter(has_content(F.col("body"))), releases)
        .groupBy(_COMMENT_KEYS)
        .agg(F.array_distinct(features).alias("features"))
        .withColumn("fold", F.pmod(F.hash("subreddit"), F.lit(N_FOLDS)))
    )
    comment_features = documents.withColumn("feature", F.explode_outer("features"))
    log_odds = F.coalesce(F.sum(F.get("weights", F.col("fold"))), F.lit(0.0))
    return (
        comment_features.join(
            F.broadcast(_fold_weights(comment_features)), "feature", "left"
        )
        .groupBy(_COMMENT_KEYS)
        .agg((1 / (1 + F.exp(-log_odds))).alias("p_after"))
    )


def _fold_weights(comment_features: DataFrame) -> DataFrame:
    """Compute each feature's log-likelihood ratio per fold from out-of-fold counts."""
    out_of_fold_counts = {
        f"{period}_{fold}": F.count_if(
            (F.col("period") == period) & (F.col("fold") != fold)
        )
        for period in PERIODS
        for fold in range(N_FOLDS)
    }
    counts = Checkpoint(
        comment_features.dropna(subset=["feature"])
        .groupBy("feature")
        .agg(*(count.alias(name) for name, count in out_of_fold_counts.items())),
        **{name: F.sum(name) for name in out_of_fold_counts},
    )

    def log_ratio(fold: int) -> Column:
        totals = {
            period: (counts.totals[f"{period}_{fold}"] or 0) + 1 for period in PERIODS
        }
        smoothing = _PRIOR_COUNT / sum(totals.values())
        rates = {
            period: F.col(f"{period}_{fold}") / totals[period] + smoothing
            for period in PERIODS
        }
        return F.log(rates[AFTER] / rates[BEFORE])

    return counts.rows.select(
        "feature", F.array(*map(log_ratio, range(N_FOLDS))).alias("weights")
    )


def run_release_language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from each comment's text the probability that it was written after the release."""
    tables = TableReader(spark, data_dir)
    return release_language_classifier(tables.comments, tables.releases)
