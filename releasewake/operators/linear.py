"""Ridge regression on a few numeric features, fitted in one pass and applied as an expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.sources.scratch import Checkpoint

# The L2 penalty has the weight of this many rows, so regularization weakens with more training data.
_RIDGE_PENALTY = 10


def fit_ridge(
    train_df: DataFrame, feature_cols: Sequence[str], target: Column
) -> Column:
    """Fit ``target`` on non-null feature columns and return the prediction as a column expression.

    A constant target is predicted as that constant, and without training rows the prediction is 0.
    """
    examples = Checkpoint(
        train_df.select(*feature_cols, target.cast("double").alias("label")),
        n_rows=F.count("*"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    try:
        if examples.totals["lowest"] == examples.totals["highest"]:
            return F.lit(examples.totals["lowest"] or 0.0)
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        ridge = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY / examples.totals["n_rows"]
        )
        model = ridge.fit(assembler.transform(examples.rows))
    finally:
        examples.discard()
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
