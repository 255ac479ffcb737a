"""Tail probabilities for hypothesis tests, evaluated once per test after all aggregation."""

import math
from functools import cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Spark has no built-in special functions, but it bundles Apache Commons Math.
_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"
_ZERO_TOLERANCE = 1e-9


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = (arg.cast("double") for arg in args)
    java_class = F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}")
    return F.try_reflect(java_class, F.lit(method), *double_args).cast("double")


def normal_upper_tail(z: Column) -> Column:
    """Return P(Z > z) for the standard normal distribution."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X > statistic) for a chi-square distribution with ``dof`` > 0 degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly zero."""
    return F.when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)


def _u_lower_tail(smaller: int, larger: int, u: int) -> float:
    """Compute P(U <= u) for samples without ties by expanding the Gaussian binomial coefficient."""
    if u >= smaller * larger:
        return 1.0
    if 2 * u > smaller * larger:
        return 1.0 - _u_lower_tail(smaller, larger, smaller * larger - u - 1)
    coefficients = [1] + [0] * u
    for step in range(1, smaller + 1):
        for degree in range(u, larger + step - 1, -1):
            coefficients[degree] -= coefficients[degree - larger - step]
        for start in range(step):
            coefficients[start::step] = accumulate(coefficients[start::step])
    return sum(coefficients) / math.comb(smaller + larger, smaller)


@F.pandas_udf(DoubleType())
def exact_u_lower_tail(
    smaller: pd.Series, larger: pd.Series, u: pd.Series
) -> pd.Series:
    """Compute the exact Mann-Whitney P(U <= u) for two sample sizes, or null if ``u`` is null."""
    lower_tail = cache(_u_lower_tail)
    return pd.Series(
        [
            None if pd.isna(statistic) else lower_tail(int(m), int(n), int(statistic))
            for m, n, statistic in zip(smaller, larger, u)
        ],
        dtype="float64",
    )
