"""Aggregate expressions that handle empty and constant groups safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, try_divide, var_pop, when


def paired_count(x: str, y: str) -> Column:
    """Count the rows where both values are non-null."""
    return expr(f"regr_count({x}, {y})")


def pearson(x: str, y: str) -> Column:
    """Compute Pearson's r over rows where both values are non-null, or null if either is constant over those rows.

    Spark's ``corr`` raises on a constant column, and merging partial variances can give a nonzero result due to
    rounding, so constant columns are detected by comparing min and max.
    """
    paired_x = f"if({y} IS NULL, NULL, {x})"
    paired_y = f"if({x} IS NULL, NULL, {y})"
    corr = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({paired_x}) * var_pop({paired_y})))"
    is_defined = f"min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y}) AND {corr} IS NOT NULL"
    return expr(f"if({is_defined}, greatest(-1D, least(1D, {corr})), NULL)")


def smooth_l1_loss(error: Column, beta: float = 1.0) -> Column:
    """Compute the mean smooth L1 (Huber) loss: quadratic below ``beta`` and linear above, to downweight outliers."""
    abs_error = F.abs(error)
    return avg(
        when(abs_error < beta, error * error * (0.5 / beta)).otherwise(
            abs_error - 0.5 * beta
        )
    )


def r_squared(actual: Column, error: Column) -> Column:
    """Compute the coefficient of determination: the fraction of the group's variance explained by the predictions.

    Returns null for a single sample. If the actual values are constant, returns 1 for a perfect fit and 0 otherwise.
    """
    mse = avg(error * error)
    r2 = when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual)))
    return when(count(actual) > 1, r2.otherwise((mse == 0).cast("double")))
