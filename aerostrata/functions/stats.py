"""Statistical expressions that return null instead of an error or NaN when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    isnotnull,
    log1p,
    negative,
    stddev_pop,
    struct,
    try_divide,
    when,
)

# Tolerance for floating-point error caused by summation order.
EPSILON = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Round values within ``EPSILON`` of zero to exactly zero."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def percent_drop(before: Column, after: Column) -> Column:
    """Return the percent decrease from ``before`` to ``after``, or null if ``before`` is zero."""
    return snap_to_zero(try_divide(before - after, snap_to_zero(before)) * 100)


def is_non_constant(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values.

    Compares min and max, since merged partial variances of a constant can be slightly above zero.
    """
    return F.min(value) < F.max(value)


def pearson(x_col: str, y_col: str) -> Column:
    """Aggregate the Pearson correlation of non-null pairs, or null if either column is constant."""
    x = when(isnotnull(y_col), col(x_col))
    y = when(isnotnull(x_col), col(y_col))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        is_non_constant(x) & is_non_constant(y),
        snap_to_zero(try_divide(covar_pop(x_col, y_col), stddev_product)),
    )


def peak_order(value_col: str) -> Column:
    """Build a struct sort key whose minimum holds the earliest ``time`` of the peak value."""
    return when(
        isnotnull(value_col), struct(negative(value_col).alias("negated"), "time")
    )


def log_scale(col_name: str) -> Column:
    """Apply log1p to a non-negative quantity, clamping invalid negative readings to zero."""
    return log1p(when(col(col_name) < 0, 0.0).otherwise(col(col_name)))
