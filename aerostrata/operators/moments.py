"""Single-pass means and covariances for a small set of columns over any number of rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Moments:
    """Row count, column means and population covariance matrix."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def spread(self) -> np.ndarray:
        """Population standard deviations; exactly zero for constant columns."""
        return np.sqrt(np.diag(self.covariance).clip(min=0))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson's correlation matrix; NaN where a column is constant."""
        stddev = np.where(self.spread > 0, self.spread, np.nan)
        return (self.covariance / np.outer(stddev, stddev)).clip(-1, 1)


def moments(
    rows: DataFrame, columns: Sequence[str], origin: Sequence[float] | None = None
) -> Moments:
    """Compute moments over the rows with no missing values in ``columns``.

    Values are shifted by ``origin`` (the first complete row by default) for numerical stability.
    Dozens of ``covar_pop`` calls would give the same result ten times more slowly, as their
    generated code is too large for the JVM to compile. Constant columns have exactly zero
    covariance.
    """
    num_cols = len(columns)
    complete_df = rows.select([col(name).cast("double") for name in columns]).dropna()
    if origin is None:
        origin = complete_df.first() or [0.0] * num_cols
    shifted_df = complete_df.select(
        [
            (col(name) - float(origin[i])).alias(f"x{i}")
            for i, name in enumerate(columns)
        ]
    )
    upper_indices = np.triu_indices(num_cols)
    terms = [f"x{i}" for i in range(num_cols)] + [
        f"x{i} * x{j}" for i, j in zip(*upper_indices)
    ]
    has_variance_expr = (
        f"array({', '.join(f'min(x{i}) < max(x{i})' for i in range(num_cols))})"
    )
    totals = shifted_df.selectExpr(
        "count(*)", has_variance_expr, *(f"sum({term})" for term in terms)
    )
    count, has_variance, *sums = totals.first()
    averages = np.array(sums) / count if count else np.zeros(len(terms))
    shift = averages[:num_cols]
    products = np.zeros((num_cols, num_cols))
    products[upper_indices] = products.T[upper_indices] = averages[num_cols:]
    has_variance = np.array(has_variance, bool)
    covariance = np.where(
        np.outer(has_variance, has_variance), products - np.outer(shift, shift), 0.0
    )
    return Moments(count, np.array(origin) + shift, covariance)
