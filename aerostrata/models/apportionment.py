"""Source apportionment of each city's pollution using non-negative matrix factorisation (NMF).

Daily mean concentrations are modelled as a sum of a few source profiles, weighted by per-day
strengths. Each profile is initialised with a high weight on the marker species that identifies its
source, then fitted to the data. With only five pollutants, the attribution is indicative only.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    pandas_udf,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aerostrata.feeds import POLLUTANTS
from aerostrata.functions.clock import forecast_day
from aerostrata.operators.execution import collect_small
from aerostrata.operators.latest import city_hours
from aerostrata.sources.tables import create_small_df
from aerostrata.sources.workspace import checkpoint

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# PM10 includes PM2.5, so only its coarse fraction is treated as a separate species.
SPECIES = ("pm2_5", "coarse_pm", "carbon_monoxide", "nitrogen_dioxide", "ozone")
MARKERS = {
    "traffic": "nitrogen_dioxide",
    "heating": "pm2_5",
    "dust": "coarse_pm",
    "background": "ozone",
}

# NMF solutions are not unique. Weak L2 regularisation of the profiles towards their markers, and
# weaker regularisation of the strengths towards zero, select a single solution.
_MARKER_PENALTY = 1e-3
_STRENGTH_PENALTY = 1e-5
# Fitting raises an error if it has not converged after this many iterations.
_MAX_ITERATIONS = 300
# Masks for every possible combination of active sources, and of observed species, on a day.
_ACTIVE_SOURCE_MASKS = np.array(list(product((0.0, 1.0), repeat=len(MARKERS))))
_OBSERVED_SPECIES_MASKS = np.array(list(product((0.0, 1.0), repeat=len(SPECIES))))

# Pattern IDs, each encoding a combination of observed species and active sources, and the sum of
# outer products of the daily concentration vectors for each pattern.
Moments = tuple[np.ndarray, np.ndarray]


def source_contributions(
    silver_df: DataFrame, profiles_dir: str | None = None, tolerance: float = 1e-7
) -> DataFrame:
    """Return each source's contribution to each species in μg/m³, one row per city, day and source.

    ``share`` is the source's fraction of the day's modelled pollution, with each species normalised
    by its network-wide mean. ``misfit`` is the day's relative reconstruction error. The fitted
    profiles, in μg/m³ per unit of strength, are written to ``profiles_dir`` if it is given.
    """
    days = checkpoint(_daily_species_means(silver_df))
    scale = np.array([mean or 1.0 for mean in days.agg(*map(avg, SPECIES)).first()])
    scaled_df = days.withColumns(
        {name: col(name) / float(divisor) for name, divisor in zip(SPECIES, scale)}
    )
    profiles = fit_profiles(
        partial(_aggregate_moments, scaled_df.select(*SPECIES)), tolerance
    )
    concentrations = profiles / profiles.sum(axis=1, keepdims=True) * scale
    if profiles_dir:
        rows = [
            (source, *profile)
            for source, profile in zip(MARKERS, concentrations.tolist())
        ]
        schema = ", ".join(["source string", *(f"{name} double" for name in SPECIES)])
        create_small_df(silver_df.sparkSession, rows, schema).coalesce(1).write.parquet(
            profiles_dir
        )

    @pandas_udf(", ".join(f"{name} double" for name in [*MARKERS, "misfit"]))
    def apportion(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _apportion(batch.to_numpy(dtype=float), profiles)

    def build_contribution(source: str, profile: np.ndarray) -> Column:
        strength = col("fit")[source]
        share = zeroifnull(
            try_divide(strength, sum(col("fit")[name] for name in MARKERS))
        )
        return struct(
            lit(source).alias("source"),
            F.round(share, 6).alias("share"),
            *(
                F.round(strength * x, 4).alias(name)
                for name, x in zip(SPECIES, profile.tolist())
            ),
        )

    return scaled_df.withColumn("fit", apportion(struct(*SPECIES))).select(
        "city_name",
        "day",
        inline(array(*map(build_contribution, MARKERS, concentrations))),
        F.round("fit.misfit", 6).alias("misfit"),
    )


def fit_profiles(
    compute_moments: Callable[[np.ndarray], Moments], tolerance: float
) -> np.ndarray:
    """Fit the source profiles to all days, until every entry converges to within ``tolerance``.

    For fixed profiles, each day's strengths have an exact solution, and the aggregated moments
    give the loss, gradient and Hessian. Damped Newton's method therefore needs few data passes.
    """
    profiles, damping = _marker_profiles(), 1e-2
    moments = compute_moments(profiles)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient = _loss_and_gradient(profiles, moments)
        free_idx = np.flatnonzero((profiles > 0) | (gradient < 0))
        deltas = np.eye(profiles.size)[free_idx].reshape(-1, *profiles.shape) * 1e-6
        gradient_diffs = [
            (_loss_and_gradient(profiles + delta, moments)[1] - gradient).ravel()[
                free_idx
            ]
            for delta in deltas
        ]
        eigenvalues, eigenvectors = np.linalg.eigh(np.array(gradient_diffs) / 1e-6)
        rotated_gradient = eigenvectors.T @ gradient.ravel()[free_idx]
        if (
            np.abs(eigenvectors @ (rotated_gradient / np.abs(eigenvalues))).max()
            <= tolerance
        ):
            return profiles
        trial = profiles.copy()
        step = eigenvectors @ (rotated_gradient / (np.abs(eigenvalues) + damping))
        trial.flat[free_idx] = (trial.flat[free_idx] - step).clip(0)
        trial_moments = compute_moments(trial)
        if _loss_and_gradient(trial, trial_moments)[0] <= loss + 1e-14:
            profiles, moments, damping = trial, trial_moments, damping / 4
        else:
            damping = max(damping * 8, 1e-4)
    raise ArithmeticError(
        f"The source profiles did not settle within {_MAX_ITERATIONS} passes"
    )


def day_moments(days: np.ndarray, profiles: np.ndarray) -> Moments:
    """Compute the moments of a batch of days, where NaN marks a missing species."""
    observed_ids = ~np.isnan(days) @ (1 << np.arange(len(SPECIES))[::-1])
    active_ids, _ = _solve_strengths(days, profiles)
    pattern_ids, inverse_idx = np.unique(
        observed_ids * len(_ACTIVE_SOURCE_MASKS) + active_ids, return_inverse=True
    )
    filled = np.nan_to_num(days)
    sums = np.zeros((len(pattern_ids), len(SPECIES), len(SPECIES)))
    np.add.at(sums, inverse_idx, filled[:, :, None] * filled[:, None, :])
    return pattern_ids, sums


def _daily_species_means(silver_df: DataFrame) -> DataFrame:
    """Average the non-negative readings per city and day, dropping days that have none."""
    hourly_df = city_hours(silver_df, POLLUTANTS).withColumn(
        "coarse_pm", col("pm10") - col("pm2_5")
    )
    means = (avg(when(col(name) >= 0, col(name))).alias(name) for name in SPECIES)
    return (
        hourly_df.groupBy("city_name", forecast_day())
        .agg(*means)
        .dropna(how="all", subset=SPECIES)
    )


def _marker_profiles() -> np.ndarray:
    is_marker = [[name == marker for name in SPECIES] for marker in MARKERS.values()]
    return np.where(is_marker, 0.8, 0.05)


def _aggregate_moments(days: DataFrame, profiles: np.ndarray) -> Moments:
    """Aggregate the moments in one pass. The result has at most 12,800 cells for any input size."""
    matrix_size = len(SPECIES) ** 2

    def compute_batch_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pattern_ids, sums = day_moments(batch.to_numpy(dtype=float), profiles)
            cell_ids = pattern_ids[:, None] * matrix_size + np.arange(matrix_size)
            yield pd.DataFrame({"cell": cell_ids.ravel(), "value": sums.ravel()})

    cells_df = (
        days.mapInPandas(compute_batch_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    cell_ids, sums = np.array(sorted(collect_small(cells_df))).reshape(-1, 2).T
    return cell_ids[::matrix_size].astype(int) // matrix_size, sums.reshape(
        -1, len(SPECIES), len(SPECIES)
    )


def _build_solver_matrices(profiles: np.ndarray) -> np.ndarray:
    """Build ridge solvers that map concentrations to strengths, for a stack of masked profiles."""
    normal_matrices = profiles @ profiles.mT + _STRENGTH_PENALTY * np.eye(len(MARKERS))
    return np.linalg.solve(normal_matrices, profiles)


def _solve_strengths(
    days: np.ndarray, profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's best active set and its non-negative strengths, by exhaustive search."""
    active_ids = np.zeros(len(days), int)
    strengths = np.zeros((len(days), len(MARKERS)))
    masks, inverse_idx = np.unique(~np.isnan(days), axis=0, return_inverse=True)
    for mask_idx, observed_mask in enumerate(masks):
        row_idx = np.flatnonzero(inverse_idx == mask_idx)
        values = np.nan_to_num(days[row_idx]).T
        candidates = (
            _build_solver_matrices(
                _ACTIVE_SOURCE_MASKS[:, :, None] * profiles * observed_mask
            )
            @ values
        )
        explained = (candidates * (profiles @ values)).sum(axis=1)
        active_ids[row_idx] = np.where(
            (candidates >= 0).all(axis=1), explained, -1
        ).argmax(axis=0)
        strengths[row_idx] = candidates[active_ids[row_idx], :, np.arange(len(row_idx))]
    return active_ids, strengths


def _loss_and_gradient(
    profiles: np.ndarray, moments: Moments
) -> tuple[float, np.ndarray]:
    """Return the loss (normalised residual sum of squares plus marker penalty) and its gradient."""
    pattern_ids, sums = moments
    observed_ids, active_ids = np.divmod(pattern_ids, len(_ACTIVE_SOURCE_MASKS))
    masked = (
        _ACTIVE_SOURCE_MASKS[active_ids][:, :, None]
        * profiles
        * _OBSERVED_SPECIES_MASKS[observed_ids][:, None, :]
    )
    solvers = _build_solver_matrices(masked)
    unexplained = (sums - sums @ masked.mT @ solvers) / (
        np.einsum("gii->", sums) or 1.0
    )
    deviation = profiles - _marker_profiles()
    loss = np.einsum("gii->", unexplained) + _MARKER_PENALTY * np.sum(deviation**2)
    return loss, 2 * (_MARKER_PENALTY * deviation - (solvers @ unexplained).sum(axis=0))


def _apportion(days: np.ndarray, profiles: np.ndarray) -> pd.DataFrame:
    _, strengths = _solve_strengths(days, profiles)
    squared_error = np.nansum((days - strengths @ profiles) ** 2, axis=1)
    misfit = np.sqrt(squared_error / np.nansum(days**2, axis=1).clip(min=1e-12))
    totals = strengths * profiles.sum(axis=1)
    return pd.DataFrame(totals, columns=list(MARKERS)).assign(misfit=misfit)
