"""Detect multivariate anomalies: hourly readings that are plausible alone but not in combination.

Dry and wet hours are modelled as separate multivariate normal distributions, with concentrations
and wind on a log scale. Each hour is scored by its Mahalanobis distance over its non-null metrics.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expm1, get, lit, pandas_udf, struct, when

from aerostrata.feeds import METRICS
from aerostrata.functions.bands import has_precipitation
from aerostrata.functions.stats import log_scale
from aerostrata.operators.execution import run_concurrently
from aerostrata.operators.latest import CITY_HOUR_KEY, city_hours
from aerostrata.operators.moments import moments
from aerostrata.sources.workspace import checkpoint

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINEAR_SCALE_METRICS = ("temperature_2m", "relative_humidity_2m", "ozone")
_FEATURES = [f"x_{name}" for name in METRICS]
# Variance floor for near-constant metrics, such as precipitation in dry hours.
_MIN_VARIANCE = 1e-3

# Feature mean and covariance for dry (False) and wet (True) hours.
Model = dict[bool, tuple[np.ndarray, np.ndarray]]


def score_hourly_anomalies(silver: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each city-hour and identify the metric least consistent with the others.

    ``score`` is approximately standard normal for typical hours, regardless of the number of
    ``indicators`` present. Hours above the threshold are flagged as ``unusual``. ``expected`` is
    the value of the ``suspect`` metric predicted from the others. The model is fitted twice,
    excluding first-pass outliers from the second fit so that faulty readings do not bias it.
    """
    features = {
        feature: (
            col(name).cast("double")
            if name in _LINEAR_SCALE_METRICS
            else log_scale(name)
        )
        for feature, name in zip(_FEATURES, METRICS)
    }
    hours = checkpoint(city_hours(silver, METRICS)).withColumns(features)
    inliers = _score_hours(hours, _fit_model(hours)).where(col("score") <= threshold)
    scored = _score_hours(
        hours, _fit_model(checkpoint(inliers.select("precipitation", *_FEATURES)))
    )

    suspect = get(lit(list(METRICS)), "worst")
    expected = when(suspect.isin(*_LINEAR_SCALE_METRICS), col("implied")).otherwise(
        expm1("implied")
    )
    return scored.select(
        *CITY_HOUR_KEY,
        "indicators",
        F.round("score", 4).alias("score"),
        (col("score") > threshold).alias("unusual"),
        suspect.alias("suspect"),
        get(array(*METRICS), "worst").alias("observed"),
        F.round(expected, 2).alias("expected"),
    )


def _fit_model(hours: DataFrame) -> Model:
    regimes = {
        is_wet: hours.where(has_precipitation() == is_wet) for is_wet in (False, True)
    }
    fits = run_concurrently(
        *(partial(moments, df, _FEATURES) for df in regimes.values())
    )
    variance_floor = _MIN_VARIANCE * np.eye(len(_FEATURES))
    return {
        is_wet: (fit.mean, fit.covariance + variance_floor)
        for is_wet, fit in zip(regimes, fits)
        if fit.count > len(_FEATURES)
    }


def _score_hours(hours: DataFrame, model: Model) -> DataFrame:
    @pandas_udf("indicators int, score double, worst int, implied double")
    def score_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _score_batch(batch.to_numpy(dtype=float), model)

    return hours.withColumn("verdict", score_udf(struct(*_FEATURES))).select(
        "*", "verdict.*"
    )


def _score_batch(values: np.ndarray, model: Model) -> pd.DataFrame:
    """Score each row against its closest distribution, or as 0 if the row or model is empty."""
    is_present = ~np.isnan(values)
    min_sq_distance, suspect_indices, expected = np.full((3, len(values)), np.nan)
    presence_masks = is_present @ 2 ** np.arange(is_present.shape[1])
    for mask in np.unique(presence_masks[presence_masks > 0]):
        rows = np.flatnonzero(presence_masks == mask)
        cols = np.flatnonzero(is_present[rows[0]])
        for mean, covariance in model.values():
            precision = np.linalg.inv(covariance[np.ix_(cols, cols)])
            deviation = values[np.ix_(rows, cols)] - mean[cols]
            weighted_dev = deviation @ precision
            sq_distance = (weighted_dev * deviation).sum(axis=1)
            is_closer = ~(sq_distance >= min_sq_distance[rows])
            closer_rows = rows[is_closer]
            weighted_dev = weighted_dev[is_closer]
            # weighted_dev / diag(precision) is each value's residual conditional on the others.
            suspect = (weighted_dev**2 / np.diag(precision)).argmax(axis=1)
            residual = (weighted_dev / np.diag(precision))[
                np.arange(len(closer_rows)), suspect
            ]
            min_sq_distance[closer_rows], suspect_indices[closer_rows] = (
                sq_distance[is_closer],
                cols[suspect],
            )
            expected[closer_rows] = values[closer_rows, cols[suspect]] - residual
    # The Wilson-Hilferty cube root transform maps chi-squared to approximately standard normal.
    n_present = is_present.sum(axis=1)
    dof = n_present.clip(min=1)
    score = (np.cbrt(min_sq_distance / dof) - 1 + 2 / (9 * dof)) / np.sqrt(
        2 / (9 * dof)
    )
    return pd.DataFrame(
        {
            "indicators": n_present,
            "score": np.nan_to_num(score),
            "worst": suspect_indices,
            "implied": expected,
        }
    )
