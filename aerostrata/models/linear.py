"""Least-squares regression and PCA, computed from moments aggregated in a single Spark pass."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when

from aerostrata.feeds import METRICS
from aerostrata.functions.stats import is_non_constant
from aerostrata.operators.latest import city_hours
from aerostrata.operators.moments import Moments, moments
from aerostrata.sources.tables import create_small_df

WEATHER_PREDICTORS = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)

# A variance ratio below this is floating-point noise, so the relationship is treated as exact.
_EXACT_FIT_TOLERANCE = 1e-12


def weather_regression(
    silver_df: DataFrame,
    target: str = "pm2_5",
    predictors: Sequence[str] = WEATHER_PREDICTORS,
) -> DataFrame:
    """Fit a multiple regression over all city-hours and return coefficients and standard errors.

    The result is empty if there are too few observations or the solution is not unique.
    """
    columns = [*predictors, target]
    # Any row is close enough to the data to serve as the origin, and fetching one needs no shuffle.
    origin = silver_df.select(columns).dropna().first() or [0.0] * len(columns)
    estimates = _least_squares(moments(city_hours(silver_df, columns), columns, origin))
    rows = [
        (term, *values) for term, values in zip(["intercept", *predictors], estimates)
    ]
    schema = "term string, coefficient double, std_error double, hours long, r_squared double"
    return create_small_df(silver_df.sparkSession, rows, schema)


def _least_squares(stats: Moments) -> list[tuple]:
    """Regress the last column on the others, returning a row for the intercept and each slope."""
    dof = stats.count - len(stats.mean)
    correlation = stats.correlation[:-1, :-1]
    stddev = stats.spread[:-1]
    if (
        dof <= 0
        or not stddev.all()
        or np.linalg.eigvalsh(correlation)[0] < _EXACT_FIT_TOLERANCE
    ):
        return []
    precision = np.linalg.inv(correlation) / np.outer(stddev, stddev)
    means = stats.mean[:-1]
    target_cov = stats.covariance[-1, :-1]
    target_var = stats.spread[-1] ** 2
    slopes = precision @ target_cov
    residual_var = target_var - slopes @ target_cov
    residual_var = (
        residual_var if residual_var > _EXACT_FIT_TOLERANCE * target_var else 0.0
    )
    variance_factors = np.array([1 + means @ precision @ means, *np.diag(precision)])
    std_errors = np.sqrt(residual_var / dof * variance_factors)
    r_squared = 1 - residual_var / target_var if target_var else None
    coefficients = [stats.mean[-1] - slopes @ means, *slopes]
    return [
        (value, error, stats.count, r_squared)
        for value, error in zip(coefficients, std_errors)
    ]


def city_ozone_models(silver_df: DataFrame, min_hours: int = 48) -> DataFrame:
    """Regress ozone on temperature and humidity per city; estimates are null if not unique.

    Two-predictor regression has a closed-form solution, so a single aggregation fits every model
    without collecting a city's rows in one task.
    """
    hourly_df = city_hours(
        silver_df, ["temperature_2m", "relative_humidity_2m", "ozone"]
    )
    stats_df = (
        hourly_df.drop("time", "run_at")
        .toDF("city_name", "t", "h", "o")
        .dropna()
        .groupBy("city_name")
        .agg(
            count("*").alias("hours"),
            (is_non_constant("t") & is_non_constant("h")).alias("both_vary"),
            *(avg(name).alias(name) for name in "tho"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("tt", "th", "hh", "to", "ho", "oo")
            ),
        )
    )
    t_mean, h_mean, o_mean, var_t, cov_th, var_h, cov_to, cov_ho, var_o = (
        stats_df[name] for name in stats_df.columns[3:]
    )
    det = var_t * var_h - cov_th * cov_th
    det = when(col("both_vary") & (det > _EXACT_FIT_TOLERANCE * var_t * var_h), det)
    t_slope = (cov_to * var_h - cov_ho * cov_th) / det
    h_slope = (cov_ho * var_t - cov_to * cov_th) / det
    residual_var = var_o - t_slope * cov_to - h_slope * cov_ho
    return stats_df.filter(col("hours") >= min_hours).select(
        "city_name",
        "hours",
        (o_mean - t_slope * t_mean - h_slope * h_mean).alias("intercept"),
        t_slope.alias("temperature_slope"),
        h_slope.alias("humidity_slope"),
        when(residual_var <= _EXACT_FIT_TOLERANCE * var_o, 0.0)
        .otherwise(sqrt(residual_var))
        .alias("rmse"),
    )


def principal_components(
    silver_df: DataFrame, num_components: int = 3, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return the top principal components of the standardised metrics.

    Each component's sign is chosen so that its largest-magnitude loading is positive. The result
    is empty if there are no more complete rows than metrics, or if any metric is constant.
    """
    stats = moments(silver_df, metrics)
    rows = []
    if stats.count > len(metrics) and stats.spread.all():
        eigenvalues, eigenvectors = np.linalg.eigh(stats.correlation)
        for rank in range(1, num_components + 1):
            component, variance_ratio = eigenvectors[:, -rank], eigenvalues[
                -rank
            ] / len(metrics)
            top_loading = component[
                np.abs(component) >= np.abs(component).max() - _EXACT_FIT_TOLERANCE
            ][0]
            loadings = zip(metrics, component * np.sign(top_loading))
            rows += [
                (rank, metric, loading, variance_ratio) for metric, loading in loadings
            ]
    schema = "component int, indicator string, loading double, explained_share double"
    return create_small_df(silver_df.sparkSession, rows, schema)
