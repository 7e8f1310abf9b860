"""Clustering and fixed-effects models for comparing cities."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from aerostrata.functions.constants import collection_literal
from aerostrata.operators.execution import collect_small
from aerostrata.operators.kmeans import kmeans
from aerostrata.operators.latest import daily_pm2_5
from aerostrata.operators.moments import moments
from aerostrata.sources.workspace import checkpoint

CLIMATE_FEATURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "pm2_5",
    "ozone",
)


def climate_clusters(silver_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster cities by mean weather and pollution, labelling each cluster by its first city name."""
    # Round so that floating-point summation order cannot make identical profiles differ.
    means = (F.round(avg(name), 10).alias(name) for name in CLIMATE_FEATURES)
    profiles_df = silver_df.groupBy("city_name").agg(
        avg("pm2_5").alias("avg_pm2_5"), *means
    )
    profiles_df = checkpoint(profiles_df.dropna())
    stats = moments(profiles_df, CLIMATE_FEATURES)
    standardised = {
        name: (col(name) - float(mean)) / float(stddev) if stddev else lit(0.0)
        for name, mean, stddev in zip(CLIMATE_FEATURES, stats.mean, stats.spread)
    }
    points_df = checkpoint(profiles_df.withColumns(standardised))
    assigned_df = kmeans(points_df, "city_name", CLIMATE_FEATURES, num_clusters)
    first_cities = sorted(
        assigned_df.groupBy("cluster").agg(F.min("city_name")).collect()
    )
    cluster_names = collection_literal(
        [name for _, name in first_cities], "array<string>"
    )
    cluster = get(cluster_names, "cluster").alias("cluster")
    return assigned_df.select("city_name", cluster, "distance", "avg_pm2_5")


def city_and_day_effects(silver_df: DataFrame) -> DataFrame:
    """Estimate each city's PM2.5 level, adjusted for the days on which it was polled.

    Fits the two-way fixed-effects model daily mean = city level + day effect by least squares.
    A city's level is its mean minus its mean day effect, leaving one unknown per calendar day.
    These are solved by conjugate gradients, with one Spark pass per iteration over the distinct
    sets of polled days.
    """
    # The collected list is bounded: at most one entry per calendar day for each city.
    observed = sort_array(collect_list(struct("day", "avg_pm2_5"))).alias("observed")
    by_city = daily_pm2_5(silver_df).groupBy("city_name")
    cities_df = checkpoint(by_city.agg(avg("avg_pm2_5").alias("raw_pm2_5"), observed))
    daily_stats = sorted(
        collect_small(
            cities_df.select("raw_pm2_5", inline("observed"))
            .groupBy("day")
            .agg(count("*"), F.sum(col("avg_pm2_5") - col("raw_pm2_5")))
        )
    )
    city_counts, demeaned_sums = (
        np.array([row[column] for row in daily_stats], float) for column in (1, 2)
    )
    days = collection_literal([str(row.day) for row in daily_stats], "array<date>")
    day_indices = transform("observed.day", lambda day: array_position(days, day) - 1)
    cities_df = cities_df.withColumn("slots", day_indices)
    schedules_df = checkpoint(cities_df.groupBy("slots").count())

    def with_mean_effect(df: DataFrame, effects: np.ndarray) -> DataFrame:
        effects_by_day = collection_literal(effects.tolist(), "array<double>")
        total = aggregate(
            "slots", lit(0.0), lambda acc, day_idx: acc + effects_by_day[day_idx]
        )
        return df.withColumn("mean_effect", total / size("slots"))

    def predict_demeaned_sums(effects: np.ndarray) -> np.ndarray:
        """Return each day's total deviation from the city means implied by these day effects."""
        effect_sums_df = (
            with_mean_effect(schedules_df, effects)
            .select(explode("slots").alias("slot"), "count", "mean_effect")
            .groupBy("slot")
            .agg(F.sum(col("count") * col("mean_effect")))
        )
        result = city_counts * effects
        for day_idx, total in effect_sums_df.collect():
            result[day_idx] -= total
        return result

    effects = _conjugate_gradients(predict_demeaned_sums, demeaned_sums, city_counts)
    return with_mean_effect(cities_df, effects).select(
        "city_name",
        size("slots").cast("bigint").alias("days"),
        "raw_pm2_5",
        (col("raw_pm2_5") - col("mean_effect")).alias("adjusted_pm2_5"),
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for the ``x`` with the minimum weighted norm.

    When day effects are weighted by observation count, this solution sums to zero within every
    connected component of cities and days, so the components need not be computed.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / weights
    error = residual @ direction
    tolerance = 1e-22 * max(error, weights.sum())
    for _ in range(10 * len(rhs) + 10):
        if error <= tolerance:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, previous_error = residual @ (residual / weights), error
        direction = residual / weights + error / previous_error * direction
    raise ArithmeticError("The day effects did not converge")
