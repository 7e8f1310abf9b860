"""Entry points that fit each model to the silver history in an input data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.models import anomalies, apportionment, cities, linear, prediction
from aerostrata.sources.tables import read_history
from aerostrata.sources.workspace import new_workspace

# The holdout set used to evaluate predictions starts this long before the latest run date.
_HOLDOUT_PERIOD = timedelta(days=4)


def pm25_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint effect of temperature, humidity, rain and wind on PM2.5."""
    return linear.weather_regression(read_history(spark, data_dir))


def city_ozone_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-city regression of ozone on temperature and humidity."""
    return linear.city_ozone_models(read_history(spark, data_dir))


def indicator_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the weather and pollutant metrics."""
    return linear.principal_components(read_history(spark, data_dir))


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters so that reports aggregate only similar cities."""
    return cities.climate_clusters(read_history(spark, data_dir))


def city_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust PM2.5 for day effects so that cities polled on different days are comparable."""
    return cities.city_and_day_effects(read_history(spark, data_dir))


def pm25_exceedance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a weather-based PM2.5 exceedance classifier, then score the holdout set."""
    history_df = read_history(spark, data_dir)
    model_dir = new_workspace(spark, "exceedance-model")
    return prediction.exceedance_probabilities(
        history_df, _get_holdout_cutoff(history_df), model_dir
    )


def pm25_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a day-ahead hourly PM2.5 forecast model, then score the holdout set."""
    history_df = read_history(spark, data_dir)
    model_dir = new_workspace(spark, "next-day-model")
    return prediction.next_day_forecast(
        history_df, _get_holdout_cutoff(history_df), model_dir
    )


def unusual_hour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per city-hour to detect feed errors that pass the range checks."""
    return anomalies.score_hourly_anomalies(read_history(spark, data_dir))


def pollution_source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each city's daily pollution to traffic, heating, dust and background sources."""
    profiles_dir = new_workspace(spark, "source-profiles")
    return apportionment.source_contributions(
        read_history(spark, data_dir), profiles_dir
    )


def _get_holdout_cutoff(history_df: DataFrame) -> date:
    return (history_df.agg(F.max("ds")).first()[0] or date.max) - _HOLDOUT_PERIOD
