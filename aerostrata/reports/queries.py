"""Entry points that run each report on the full silver history in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.operators.merge import RUN_HOUR_KEY
from aerostrata.reports import cities, effects, estimates, findings, statistics
from aerostrata.sources.csv_files import csv_reader, csv_writer
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.tables import read_history
from aerostrata.sources.workspace import new_workspace


def classify_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every silver row with its rain flag, wind band, temperature band and hour of day."""
    labelled = effects.classify(read_history(spark, data_dir))
    return labelled.select(
        *RUN_HOUR_KEY, "has_precipitation", "wind_category", "temp_category", "hour"
    )


def precipitation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean pollution in wet and dry hours."""
    return effects.PRECIPITATION.numbered(read_history(spark, data_dir))


def wind_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution per wind-speed band."""
    return effects.WIND.numbered(read_history(spark, data_dir))


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5, temperature, wind speed and humidity per hour of day (GMT)."""
    return effects.HOURLY.of(read_history(spark, data_dir))


def temperature_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 and ozone per temperature band."""
    return effects.TEMPERATURE.numbered(read_history(spark, data_dir))


def humidity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution by humidity band within each temperature band."""
    return effects.humidity_effect(read_history(spark, data_dir))


def weather_condition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube over rain, wind and temperature bands to separate their effects."""
    return effects.weather_condition_cube(read_history(spark, data_dir))


def rain_pm25_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage drop in PM2.5 during rain for each city."""
    return findings.rain_improvement(read_history(spark, data_dir), ["city_name"])


def weather_pollution_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind, temperature and humidity with pollution in each city."""
    return findings.weather_correlations(read_history(spark, data_dir), ["city_name"])


def pm25_extreme_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's hours of day with the highest and the lowest mean PM2.5."""
    return findings.find_extreme_hours(read_history(spark, data_dir), ["city_name"])


def gold_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each date's findings: PM2.5 drop during rain, six correlations and extreme hours."""
    return findings.findings(read_history(spark, data_dir), ["ds"])


def findings_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jackknife standard error and the most influential city per date and finding."""
    return findings.estimate_jackknife_errors(read_history(spark, data_dir))


def overall_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the findings over the full history, as a baseline for the per-date findings."""
    return findings.findings(read_history(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize nine indicators: counts, mean, dispersion, min, max and exact quartiles."""
    return statistics.summary_statistics(read_history(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile silver per date: size, time range, null counts per column and completeness."""
    return statistics.profile_dataset(read_history(spark, data_dir), ["ds"])


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and rank correlations for all pairs of nine indicators."""
    return statistics.correlation_matrix(read_history(spark, data_dir))


def approx_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 99th percentile of nine indicators, per date and overall."""
    return estimates.approximate_quantiles(read_history(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-date HLL sketches and use them to estimate daily and trailing 7-day coverage."""
    sketch_table = DatePartitionedTable(
        spark, new_workspace(spark, "coverage"), estimates.COVERAGE_SKETCHES_SCHEMA
    )
    sketch_table.overwrite_partitions(
        estimates.build_coverage_sketches(read_history(spark, data_dir))
    )
    return estimates.estimate_trailing_coverage(sketch_table.read())


def sampled_wind_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the wind report from a deterministic 5% sample, with standard errors."""
    return estimates.sampled_wind_effect(read_history(spark, data_dir))


def city_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily weather and air-quality metrics per city to CSV and read them back."""
    summary = cities.daily_summary(read_history(spark, data_dir))
    path = new_workspace(spark, "daily-summary")
    csv_writer(summary).save(path)
    # Spark reads empty CSV strings as null, but city_name is never null.
    return csv_reader(spark, summary.schema).load(path).fillna({"city_name": ""})


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily and cumulative growing degree days, and its frost hours."""
    return cities.growing_degree_days(read_history(spark, data_dir))


def pollution_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution by wind direction for each city."""
    return cities.wind_rose(read_history(spark, data_dir))


def most_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most polluted cities per day and include their previous-day rank."""
    return cities.rank_most_polluted_cities(read_history(spark, data_dir))
