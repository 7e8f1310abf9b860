"""Entry points that run the spatial analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.sources.tables import read_history, read_table
from aerostrata.spatial import areas, proximity


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly temperature and air quality from small grid cells to the whole network."""
    return areas.area_rollup(*_history_and_cities(spark, data_dir))


def local_hour_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily pollution cycle in local time, since GMT misaligns it across longitudes."""
    return areas.local_hour_patterns(*_history_and_cities(spark, data_dir))


def nearest_city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city with its three nearest neighbours to find local sources and proxies."""
    return proximity.compare_with_neighbours(*_history_and_cities(spark, data_dir))


def pm25_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 onto a grid to cover the areas between cities."""
    return proximity.interpolate_to_grid(*_history_and_cities(spark, data_dir))


def smog_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regional smog events by clustering the polluted days of nearby cities."""
    return proximity.find_smog_regions(*_history_and_cities(spark, data_dir))


def _history_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir), read_table(spark, data_dir, "cities")
