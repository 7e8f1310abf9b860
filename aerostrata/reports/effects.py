"""Mean pollution under different weather conditions.

Input rows are not deduplicated, and cities are pooled unless ``group_cols`` includes the city.
Grouping keys have low cardinality, so each task reduces its rows to a few sums before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, row_number, when
from pyspark.sql.types import StructType

from aerostrata.functions.bands import (
    TEMPERATURE_BANDS,
    WIND_BANDS,
    humidity_band,
    has_precipitation,
)
from aerostrata.operators.subtotals import mean_names, pooled_means, subtotals
from aerostrata.sources.tables import make_schema


def classify(silver: DataFrame, null_label: str | None = None) -> DataFrame:
    """Label each row with its rain flag, wind band, temperature band and hour of day."""
    return silver.withColumns(
        {
            "has_precipitation": has_precipitation(),
            "wind_category": WIND_BANDS.label(null_label),
            "temp_category": TEMPERATURE_BANDS.label(null_label),
            "hour": hour("time"),
        }
    )


def _pooled_aggregates(means: dict[str, str]) -> list[Column]:
    return [*pooled_means(means), F.sum("rows").alias("count")]


@dataclass(frozen=True)
class Report:
    """A report of indicator means per ``bucket`` (a ``classify`` column), sorted by ``order``."""

    name: str
    bucket: str
    bucket_type: str
    means: dict[str, str]
    order: str

    @property
    def schema(self) -> StructType:
        """The schema of the report's CSV file."""
        mean_types = dict.fromkeys(self.means, "double")
        return make_schema(
            **{self.bucket: self.bucket_type}, **mean_types, count="long"
        )

    def of(self, silver: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute the report from silver rows, grouped by ``group_cols`` and the bucket."""
        totals = subtotals(
            classify(silver), [*group_cols, self.bucket], self.means.values()
        )
        return self.roll_up(totals, group_cols)

    def roll_up(self, totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute the report from ``subtotals`` at the report's grain or finer."""
        return totals.groupBy(*group_cols, self.bucket).agg(
            *_pooled_aggregates(self.means)
        )

    def numbered(self, silver: DataFrame) -> DataFrame:
        """Compute the overall report and add a ``position`` row number to the small result."""
        position = row_number().over(Window.orderBy(self.order))
        return self.of(silver).withColumn("position", position)


# Downstream consumers depend on the file names, columns and row order of these reports.
# Despite its name, "humidity_df" holds temperature bands; `humidity_effect` adds humidity bands.
PRECIPITATION = Report(
    "precipitation",
    "has_precipitation",
    "boolean",
    mean_names("pm2_5", "pm10", "ozone", "carbon_monoxide"),
    order="has_precipitation",
)
WIND = Report(
    "wind",
    "wind_category",
    "string",
    mean_names("pm2_5", "pm10", "ozone", avg_wind_speed="wind_speed_10m"),
    order="avg_wind_speed",
)
HOURLY = Report(
    "hourly_patterns",
    "hour",
    "integer",
    mean_names("pm2_5", "temperature_2m", "wind_speed_10m", "relative_humidity_2m"),
    order="hour",
)
TEMPERATURE = Report(
    "humidity_df",
    "temp_category",
    "string",
    mean_names("pm2_5", "ozone", avg_temperature="temperature_2m"),
    order="avg_temperature",
)
REPORTS = (PRECIPITATION, WIND, HOURLY, TEMPERATURE)


def humidity_effect(silver: DataFrame) -> DataFrame:
    """Compute mean pollution by humidity band within each temperature band."""
    group_cols = ["temp_category", "humidity_from"]
    means = mean_names("pm2_5", "ozone", avg_humidity="relative_humidity_2m")
    banded = classify(silver).withColumn("humidity_from", humidity_band())
    return (
        subtotals(banded, group_cols, means.values())
        .groupBy(group_cols)
        .agg(*_pooled_aggregates(means))
    )


def weather_condition_cube(silver: DataFrame) -> DataFrame:
    """Compute a cube of mean pollution by rain, wind and temperature; ``all`` marks a subtotal.

    The cube runs on at most 60 pre-aggregated rows, which avoids expanding the input eightfold.
    """
    dimensions = ["rain", "wind_category", "temp_category"]
    means = mean_names("pm2_5", "pm10", "ozone")
    rain = (
        when(has_precipitation(), "wet")
        .when(~has_precipitation(), "dry")
        .otherwise("unknown")
    )
    totals = subtotals(
        classify(silver).withColumn("rain", rain), dimensions, means.values()
    )
    return (
        totals.cube(dimensions)
        .agg(*_pooled_aggregates(means))
        .fillna("all", dimensions)
    )
