"""Definitions of the polled feeds, their indicators and their schemas."""

from dataclasses import dataclass

from pyspark.sql.types import DataType, DoubleType, LongType, StructType

# Indicators that the feeds return as integers; all others may be fractional.
INTEGER_INDICATORS = ("relative_humidity_2m", "wind_direction_10m")


def indicator_type(indicator: str) -> DataType:
    """Return the Spark data type used to store an indicator."""
    return LongType() if indicator in INTEGER_INDICATORS else DoubleType()


@dataclass(frozen=True)
class Feed:
    """An API endpoint that returns hourly indicator values for a latitude and longitude."""

    name: str
    url: str
    indicators: tuple[str, ...]

    @property
    def document_schema(self) -> str:
        """DDL schema of the retained response fields: parallel arrays under ``hourly``."""
        types = {name: indicator_type(name).simpleString() for name in self.indicators}
        fields = (
            f"`{name}` array<{dtype}>"
            for name, dtype in ({"time": "string"} | types).items()
        )
        return f"hourly struct<{', '.join(fields)}>"


def bronze_schema(indicators: tuple[str, ...]) -> StructType:
    """Build the bronze schema: one row per run, city and forecast hour, with ``time`` unparsed."""
    schema = (
        StructType()
        .add("ds", "date")
        .add("run_at", "timestamp_ntz")
        .add("time", "string")
    )
    for indicator in indicators:
        schema.add(indicator, indicator_type(indicator))
    return schema.add("city_name", "string")


# The two standard feeds: directory name, public endpoint and indicators in request order.
WEATHER = Feed(
    "weather_data",
    "https://api.open-meteo.com/v1/forecast",
    (
        "temperature_2m",
        "relative_humidity_2m",
        "precipitation",
        "wind_speed_10m",
        "wind_direction_10m",
    ),
)
AIR_QUALITY = Feed(
    "air_quality_data",
    "https://air-quality-api.open-meteo.com/v1/air-quality",
    ("pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone"),
)
STANDARD_FEEDS = (WEATHER, AIR_QUALITY)

SOIL_INDICATORS = ("soil_temperature", "soil_moisture", "precipitation")
POLLUTANTS = AIR_QUALITY.indicators
INDICATORS = WEATHER.indicators + POLLUTANTS

# Wind direction is an angle, so its arithmetic mean, variance and correlations are not meaningful.
METRICS = tuple(name for name in INDICATORS if name != "wind_direction_10m")

# An hour counts as polluted above this PM2.5 concentration, in μg/m³.
POLLUTED_PM2_5 = 25
