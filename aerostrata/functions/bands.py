"""Weather bands used to bucket hourly readings in reports."""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, get, least, lit, when


@dataclass(frozen=True)
class Bands:
    """Labelled indicator bins: ascending upper bounds in ``limits``, overflow label in ``top``."""

    indicator: str
    within: Callable[[Column, float], Column]
    limits: dict[float, str]
    top: str

    def label(self, null_label: str | None = None) -> Column:
        """Return each row's band label. Nulls map to ``null_label`` if given, otherwise ``top``."""
        value = col(self.indicator)
        band = when(value.isNull(), self.top if null_label is None else null_label)
        for upper_bound, name in self.limits.items():
            band = band.when(self.within(value, upper_bound), name)
        return band.otherwise(self.top)


# Thresholds and labels match the published reports.
WIND_BANDS = Bands(
    "wind_speed_10m",
    operator.le,
    {3: "Light (0-3 km/h)", 7: "Gentle (3-7 km/h)", 12: "Moderate (7-12 km/h)"},
    "Strong (>12 km/h)",
)
TEMPERATURE_BANDS = Bands(
    "temperature_2m",
    operator.lt,
    {0: "Below 0°C", 10: "0-10°C", 20: "10-20°C", 30: "20-30°C"},
    "Above 30°C",
)

COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def has_precipitation() -> Column:
    """Return whether the hour had any precipitation, or null if unknown."""
    return col("precipitation") > 0


def humidity_band() -> Column:
    """Return the lower bound of the 20-point humidity band, or null if missing or out of range."""
    humidity = col("relative_humidity_2m")
    lower_bound = least(floor(humidity / 20) * 20, lit(80))
    return when(humidity.between(0, 100), lower_bound.cast("int"))


def wind_sector() -> Column:
    """Return the compass sector the wind comes from, or null if missing or out of range."""
    direction = col("wind_direction_10m")
    index = (floor((direction + 22.5) / 45) % 8).cast("int")
    return when(direction.between(0, 360), get(lit(COMPASS_SECTORS), index))
