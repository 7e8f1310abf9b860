"""Gap detection and interpolation for each city's PM2.5 series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)

from aerostrata.functions.clock import HOUR, MICROSECOND, whole_periods
from aerostrata.functions.stats import snap_to_zero
from aerostrata.operators.latest import CITY_HOUR_KEY, get_latest_non_null_hours
from aerostrata.operators.timeline import CITY_TIMELINE


def missing_hours(silver: DataFrame) -> DataFrame:
    """Find gaps between two non-null values where no run reported PM2.5.

    ``null_hours`` counts the hours in a gap that have rows, but only with null PM2.5.
    """
    hours = silver.groupBy(CITY_HOUR_KEY).agg(
        F.max(isnotnull("pm2_5")).alias("covered")
    )
    gaps = CITY_TIMELINE.stretches(
        hours, hit=col("covered"), shortest=2 * HOUR
    ).dropna()
    missing_count = whole_periods(col("last_before"), col("next_after"), HOUR) - 1
    return gaps.select(
        "city_name",
        "last_before",
        "next_after",
        missing_count.alias("missing_hours"),
        col("misses").alias("null_hours"),
    )


def fill_short_gaps(silver: DataFrame, max_missing_hours: int = 6) -> DataFrame:
    """Linearly interpolate short gaps in each city's hourly PM2.5, flagging new rows ``filled``."""
    max_span = (max_missing_hours + 1) * HOUR
    micros_per_hour = HOUR // MICROSECOND
    value = col("pm2_5")
    span = col("span")
    step = col("step")
    window = CITY_TIMELINE.in_order()
    last_step = when(
        span <= max_span // MICROSECOND, ceil(span / micros_per_hour) - 1
    ).otherwise(0)
    interpolated = snap_to_zero(
        value + (col("next_value") - value) * (step * micros_per_hour / span)
    )
    return (
        CITY_TIMELINE.in_blocks(
            get_latest_non_null_hours(silver, "pm2_5"), ahead=max_span
        )
        .withColumns(
            {
                "span": lead("clock").over(window) - col("clock"),
                "next_value": lead(value).over(window),
            }
        )
        .filter(~col("borrowed"))
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "city_name",
            (col("time") + step * lit(HOUR)).alias("time"),
            when(step > 0, interpolated).otherwise(value).alias("pm2_5"),
            (step > 0).alias("filled"),
        )
    )
