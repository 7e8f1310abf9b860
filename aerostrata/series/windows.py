"""Rolling windows over each city's hourly series. Frames are time-based, not row-based."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    regr_count,
    sort_array,
    struct,
    when,
)

from aerostrata.functions.clock import DAY, HOUR, MICROSECOND, period_index
from aerostrata.functions.stats import pearson
from aerostrata.operators.latest import CITY_HOUR_KEY, city_hours
from aerostrata.operators.timeline import CITY_TIMELINE, Timeline


def rolling_means(silver: DataFrame) -> DataFrame:
    """Compute rolling 24-hour particulate and 8-hour ozone means, requiring 75% coverage."""

    def rolling_mean(indicator: str, hours: int) -> Column:
        window = CITY_TIMELINE.trailing(hours * HOUR)
        return when(
            count(indicator).over(window) >= 0.75 * hours, avg(indicator).over(window)
        )

    return (
        CITY_TIMELINE.in_blocks(
            city_hours(silver, ["pm2_5", "pm10", "ozone"]), back=DAY
        )
        .select(
            *CITY_HOUR_KEY,
            rolling_mean("pm2_5", 24).alias("pm2_5_24h"),
            rolling_mean("pm10", 24).alias("pm10_24h"),
            rolling_mean("ozone", 8).alias("ozone_8h"),
            count("pm2_5").over(CITY_TIMELINE.trailing(DAY)).alias("pm2_5_hours"),
            "borrowed",
        )
        .filter(~col("borrowed"))
        .drop("borrowed")
    )


def lagged_correlations(
    silver: DataFrame,
    predictors: Sequence[str] = ("wind_speed_10m", "precipitation"),
    max_lag_hours: int = 24,
) -> DataFrame:
    """Correlate each predictor with the same city's PM2.5 from 0 to ``max_lag_hours`` later.

    Pairs are generated and partially aggregated within each city-week, so they are not shuffled.
    """
    micros_per_hour = HOUR // MICROSECOND
    # Only timestamps with the same offset into the hour can pair. A block has at most one per
    # hour, so it fits in a small array where each row's lagged matches are in the next entries.
    timeline = Timeline(["city_name", "phase"])
    hours = city_hours(silver, [*predictors, "pm2_5"])
    hours = hours.withColumn(
        "phase", period_index(col("time"), MICROSECOND) % micros_per_hour
    )
    entry = struct("clock", "borrowed", "pm2_5", *predictors)
    lookahead_entries = F.slice("series", col("index") + 1, max_lag_hours + 1)
    lag = ((col("later.clock") - col("now.clock")) / micros_per_hour).cast("int")
    pairs = (
        timeline.in_blocks(hours, ahead=max_lag_hours * HOUR)
        .groupBy(*timeline.keys, "block")
        .agg(sort_array(collect_list(entry)).alias("series"))
        .select("series", posexplode("series").alias("index", "now"))
        .filter(~col("now.borrowed"))
        .select("now", explode(lookahead_entries).alias("later"))
        .select(
            lag, *(col("now")[predictor] for predictor in predictors), "later.pm2_5"
        )
        .toDF("lag_hours", *predictors, "pm2_5")
        .filter(col("lag_hours") <= max_lag_hours)
    )
    all_lags = silver.sparkSession.range(0, max_lag_hours + 1, numPartitions=1)
    all_lags = all_lags.select(col("id").cast("int").alias("lag_hours"))
    predictor_stats = (
        struct(
            lit(predictor).alias("driver"),
            regr_count(predictor, "pm2_5").alias("pairs"),
            pearson(predictor, "pm2_5").alias("correlation"),
        )
        for predictor in predictors
    )
    return (
        pairs.unionByName(all_lags, allowMissingColumns=True)
        .groupBy("lag_hours")
        .agg(array(*predictor_stats).alias("figures"))
        .select("lag_hours", inline("figures"))
        .select("driver", "lag_hours", "pairs", "correlation")
    )
