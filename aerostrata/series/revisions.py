"""Track how the forecast for each city-hour changes between runs.

Most city-hours have few runs and fit in one window partition. A city polled on demand can have
any number of runs for one hour. To limit skew, these hot keys are split into blocks by run hour,
and cross-block windows process only one summary row per block.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from aerostrata.functions.clock import DAY, HOUR, period_index, whole_periods
from aerostrata.functions.stats import snap_to_zero
from aerostrata.operators.joins import is_hot_key
from aerostrata.operators.latest import CITY_HOUR_KEY

_BLOCK_KEY = [*CITY_HOUR_KEY, "block"]


def build_revision_history(
    silver: DataFrame, indicator: str = "temperature_2m"
) -> DataFrame:
    """Build an SCD Type 2 history of the forecast values for each city-hour.

    A new version starts when the value differs from the previous run, using a null-safe
    comparison. The latest version of each city-hour has a null ``valid_to``.
    """
    value = col(indicator)
    position = col("position")
    changed = col("changed")
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("run_at")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_hot = is_hot_key(silver, CITY_HOUR_KEY)
    candidate_starts = (
        _deduplicate_forecasts(silver, [indicator], is_hot)
        .withColumns(
            {
                "position": row_number().over(block_window),
                "previous": lag(value).over(block_window),
                "size": count("*").over(full_block_window),
            }
        )
        .withColumn("changed", (position > 1) & ~value.eqNullSafe(col("previous")))
        .filter(changed | (position == 1))
        .withColumns(
            {
                "number": row_number().over(block_window),
                "until": lead("run_at").over(block_window),
                "following": lead(position).over(block_window),
            }
        )
    )
    # A block with no context row is the only block for its city-hour, so it starts a version.
    starts_version = coalesce("opens_version", lit(True))
    next_position = coalesce("following", "next_position", col("size") + 1)
    version = (
        zeroifnull("versions_before") + col("number") - (~starts_version).cast("int")
    )
    return (
        candidate_starts.join(
            _block_context(candidate_starts.filter(is_hot), indicator),
            _BLOCK_KEY,
            "left",
        )
        .filter(changed | starts_version)
        .select(
            *CITY_HOUR_KEY,
            version.cast("int").alias("version"),
            value,
            col("run_at").alias("valid_from"),
            coalesce("until", "next_start").alias("valid_to"),
            (next_position - position).alias("runs"),
        )
    )


def get_versions_as_of(history: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return the versions from ``build_revision_history`` that were valid at ``as_of_time``."""
    as_of = lit(as_of_time.isoformat()).cast("timestamp_ntz")
    is_expired = (col("valid_to") <= as_of).eqNullSafe(True)
    active_versions = history.filter((col("valid_from") <= as_of) & ~is_expired)
    return active_versions.select(as_of.alias("as_of"), *history.drop("runs").columns)


def drift_by_lead_time(
    silver: DataFrame,
    indicators: Sequence[str] = ("temperature_2m", "wind_speed_10m", "pm2_5", "ozone"),
) -> DataFrame:
    """Compute bias, MAE and RMSE against each hour's final forecast, by whole days of lead time."""
    is_hot = is_hot_key(silver, CITY_HOUR_KEY)
    runs = _deduplicate_forecasts(silver, indicators, is_hot)
    latest_forecast = F.max(struct("run_at", *indicators))
    latest_across_blocks = (
        F.max(latest_forecast).over(Window.partitionBy(CITY_HOUR_KEY)).alias("final")
    )
    run_at, error = col("run_at"), col("error")
    return (
        runs.withColumn(
            "last_of_block", latest_forecast.over(Window.partitionBy(_BLOCK_KEY))
        )
        .join(
            runs.filter(is_hot).groupBy(_BLOCK_KEY).agg(latest_across_blocks),
            _BLOCK_KEY,
            "left",
        )
        .withColumn("final", coalesce("final", "last_of_block"))
        .filter((run_at < col("final.run_at")) & (run_at <= col("time")))
        .select(
            whole_periods(run_at, col("time"), DAY).cast("int").alias("lead_days"),
            *((col(name) - col("final")[name]).alias(name) for name in indicators),
        )
        .unpivot("lead_days", list(indicators), "indicator", "error")
        .filter(error.isNotNull())
        .groupBy("indicator", "lead_days")
        .agg(
            count("*").alias("pairs"),
            snap_to_zero(avg(error)).alias("bias"),
            snap_to_zero(avg(F.abs(error))).alias("mae"),
            snap_to_zero(sqrt(avg(error * error))).alias("rmse"),
        )
    )


def _deduplicate_forecasts(
    silver: DataFrame, indicators: Sequence[str], is_hot: Column
) -> DataFrame:
    """Deduplicate by city, hour and run, keeping max values; assign a ``block`` to hot keys."""
    max_values = (F.max(name).alias(name) for name in indicators)
    runs = silver.groupBy(*CITY_HOUR_KEY, "run_at").agg(*max_values)
    return runs.withColumn("block", when(is_hot, period_index(col("run_at"), HOUR)))


def _block_context(candidate_starts: DataFrame, indicator: str) -> DataFrame:
    """Compute the cross-block offsets and boundaries needed to number and close versions.

    ``next_start`` is the first version start after the block. ``next_position`` is its position
    relative to the block's first run, or one past the final run if no later version exists.
    """
    changed = col("changed")
    starts_version = col("opens_version")
    blocks = candidate_starts.groupBy(_BLOCK_KEY).agg(
        F.max("size").alias("size"),
        count_if(changed).alias("changes"),
        F.min("run_at").alias("first_run"),
        min_by(indicator, "position").alias("first_value"),
        max_by(indicator, "position").alias("last_value"),
        F.min(when(changed, col("run_at"))).alias("change_run"),
        F.min(when(changed, col("position"))).alias("change_position"),
    )
    city_hour_window = Window.partitionBy(CITY_HOUR_KEY).orderBy("block")
    preceding_window = city_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.partitionBy(CITY_HOUR_KEY).orderBy(desc("block"))
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_version = col("first_value").eqNullSafe(
        lag("last_value").over(city_hour_window)
    )
    runs_before = col("runs_before")
    start_time = when(starts_version, col("first_run")).otherwise(col("change_run"))
    start_position = runs_before + when(starts_version, 1).otherwise(
        col("change_position")
    )
    end_position = col("size") + zeroifnull(F.sum("size").over(following_window)) + 1
    next_position = coalesce(
        F.min(start_position).over(following_window) - runs_before, end_position
    )
    version_count = col("changes") + starts_version.cast("int")
    return blocks.withColumns(
        {
            "opens_version": (row_number().over(city_hour_window) == 1)
            | ~continues_version,
            "runs_before": zeroifnull(F.sum("size").over(preceding_window)),
        }
    ).select(
        *_BLOCK_KEY,
        starts_version,
        zeroifnull(F.sum(version_count).over(preceding_window)).alias(
            "versions_before"
        ),
        F.min(start_time).over(following_window).alias("next_start"),
        next_position.alias("next_position"),
    )
