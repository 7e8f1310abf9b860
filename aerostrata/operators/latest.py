"""Select the latest forecast run. Runs forecast days ahead, so each hour appears in many runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull, struct

from aerostrata.functions.clock import forecast_day
from aerostrata.operators.joins import Scope

CITY_HOUR_KEY = ["city_name", "time"]


def city_hours(silver: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return one row per city and hour with the latest ``run_at`` and that run's values.

    Duplicate hours within a run resolve to each indicator's maximum. Nulls are never filled from
    older runs. Structs compare field by field with nulls first, so a single max per indicator is
    enough. This allows partial aggregation before the shuffle and is idempotent.
    """
    latest_values = [
        F.max(struct("run_at", name))[name].alias(name) for name in indicators
    ]
    return silver.groupBy(CITY_HOUR_KEY).agg(
        F.max("run_at").alias("run_at"), *latest_values
    )


def get_latest_non_null_hours(silver: DataFrame, indicator: str) -> DataFrame:
    """Return the latest run's indicator value per city and hour, dropping null results."""
    latest_df = city_hours(silver, [indicator]).select(*CITY_HOUR_KEY, indicator)
    return latest_df.filter(isnotnull(indicator))


def daily_pm2_5(silver: DataFrame) -> DataFrame:
    """Compute ``avg_pm2_5`` and the number of ``hours`` with a PM2.5 value per city and day."""
    by_city_day = get_latest_non_null_hours(silver, "pm2_5").groupBy(
        "city_name", forecast_day()
    )
    return by_city_day.agg(avg("pm2_5").alias("avg_pm2_5"), count("*").alias("hours"))


def get_latest_runs(df: DataFrame) -> DataFrame:
    """Return the rows of the latest run per date and city. A run may cover only some cities."""
    return Scope(
        df.groupBy("ds", "city_name").agg(F.max("run_at").alias("run_at"))
    ).inside(df)
