"""Serving table with the latest forecast values for each city and hour."""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.feeds import INDICATORS, indicator_type
from aerostrata.functions.clock import forecast_day
from aerostrata.operators.execution import distinct_dates
from aerostrata.operators.latest import city_hours
from aerostrata.sources.snapshots import SnapshotTable
from aerostrata.sources.tables import make_schema

CURRENT_FORECAST_SCHEMA = make_schema(
    city_name="string",
    time="timestamp_ntz",
    run_at="timestamp_ntz",
    **{name: indicator_type(name) for name in INDICATORS},
)


def open_current_forecast_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the serving table at ``path``. The table is empty until its first load."""
    return SnapshotTable(spark, path, CURRENT_FORECAST_SCHEMA)


def upsert_forecasts(table: SnapshotTable, silver_df: DataFrame) -> None:
    """Upsert silver rows into the serving table, rewriting only the affected forecast days.

    Existing and new rows are deduplicated by the same rule, so loads are idempotent and
    order-independent, and a late-arriving older run never overwrites a newer one.
    """
    days = (
        distinct_dates(silver_df.select(forecast_day()), "day")
        if table.current_folders()
        else []
    )
    existing = table.read(days)
    candidates = existing.unionByName(silver_df.select(existing.columns))
    table.replace_days(city_hours(candidates, INDICATORS), forecast_day())
