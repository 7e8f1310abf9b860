"""Layer jobs that each read a directory of input tables and write to a fresh workspace."""

from dataclasses import replace
from datetime import datetime, time
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, hour, isnull, lit, when
from pyspark.sql.types import StructType

from aerostrata.feeds import AIR_QUALITY, SOIL_INDICATORS, STANDARD_FEEDS, WEATHER, Feed
from aerostrata.functions.documents import fingerprint, extract_hourly_times
from aerostrata.operators.execution import run_concurrently, distinct_dates
from aerostrata.operators.latest import get_latest_runs
from aerostrata.operators.merge import RUN_KEY, merge_hours
from aerostrata.plans import (
    bronze,
    city_names,
    gold,
    hourly,
    landing,
    requests,
    resumable,
    serving,
    silver,
)
from aerostrata.plans.lake import Lake
from aerostrata.reports.effects import PRECIPITATION, WIND
from aerostrata.sources.csv_files import ReportFolder
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.json_folder import read_json_folder
from aerostrata.sources.tables import (
    SCHEMAS,
    SILVER_SCHEMA,
    collect_feed_definitions,
    read_table,
)
from aerostrata.sources.transports import RecordedTransport
from aerostrata.sources.workspace import new_workspace


def fetch_and_land_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land both feeds for every city and date by replaying recorded responses."""
    recorded_responses = read_table(spark, data_dir, "feed_responses")
    lake = _create_temp_lake(spark)
    feed_definitions = collect_feed_definitions(read_table(spark, data_dir, "feeds"))
    feeds = tuple(feed for feed in feed_definitions if feed.name in lake.required)
    lake = replace(lake, feeds=feeds, required=tuple(feed.name for feed in feeds))
    runs = [datetime.combine(day, time()) for day in distinct_dates(recorded_responses)]
    cities = read_table(spark, data_dir, "cities")
    responses = landing.fetch_and_land(
        lake, cities, runs, RecordedTransport(recorded_responses)
    )

    join_key = ["ds", "feed", "city_name"]
    outcome = when(col("status") == 200, "landed").when(
        isnull("response_id"), "no_answer"
    )
    fingerprints = lake.landing.read().select(*join_key, *fingerprint(col("body")))
    return responses.select(
        *join_key, "response_id", "status", outcome.otherwise("failed").alias("outcome")
    ).join(fingerprints, join_key, "left")


def landing_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export responses as one JSON file per date, feed and city, then read the files back."""
    root = new_workspace(spark, "json-landing")
    landing.export_json_folder(read_table(spark, data_dir, "feed_responses"), root)
    hour_count = array_size(extract_hourly_times(col("body")))
    return read_json_folder(spark, root).select(
        "ds", "feed", "city_name", *fingerprint(col("body")), hour_count.alias("hours")
    )


def bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten weather documents into bronze, with one row per run, city and forecast hour."""
    return _build_feed_bronze(spark, data_dir, WEATHER)


def bronze_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten air-quality documents into bronze, with one row per run, city and forecast hour."""
    return _build_feed_bronze(spark, data_dir, AIR_QUALITY)


def bronze_replace_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new weather data into bronze, keeping the latest run for each date and city."""
    table = _create_temp_table(spark, SCHEMAS["weather_hours"])
    table.append(get_latest_runs(read_table(spark, data_dir, "weather_hours")))
    responses = read_table(spark, data_dir, "feed_responses")
    bronze.upsert_latest_run(
        table, bronze.flatten(bronze.decode_latest_responses(responses, WEATHER))
    )
    return table.read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's bronze weather and air quality into silver, with parsed timestamps."""
    lake = _create_temp_lake(spark)
    silver.build_silver(lake, _read_bronze_tables(spark, data_dir))
    return lake.silver.read()


def merge_many_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weather, air quality and soil into one table, disambiguating duplicate column names."""
    soil = read_table(spark, data_dir, "soil_hours")
    return merge_hours([*_read_bronze_tables(spark, data_dir), soil])


def silver_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new runs to silver twice (the second append is a no-op) and summarize each run."""
    history = read_table(spark, data_dir, "silver_history")
    table = _create_temp_table(spark, SILVER_SCHEMA)
    table.append(history, arranged=True)
    for _ in range(2):
        silver.append_new_runs(table, _read_bronze_tables(spark, data_dir))
    existing_runs = history.select(*RUN_KEY, lit(False).alias("appended")).distinct()
    run_summaries = silver.summarize_runs(table.read())
    return run_summaries.join(existing_runs, RUN_KEY, "left").fillna({"appended": True})


def silver_keep_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver to the latest run per date and city, so reruns do not inflate reports."""
    table = _create_temp_table(spark, SILVER_SCHEMA)
    silver.compact(read_table(spark, data_dir, "silver_history"), table)
    return table.read()


def current_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest values per city and hour, loading afternoon runs before morning runs."""
    history = read_table(spark, data_dir, "silver_history")
    table = serving.open_current_forecast_table(
        spark, new_workspace(spark, "current-forecast")
    )
    is_afternoon = hour("run_at") >= 12
    for batch_filter in (is_afternoon, ~is_afternoon):
        serving.upsert_forecasts(table, history.filter(batch_filter))
    return table.read()


def gold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each date's CSV reports on pollution by rain, wind, hour of day and temperature."""
    folder = _create_temp_lake(spark).gold
    gold.publish_reports(read_table(spark, data_dir, "silver_history"), folder)
    return gold.read_reports(folder)


def restate_reports_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate reports with only the latest runs and an unknown wind band; compare the results."""
    history = read_table(spark, data_dir, "silver_history")
    root = new_workspace(spark, "restatement")
    original = ReportFolder(spark, f"{root}/published")
    restated = ReportFolder(spark, f"{root}/restated")
    new_rules = gold.ReportRules(latest_runs_only=True, null_label="Unknown")
    run_concurrently(
        partial(gold.publish_reports, history, original),
        partial(gold.publish_reports, history, restated, rules=new_rules),
    )
    return gold.compare_wind_reports(original, restated)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw responses through landing, bronze and silver into the four CSV reports."""
    lake = _create_temp_lake(spark)
    hourly.process_responses(lake, read_table(spark, data_dir, "feed_responses"))
    return gold.read_reports(lake.gold)


def backfill_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver and the reports over the bronze date range and return all wind reports."""
    lake = _create_temp_lake(spark)
    bronze_dfs = _read_bronze_tables(spark, data_dir)
    history = read_table(spark, data_dir, "silver_history")
    run_concurrently(
        partial(lake.silver.append, history),
        partial(gold.publish_reports, history, lake.gold),
    )
    is_recomputed = lit(False)
    if dates := distinct_dates(bronze_dfs[0]):
        hourly.backfill(lake, dates[0], dates[-1], bronze_dfs)
        is_recomputed = col("ds").between(dates[0], dates[-1])
    return gold.read_report(lake.gold, WIND).withColumn("recomputed", is_recomputed)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a bronze-to-gold job after silver, resume it, rerun it and return the rain reports."""
    lake = _create_temp_lake(spark)
    bronze_dfs = _read_bronze_tables(spark, data_dir)
    checkpoint_log = resumable.Ledger(spark, new_workspace(spark, "ledger"))
    dates_per_step = max(len(distinct_dates(bronze_dfs[0])), 1)
    for max_steps in (1, None, None):
        list(
            islice(
                resumable.bronze_to_gold(
                    lake, bronze_dfs, checkpoint_log, dates_per_step
                ),
                max_steps,
            )
        )
    return gold.read_report(lake.gold, PRECIPITATION)


def rebuild_from_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every run from its most upstream layer and return the findings for each date."""
    lake = _create_temp_lake(spark)
    bronze_inputs = zip(lake.required_feeds, _read_bronze_tables(spark, data_dir))
    run_concurrently(
        partial(landing.land, lake, read_table(spark, data_dir, "feed_responses")),
        *(partial(lake.bronze(feed).append, df) for feed, df in bronze_inputs),
        partial(lake.silver.append, read_table(spark, data_dir, "silver_history")),
    )
    run_sources = hourly.rebuild_history(lake)
    source_count_exprs = (
        expr(f"sum(if(source = '{layer}', count, 0)) AS rows_from_{layer}")
        for layer in hourly.SOURCE_LAYERS
    )
    rows_per_run = (
        lake.silver.read().groupBy(RUN_KEY).count().join(run_sources, RUN_KEY)
    )
    return (
        rows_per_run.groupBy("ds")
        .agg(*source_count_exprs)
        .join(gold.read_findings(lake.gold), "ds")
    )


def hourly_request_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all runs with request logging and return the outcome of each request."""
    lake = _create_temp_lake(spark)
    hourly.process_responses(lake, read_table(spark, data_dir, "feed_responses"))
    return requests.build_request_ledger(lake)


def add_optional_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the soil feed, which covers only some cities and dates, to an existing silver table."""
    soil_feed = Feed("soil_data", "", SOIL_INDICATORS)
    lake = _create_temp_lake(spark)
    lake.silver.append(read_table(spark, data_dir, "silver_history"))
    silver.append_new_runs(lake.silver, _read_bronze_tables(spark, data_dir))
    lake_with_soil = replace(lake, feeds=(*STANDARD_FEEDS, soil_feed))
    silver.add_optional_feed(
        lake_with_soil, soil_feed, read_table(spark, data_dir, "soil_hours")
    )
    return lake_with_soil.silver.read()


def reconcile_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize silver city names against the city list and export uncertain ones for review."""
    history = read_table(spark, data_dir, "silver_history")
    matches = city_names.match_names(history, read_table(spark, data_dir, "cities"))
    standardized = city_names.standardize_names(history, matches)
    table = _create_temp_table(spark, standardized.schema)
    table.append(standardized)
    city_names.names_to_review(matches).write.parquet(
        new_workspace(spark, "names-to-review")
    )
    return table.read()


def _create_temp_lake(spark: SparkSession) -> Lake:
    return Lake.under(spark, new_workspace(spark, "lake"))


def _create_temp_table(spark: SparkSession, schema: StructType) -> DatePartitionedTable:
    return DatePartitionedTable(spark, new_workspace(spark, "table"), schema)


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("weather_hours", "air_quality_hours")
    ]


def _build_feed_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = _create_temp_lake(spark)
    bronze.build_bronze(lake, feed, read_table(spark, data_dir, "feed_responses"))
    return lake.bronze(feed).read()
