"""Entry points that run the data quality checks and audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from aerostrata.operators.execution import collect_small
from aerostrata.operators.merge import RUN_HOUR_KEY
from aerostrata.quality import audits, documents, polling, ranges
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.tables import collect_feed_definitions, read_history, read_table
from aerostrata.sources.workspace import checkpoint, new_workspace


def validate_landing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response against its feed definition and quarantine the invalid ones."""
    feeds = collect_feed_definitions(read_table(spark, data_dir, "feeds"))
    validated = checkpoint(
        documents.validate_responses(
            read_table(spark, data_dir, "feed_responses"), feeds
        )
    )
    path = new_workspace(spark, "response-quarantine")
    quarantine_table = DatePartitionedTable(
        spark, path, documents.QUARANTINED_RESPONSES_SCHEMA
    )
    quarantine_table.append(validated.filter(col("verdict") != "ok"))
    return validated.select("response_id", "ds", "feed", "city_name", "verdict")


def flatten_any_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten documents from any feed into long format without a predefined indicator list."""
    return documents.flatten_all_indicators(
        read_table(spark, data_dir, "feed_responses")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report indicators that a feed added, dropped or sent in an unexpected unit."""
    feeds = collect_feed_definitions(read_table(spark, data_dir, "feeds"))
    limits = read_table(spark, data_dir, "indicator_limits")
    units = dict(collect_small(limits.select("indicator", "unit")))
    return documents.detect_schema_drift(
        read_table(spark, data_dir, "feed_responses"), feeds, units
    )


def run_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs have both feeds for all cities, and write a retry list for the rest."""
    success_times = polling.get_first_success_times(
        read_table(spark, data_dir, "feed_responses")
    )
    retry_table = DatePartitionedTable(
        spark, new_workspace(spark, "retry-list"), polling.RETRY_LIST_SCHEMA
    )
    retry_table.append(polling.retry_list(success_times))
    return polling.check_run_readiness(success_times)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data age and the longest gap between successful runs for every city and feed."""
    feeds = [
        feed.name
        for feed in collect_feed_definitions(read_table(spark, data_dir, "feeds"))
    ]
    responses = read_table(spark, data_dir, "feed_responses")
    return polling.feed_freshness(
        responses, read_table(spark, data_dir, "cities"), feeds
    )


def range_check_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver into clean and quarantine tables and return one row per range violation."""
    limits = ranges.collect_limits(read_table(spark, data_dir, "indicator_limits"))
    root = new_workspace(spark, "range-check")
    quarantined = ranges.quarantine_by_range(
        read_history(spark, data_dir), limits, f"{root}/clean", f"{root}/quarantine"
    )
    return quarantined.select(*RUN_HOUR_KEY, inline("violations"))


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that the silver merge silently drops or fans out."""
    weather = read_table(spark, data_dir, "weather_hours")
    return audits.audit_join_loss(
        weather, read_table(spark, data_dir, "air_quality_hours")
    )


def rerun_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reruns and duplicates inflate row counts and bias mean PM2.5 per date."""
    return audits.audit_rerun_inflation(read_history(spark, data_dir))


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours each air-quality run added, revised or dropped, to spot redundant polls."""
    return audits.run_to_run_changes(read_table(spark, data_dir, "air_quality_hours"))
