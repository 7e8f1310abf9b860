"""Gold layer: the four CSV reports and the findings for each date."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    split,
)

from aerostrata.functions.stats import snap_to_zero
from aerostrata.operators.execution import collect_small, run_concurrently
from aerostrata.operators.latest import get_latest_runs
from aerostrata.plans.lake import Lake
from aerostrata.reports.effects import REPORTS, WIND, Report, classify
from aerostrata.reports.findings import (
    CORRELATIONS,
    compute_finding_subtotals,
    compute_findings,
)
from aerostrata.sources.csv_files import ReportFolder
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.tables import make_schema, create_small_df, with_columns
from aerostrata.sources.workspace import checkpoint

# Column name for each indicator's mean in the combined reports table.
_COMMON_MEANS = {
    "pm2_5": "avg_pm2_5",
    "pm10": "avg_pm10",
    "ozone": "avg_ozone",
    "carbon_monoxide": "avg_carbon_monoxide",
    "wind_speed_10m": "avg_wind_speed",
    "temperature_2m": "avg_temperature",
    "relative_humidity_2m": "avg_humidity",
}
# These findings are arrays of hours, serialized to CSV as space-separated strings.
_HOUR_LIST_COLUMNS = ("peak_hours", "lowest_hours")
_FINDINGS_SCHEMA = make_schema(
    **dict.fromkeys(
        ["dry_pm2_5", "wet_pm2_5", "pm25_improvement", *CORRELATIONS], "double"
    ),
    **dict.fromkeys(_HOUR_LIST_COLUMNS, "string"),
)


@dataclass(frozen=True)
class ReportRules:
    """Settings for which rows the reports include and how null readings are bucketed.

    By default all runs of a date are included, so each hour is weighted by how often it was
    forecast, and a null wind speed or temperature falls into the highest bucket.
    """

    latest_runs_only: bool = False
    null_label: str | None = None


STANDARD_RULES = ReportRules()


def publish_reports(
    silver: DataFrame,
    folder: ReportFolder,
    dates: Iterable[date] = (),
    rules: ReportRules = STANDARD_RULES,
) -> None:
    """Publish reports and findings for every date in ``silver``.

    Reports are deleted for any of ``dates`` with no rows; other dates are unchanged. Silver is
    scanned once into a bounded number of subtotals per date, from which all outputs are derived.
    """
    input_df = get_latest_runs(silver) if rules.latest_runs_only else silver
    _publish(checkpoint(_compute_report_subtotals(input_df, rules)), folder, dates)


def refresh_reports(
    lake: Lake, dates: Sequence[date], rules: ReportRules = STANDARD_RULES
) -> None:
    """Publish reports for ``dates`` like ``publish_reports``, but scan only the changed hours.

    Subtotals for each silver run hour are cached with a version (``edition``) derived from the
    source files, the rules and the subtotal schema, so stale entries are never reused.
    ``latest_runs_only`` requires a full scan of each date, as a city's latest run depends on all
    hours.
    """

    def compute_hourly_subtotals(hours: Iterable) -> DataFrame:
        return _compute_report_subtotals(
            lake.silver.read(hours), rules, F.hour("run_at").alias("run_hour")
        )

    if rules.latest_runs_only:
        publish_reports(lake.silver.read(dates), lake.gold, dates, rules)
        return
    schema = with_columns(compute_hourly_subtotals([]).schema, edition="string")
    cache_table = DatePartitionedTable(
        lake.spark, f"{lake.silver_dir}/subtotals", schema
    )
    versions = lake.silver.editions(dates)
    fingerprint = f"{crc32(schema.simpleString().encode()):x} {rules.null_label!r}"
    version_rows = [
        (*hour, f"{version} {fingerprint}") for hour, version in versions.items()
    ]
    versions_df = broadcast(
        create_small_df(
            lake.spark, version_rows, "ds date, run_hour int, edition string"
        )
    )

    cached_df = cache_table.read(dates).join(versions_df, versions_df.columns, "semi")
    cached_hours = set(
        map(tuple, collect_small(cached_df.select("ds", "run_hour").distinct()))
    )
    recomputed_df = compute_hourly_subtotals(versions.keys() - cached_hours).join(
        versions_df, ["ds", "run_hour"]
    )
    totals = checkpoint(cached_df.unionByName(recomputed_df))
    run_concurrently(
        partial(cache_table.overwrite_partitions, totals, dates),
        partial(_publish, totals, lake.gold, dates),
    )


def read_findings(folder: ReportFolder) -> DataFrame:
    """Read the published findings for all dates."""
    split_cols = {
        name: split(coalesce(name, lit("")), " ") for name in _HOUR_LIST_COLUMNS
    }
    hour_arrays = {
        name: array_remove(tokens, "").cast("array<int>")
        for name, tokens in split_cols.items()
    }
    return folder.read("findings", _FINDINGS_SCHEMA).withColumns(hour_arrays)


def read_report(folder: ReportFolder, report: Report) -> DataFrame:
    """Read one published report for all dates."""
    return folder.read(report.name, report.schema)


def read_reports(folder: ReportFolder) -> DataFrame:
    """Union all published reports, filling missing mean columns with nulls."""

    def read_with_common_schema(report: Report) -> DataFrame:
        mean_cols = {indicator: col(mean) for mean, indicator in report.means.items()}
        null_col = lit(None).cast("double")
        return read_report(folder, report).select(
            "ds",
            lit(report.name).alias("report"),
            col(report.bucket).cast("string").alias("bucket"),
            *(
                mean_cols.get(indicator, null_col).alias(mean)
                for indicator, mean in _COMMON_MEANS.items()
            ),
            "count",
        )

    return reduce(DataFrame.unionByName, map(read_with_common_schema, REPORTS))


def compare_wind_reports(
    old_folder: ReportFolder, new_folder: ReportFolder
) -> DataFrame:
    """Compare each wind bucket's count and mean PM2.5 between two versions of the reports."""

    def read_metrics(folder: ReportFolder, prefix: str) -> DataFrame:
        report_df = read_report(folder, WIND).select(*join_keys, "count", "avg_pm2_5")
        return report_df.toDF(*join_keys, f"{prefix}_count", f"{prefix}_avg_pm2_5")

    join_keys = ["ds", WIND.bucket]
    change = snap_to_zero(col("new_avg_pm2_5") - col("old_avg_pm2_5"))
    return (
        read_metrics(old_folder, "old")
        .join(read_metrics(new_folder, "new"), join_keys, "full")
        .fillna({"old_count": 0, "new_count": 0})
        .select(*join_keys, "old_count", "new_count", "old_avg_pm2_5", "new_avg_pm2_5")
        .withColumn("avg_pm2_5_change", change)
    )


def _compute_report_subtotals(
    silver: DataFrame, rules: ReportRules, *extra_keys: Column
) -> DataFrame:
    keys = ["ds", *extra_keys, *(report.bucket for report in REPORTS)]
    return compute_finding_subtotals(
        classify(silver, rules.null_label), keys, _COMMON_MEANS
    )


def _publish(totals: DataFrame, folder: ReportFolder, dates: Iterable[date]) -> None:
    reports = {
        report.name: (report.roll_up(totals, ["ds"]), report.order)
        for report in REPORTS
    }
    serialized_hours = {
        name: array_join(col(name).cast("array<string>"), " ")
        for name in _HOUR_LIST_COLUMNS
    }
    findings = compute_findings(totals, ["ds"]).withColumns(serialized_hours)
    folder.publish(reports | {"findings": (findings, "ds")}, dates)
