"""Tests for gold reports and findings, using eight hourly rows that can be verified by hand."""

import csv

import pytest

from aerostrata.feeds import INDICATORS
from aerostrata.plans.gold import (
    ReportRules,
    publish_reports,
    read_findings,
    read_report,
)
from aerostrata.reports import findings, statistics
from aerostrata.reports.effects import WIND
from aerostrata.sources.csv_files import ReportFolder
from tests.support import (
    START,
    assert_same_rows,
    at,
    get_file_mtimes,
    silver_row,
    table,
    values,
)

# Two cities, four hours each, covering every bucket boundary. Columns follow INDICATORS order.
READINGS = [
    (-0.5, 90, 0.0, 3.0, 10, 20, 10, 200, 9, 40),
    (0.0, 80, 0.4, 3.1, 90, 16, 8, 180, 7, 50),
    (10.0, 70, 0.0, 7.0, 180, 12, 6, 160, 5, 60),
    (20.0, 60, 1.2, 12.0, 270, 8, 4, 140, 3, 70),
    (30.0, 30, 0.0, 12.1, 45, 30, 14, 240, 11, 90),
    (None, 40, None, None, 135, 24, 12, 220, 8, 80),
    (19.9, 50, 0.0, 0.0, 225, None, None, None, None, None),
    (9.9, None, 0.1, 7.1, 315, 10, 2, 130, 2, 45),
]

EXPECTED_CSV_FILES = {
    "precipitation.csv": """has_precipitation,avg_pm2_5,avg_pm10,avg_ozone,avg_carbon_monoxide,count
        ,12,24,80,220,1
        false,10,20.667,63.333,200,4
        true,4.667,11.333,55,150,3""",
    "wind.csv": """wind_category,avg_pm2_5,avg_pm10,avg_ozone,avg_wind_speed,count
        Light (0-3 km/h),10,20,40,1.5,2
        Gentle (3-7 km/h),7,14,55,5.05,2
        Moderate (7-12 km/h),3,9,57.5,9.55,2
        Strong (>12 km/h),13,27,85,12.1,2""",
    "hourly_patterns.csv": "hour,avg_pm2_5,avg_temperature_2m,avg_wind_speed_10m,"
    """avg_relative_humidity_2m,count
        0,12,14.75,7.55,60,2
        1,10,0,3.1,60,2
        2,6,14.95,3.5,60,2
        3,3,14.95,9.55,60,2""",
    "humidity_df.csv": """temp_category,avg_pm2_5,avg_ozone,avg_temperature,count
        Below 0°C,10,40,-0.5,1
        0-10°C,5,47.5,4.95,2
        10-20°C,6,60,14.95,2
        20-30°C,4,70,20,1
        Above 30°C,13,85,30,2""",
}


@pytest.fixture
def hours(spark):
    rows = (
        silver_row("AB"[index // 4], index % 4, **dict(zip(INDICATORS, readings)))
        for index, readings in enumerate(READINGS)
    )
    return table(spark, "silver_history", rows)


def silver(spark, *rows):
    return table(spark, "silver_history", rows)


def cells(text: str) -> list[list]:
    def parse_cell(cell: str):
        try:
            return round(float(cell), 3)
        except ValueError:
            return cell

    return [
        [parse_cell(cell) for cell in row]
        for row in csv.reader(map(str.strip, text.splitlines()))
    ]


def test_publishes_findings_and_four_sorted_reports_per_date(hours, lake, tmp_path):
    publish_reports(hours, lake.gold)

    output_paths = (tmp_path / "gold").glob("ds=*/[!.]*")
    files = {path.name: cells(path.read_text("utf-8")) for path in output_paths}
    assert len(files.pop("findings.csv")) == 2
    assert files == {name: cells(text) for name, text in EXPECTED_CSV_FILES.items()}
    assert_same_rows(read_findings(lake.gold), findings.findings(hours, ["ds"]))


def test_findings_match_expected_values(hours):
    *metrics, peak_hours, lowest_hours = findings.findings(hours).first()

    correlations = [0.04055, 0.090605, 0.258517, 0.931725, -0.530691, -0.992161]
    assert metrics == pytest.approx([10, 4.666667, 53.333333, *correlations], abs=1e-6)
    assert (peak_hours, lowest_hours) == ([0], [3])


def test_summary_statistics_and_dataset_profile(hours):
    pm2_5 = statistics.summary_statistics(hours).filter("metric = 'pm2_5'").first()
    profile = statistics.profile_dataset(hours).first()

    assert pm2_5[1:] == pytest.approx((7, 1, 8, 4.320494, 2, 6, 8, 12, 14))
    assert profile[:3] + profile[-2:] == (8, 12, 0, 9, 90.625)


def test_quartiles_use_nearest_rank(spark):
    df = silver(spark, *(silver_row(ozone=value) for value in (1, 2, 3, 4)))

    summary_df = statistics.summary_statistics(df, ["ozone"])

    assert values(summary_df, "p25", "p50", "p75") == [(2, 3, 3)]


def test_extreme_hours_include_ties(spark):
    df = silver(
        spark, *(silver_row(hour=h, pm2_5=pm) for h, pm in enumerate([5, 5, 1, None]))
    )

    extremes = values(findings.find_extreme_hours(df), "kind", "hour")
    assert extremes == [("lowest", 2), ("peak", 0), ("peak", 1)]


def test_rain_improvement_requires_wet_and_dry_hours_and_nonzero_baseline(spark):
    dry_rows = [
        silver_row(city, precipitation=0, pm2_5=0) for city in ("Clean", "Desert")
    ]

    result_df = findings.rain_improvement(
        silver(spark, *dry_rows, silver_row("Clean")), ["city_name"]
    )

    assert values(result_df, "city_name", "pm25_improvement") == [("Clean", None)]


def test_constant_column_has_null_correlation_regardless_of_partitioning(spark):
    rows = [silver_row(wind_speed_10m=0.1, pm2_5=value) for value in range(50)]
    rows.append(silver_row(wind_speed_10m=9, pm2_5=None))

    correlations_df = findings.weather_correlations(
        silver(spark, *rows).repartition(17)
    )

    assert correlations_df.first().wind_pm25_correlation is None


def test_republish_overwrites_only_target_partitions(spark, lake, tmp_path):
    publish_reports(
        silver(spark, *(silver_row(run=run) for run in (0, 24, 48))), lake.gold
    )
    mtimes_before = get_file_mtimes(tmp_path / "gold/ds=2025-03-31")

    publish_reports(
        silver(spark, silver_row(), silver_row()), lake.gold, [at(24).date()]
    )

    counts = values(read_report(lake.gold, WIND), "ds", "count")
    assert counts == [(START.date(), 2), (at(48).date(), 1)]
    assert get_file_mtimes(tmp_path / "gold/ds=2025-03-31") == mtimes_before


def test_report_rules_select_latest_runs_and_label_nulls(spark, lake):
    df = silver(spark, silver_row(), silver_row(run=1, wind_speed_10m=None))

    publish_reports(
        df, lake.gold, rules=ReportRules(latest_runs_only=True, null_label="Unknown")
    )

    assert values(read_report(lake.gold, WIND), "wind_category", "count") == [
        ("Unknown", 1)
    ]


def test_staging_failure_leaves_all_reports_unchanged(
    hours, lake, tmp_path, monkeypatch
):
    def fail_on_wind(self, staging, name, *args):
        if name == "wind":
            raise InterruptedError
        original_stage(self, staging, name, *args)

    publish_reports(hours.limit(1), lake.gold)
    mtimes_before = get_file_mtimes(tmp_path)
    original_stage = ReportFolder._stage
    monkeypatch.setattr(ReportFolder, "_stage", fail_on_wind)

    with pytest.raises(InterruptedError):
        publish_reports(hours, lake.gold)

    assert get_file_mtimes(tmp_path) == mtimes_before
