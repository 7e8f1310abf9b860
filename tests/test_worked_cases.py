"""Tests for audits, time series and maps on synthetic data small enough to verify by hand."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id

from aerostrata.feeds import POLLUTANTS, WEATHER
from aerostrata.functions.clock import DAY
from aerostrata.plans import city_names
from aerostrata.quality import audits, documents, polling
from aerostrata.quality import queries as quality_queries
from aerostrata.reports.findings import estimate_jackknife_errors
from aerostrata.series import fallback, revisions
from aerostrata.spatial.queries import pm25_grid_map
from tests.support import (
    at,
    make_bronze_row,
    make_document,
    make_response,
    silver_row,
    table,
    values,
    write_tables,
)


def city(name: str, latitude: float = 0) -> dict:
    return {"city_name": name, "latitude": latitude, "longitude": 0}


def test_join_loss(spark):
    weather = [
        make_bronze_row(),
        make_bronze_row(),
        make_bronze_row(hour=1),
        make_bronze_row(time="n/a"),
    ]
    air_quality = [
        *[make_bronze_row()] * 3,
        make_bronze_row(hour=2),
        make_bronze_row(run=1),
    ]

    audit = audits.audit_join_loss(
        table(spark, "weather_hours", weather),
        table(spark, "air_quality_hours", air_quality),
    )

    assert audit.drop("ds", "city_name").first().asDict() == {
        "weather_rows": 4,
        "air_rows": 5,
        "bad_time_rows": 1,
        "weather_unmatched": 1,
        "air_unmatched": 2,
        "matched_keys": 1,
        "merged_rows": 6,
        "multiplied_keys": 1,
    }


def test_run_to_run_changes(spark):
    rows = [make_bronze_row(hour=hour) for hour in range(4)]
    rows += [
        make_bronze_row(hour=hour, run=5, ozone=min(hour, 2)) for hour in range(1, 7)
    ]

    changes = audits.run_to_run_changes(table(spark, "air_quality_hours", rows))

    columns = ("run_at", "previous_run_at", "added", "dropped", "revised", "unchanged")
    assert values(changes, *columns) == [
        (at(0), None, 4, 0, 0, 0),
        (at(5), at(0), 3, 1, 2, 1),
    ]


def test_feed_freshness(spark):
    statuses = {0: 200, 1: 500, 4: 200, 5: None, 7: 429}
    rows = [
        make_response(run, "{}", run=run, status=status)
        for run, status in statuses.items()
    ]
    cities = table(spark, "cities", [city("Alba"), city("Never")])

    freshness = polling.feed_freshness(
        table(spark, "feed_responses", rows), cities, [WEATHER.name]
    )

    assert sorted(freshness.drop("feed").collect()) == [
        ("Alba", 2, 3, at(4), 3, 4, 2),
        ("Never", 0, 0, None, None, None, 0),
    ]


def test_schema_drift(spark):
    renamed_body = make_document().replace("precipitation", "snowfall")
    mph_body = make_document()[:-1] + ', "hourly_units": {"wind_speed_10m": "mph"}}'
    rows = [
        make_response(1, make_document()),
        make_response(2, renamed_body),
        make_response(3, renamed_body, city="Brod"),
    ]
    responses = table(
        spark, "feed_responses", [*rows, rows[1], make_response(4, mph_body)]
    )

    drift = documents.detect_schema_drift(
        responses, [WEATHER], {"wind_speed_10m": "km/h"}
    )

    assert values(drift, "indicator", "kind", "responses", "cities") == [
        ("precipitation", "missing", 2, 2),
        ("snowfall", "added", 2, 2),
        ("wind_speed_10m", "unit_changed", 1, 1),
    ]


def test_validation_quarantines_malformed_responses_with_their_bodies(
    spark, tmp_path, monkeypatch
):
    feeds = [{"feed": WEATHER.name, "url": "", "indicators": WEATHER.indicators}]
    rows = [
        make_response(1, make_document()),
        make_response(2, "{"),
        make_response(2, "{"),
    ]
    data_dir = write_tables(tmp_path, feeds=feeds, feed_responses=rows)
    monkeypatch.setattr(
        quality_queries, "new_workspace", lambda *_: f"{data_dir}/quarantine"
    )

    quality_queries.validate_landing_documents(spark, data_dir)

    quarantine = spark.read.parquet(f"{data_dir}/quarantine")
    assert values(quarantine, "response_id", "verdict", "body") == [
        (2, "malformed", "{")
    ]


def test_drift_by_lead_time(spark):
    ozone_by_run = {0: 13, 20: 6, 40: 12, 45: 10}
    rows = [
        silver_row(hour=47, run=run, ozone=ozone) for run, ozone in ozone_by_run.items()
    ]

    drift = revisions.drift_by_lead_time(
        table(spark, "silver_history", rows), ["ozone"]
    )

    assert sorted(drift.drop("indicator").collect()) == [
        (0, 1, 2, 2, 2),
        (1, 2, -0.5, 3.5, math.sqrt(12.5)),
    ]


def test_grid_point_is_interpolated_between_two_cities(spark, tmp_path):
    cities = [city("Near", 0.05), city("Twice as far", -0.1), city("Out of reach", 0.3)]
    rows = [
        silver_row(row["city_name"], pm2_5=pm2_5)
        for row, pm2_5 in zip(cities, (10, 20, 99))
    ]

    grid = pm25_grid_map(
        spark, write_tables(tmp_path, cities=cities, silver_history=rows)
    )

    origin = grid.where("lat_index = 0 AND lon_index = 0")
    assert values(origin, "cities", "pm2_5") == [(2, pytest.approx((4 * 10 + 20) / 5))]


def test_air_quality_is_forward_filled_up_to_one_day_without_lookahead(spark):
    weather = table(
        spark, "weather_hours", [make_bronze_row(run=run) for run in (0, 1, 2, 27, 28)]
    )
    null_reading = make_bronze_row(run=2, **dict.fromkeys(POLLUTANTS))
    readings = [
        make_bronze_row(run=run, ozone=ozone) for run, ozone in ((1, 5), (3, 6), (3, 7))
    ]
    air_quality = table(spark, "air_quality_hours", [*readings, null_reading])

    merged = fallback.merge_with_last_good_air_quality(weather, air_quality)

    assert [row[1:] for row in values(merged, "run_at", "air_run_at", "ozone")] == [
        (None, None),
        (at(1), 5),
        (at(1), 5),
        (at(3), 7),
        (None, None),
    ]


def test_as_of_join_distributes_hot_key_and_preserves_matches(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    runs = spark.range(100_000).selectExpr(
        "'Alba' AS city_name",
        "TIMESTAMP_NTZ '2025-03-31' AS time",
        "TIMESTAMP_NTZ '2025-03-29' + id * INTERVAL 2 SECONDS AS run_at",
        *(f"double(id) AS {name}" for name in POLLUTANTS),
    )

    joined = fallback.join_air_quality_as_of(runs, runs.where("ozone % 10000 = 0"), DAY)

    pdf = joined.select(spark_partition_id().alias("task"), "air.ozone").toPandas()
    assert pdf.task.value_counts().max() < 35_000
    assert pdf.ozone.value_counts().to_dict() == dict.fromkeys(
        range(0, 100_000, 10_000), 10_000
    )


def test_city_names_are_standardized_only_on_unambiguous_match(spark):
    cities = table(spark, "cities", map(city, ["Évora", "Alba", "ALBA"]))
    polled_names = [" ÉVORA ", "ALBA", "Evora", "alba"]
    silver = table(spark, "silver_history", map(silver_row, polled_names))

    result = city_names.standardize_names(
        silver, city_names.match_names(silver, cities)
    )
    rerun = city_names.standardize_names(result, city_names.match_names(result, cities))

    assert [
        row[1:] for row in values(result, "polled_name", "city_name", "name_match")
    ] == [
        ("Évora", "respelled"),
        ("ALBA", "exact"),
        ("Evora", "unlisted"),
        ("alba", "ambiguous"),
    ]
    assert values(rerun, "polled_name", "city_name") == values(
        result, "polled_name", "city_name"
    )


def test_jackknife_error_of_pm25_improvement_during_rain(spark):
    rainy_pm2_5 = {"A": 2, "B": 4, "C": 9}
    rows = [silver_row(name, precipitation=0, pm2_5=10) for name in rainy_pm2_5]
    rows += [silver_row(name, pm2_5=value) for name, value in rainy_pm2_5.items()]
    rows = [row | {"temperature_2m": 0.1 + (row["pm2_5"] == 9)} for row in rows]

    errors = estimate_jackknife_errors(table(spark, "silver_history", rows))

    actual = {row.finding: row[2:] for row in errors.collect()}
    std_error = math.sqrt(2 / 3 * (15**2 + 5**2 + 20**2))
    assert actual["pm25_improvement"] == (
        50,
        3,
        pytest.approx(std_error),
        "C",
        pytest.approx(70),
    )
    # Without city C the temperature is constant, so the correlation is undefined.
    assert actual["temp_pm25_corr"][0] > 0 and actual["temp_pm25_corr"][2:] == (
        None,
        None,
        None,
    )
