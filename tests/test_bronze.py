"""Tests for document flattening and validation. Invalid documents are deliberately corrupted."""

import json
import random

import pytest
from pyspark.sql.functions import col

from aerostrata.feeds import WEATHER
from aerostrata.functions.documents import decode, extract_json_map
from aerostrata.plans.bronze import build_bronze, upsert_latest_run
from aerostrata.plans.strict import BadInputError
from aerostrata.quality.documents import validate_responses
from tests.awkward import bodies_with_verdicts
from tests.support import (
    at,
    make_bronze_row,
    make_document,
    get_file_mtimes,
    make_response,
    table,
    values,
)


def build_weather_bronze(lake, *responses, **options):
    build_bronze(
        lake, WEATHER, table(lake.spark, "feed_responses", responses), **options
    )


def validate_by_brute_force(body: str) -> str | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "malformed"
    if not isinstance(hourly := parsed.get("hourly"), dict):
        return "no_hourly"
    types = dict.fromkeys(WEATHER.indicators, (int, float))
    types |= {
        "time": (str,),
        "relative_humidity_2m": (int,),
        "wind_direction_10m": (int,),
    }
    if not all(isinstance(hourly.get(name), list) for name in types):
        return "missing_array"
    if len({len(hourly[name]) for name in types}) > 1:
        return "unequal_lengths"
    if any(
        x is not None and type(x) not in types[name]
        for name in types
        for x in hourly[name]
    ):
        return "wrong_type"
    return None


def test_validation_classifies_each_error_type(spark):
    cases = bodies_with_verdicts(WEATHER) + [
        (make_document(relative_humidity_2m=[50, 50.0]), "wrong_type"),
        (
            make_document(wind_direction_10m=[1, 777]).replace("777", "1e2"),
            "wrong_type",
        ),
        (make_document(precipitation=[float("nan"), 1]), "malformed"),
        (make_document().replace("1]", "1,]"), "malformed"),
        (make_document() + '],"seal":1}', "malformed"),
        (make_document() + '],"more":[1', "malformed"),
        (make_document() + ',"more":1', "malformed"),
        ('{}],"values":[{},' + make_document(), "malformed"),
        (make_document() + ",null", "malformed"),
    ]
    rows = [make_response(i, body) for i, (body, _) in enumerate(cases)]

    validated_df = validate_responses(table(spark, "feed_responses", rows), [WEATHER])

    assert values(validated_df, "response_id", "verdict") == list(
        enumerate(case[1] for case in cases)
    )


def test_decoding_fuzzed_documents_matches_strict_parser(spark):
    rng = random.Random(3)
    fragments = [
        "",
        *'{}[]",:.-e0 \\\n',
        "null",
        "true",
        '"x"',
        "1.5",
        ",1",
        "NaN",
        "[1]",
        '""',
    ]
    bodies = []
    for _ in range(4000):
        body = make_document(temperature_2m=[1.5, None], extra={"a": ["b"]})
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.choice([0, 1, 1, 3]) :]
            )
        bodies.append(body)
    responses = table(
        spark, "feed_responses", [make_response(*pair) for pair in enumerate(bodies)]
    )

    value_types = ("variant", "string")
    has_hourly_cols = (
        extract_json_map(col("body"), "hourly", dtype).isNotNull()
        for dtype in value_types
    )
    decoded_df = responses.select(
        "body", decode(col("body"), WEATHER), *has_hourly_cols
    )

    for body, (hourly, reason), *has_hourly in decoded_df.collect():
        assert reason == validate_by_brute_force(body), body
        assert set(has_hourly) == {reason not in ("malformed", "no_hourly")}, body
        if reason:
            assert hourly is None, body
        else:
            assert hourly.asDict().items() <= json.loads(body)["hourly"].items(), body


def test_invalid_retry_is_quarantined_without_fallback_to_earlier_response(lake):
    build_weather_bronze(
        lake,
        make_response(1, make_document()),
        make_response(2, "{"),
        make_response(3, make_document(), city="Brod"),
    )

    assert values(lake.bronze(WEATHER).read(), "city_name") == ["Brod", "Brod"]
    quarantine_df = lake.bronze_quarantine(WEATHER).read()
    quarantined = values(quarantine_df, "city_name", "feed", "reason", "body")
    assert quarantined == [("Alba", "weather_data", "malformed", "{")]


def test_strict_mode_raises_with_city_and_feed_and_writes_nothing(lake):
    with pytest.raises(BadInputError, match="Alba weather_data unequal_lengths"):
        build_weather_bronze(
            lake, make_response(1, make_document(precipitation=[0])), strict=True
        )

    assert lake.bronze(WEATHER).dates() == []


def test_rerun_overwrites_only_reprocessed_runs(lake):
    build_weather_bronze(
        lake,
        make_response(1, make_document()),
        make_response(2, "", run=1),
        make_response(3, make_document(), run=24),
    )

    build_weather_bronze(
        lake,
        make_response(4, make_document(hours=1, value=7), run=1),
        make_response(5, "", run=24),
    )

    rows = values(lake.bronze(WEATHER).read(), "run_at", "temperature_2m")
    assert rows == [(at(0), 1), (at(0), 1), (at(1), 7)]
    assert values(lake.bronze_quarantine(WEATHER).read(), "run_at") == [at(24)]


def test_upsert_keeps_latest_run_and_rewrites_only_changed_partitions(
    spark, lake, tmp_path
):
    def make_weather_df(run_by_city: dict[str, int], value: int):
        rows = [
            make_bronze_row(city, value, run, precipitation=value)
            for city, run in run_by_city.items()
        ]
        return table(spark, "weather_hours", rows)

    bronze = lake.bronze(WEATHER)
    bronze.append(
        make_weather_df(
            {"newer": 2, "same": 2, "older": 2, "absent": 2, "next day": 30}, value=0
        )
    )
    unchanged_partition = tmp_path / "bronze/weather_data/ds=2025-03-30"
    mtimes_before = get_file_mtimes(unchanged_partition)

    for _ in range(2):
        upsert_latest_run(
            bronze,
            make_weather_df(
                {"newer": 3, "same": 2, "older": 1, "next day": 29}, value=5
            ),
        )
        actual = values(bronze.read(), "city_name", "precipitation")
        assert actual == [
            ("absent", 0),
            ("newer", 5),
            ("next day", 0),
            ("older", 0),
            ("same", 5),
        ]
    assert mtimes_before and get_file_mtimes(unchanged_partition) == mtimes_before
