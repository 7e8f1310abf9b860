"""Tests for fetching feeds into the landing layer. All services and responses are mocked."""

import io
from datetime import date
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from uuid import uuid4

import pytest

from aerostrata.feeds import AIR_QUALITY, WEATHER
from aerostrata.plans import landing
from aerostrata.plans.strict import BadInputError
from aerostrata.sources import transports
from aerostrata.sources.json_folder import read_json_folder
from aerostrata.sources.transports import HttpTransport, http_get
from tests.awkward import CITY_COORDINATES
from tests.support import START, make_response, table, values


@pytest.fixture
def cities(spark):
    rows = [
        {"city_name": "Alba", "latitude": 1.5, "longitude": -2.0},
        {"city_name": "Brod", "latitude": 3.0, "longitude": 4.0},
    ]
    return table(spark, "cities", rows)


@pytest.fixture
def calls(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("calls")


def make_echo_transport(
    calls_dir: Path, status_for_brod: int | None = 200
) -> HttpTransport:
    """Return a mock transport that echoes the request URL and records each call in a file."""

    def mock_get(url, timeout):
        (calls_dir / uuid4().hex).write_text(url)
        return (status_for_brod if "latitude=3.0" in url else 200), url

    return HttpTransport(tasks=2, pause_seconds=0, get=mock_get)


def test_each_request_is_sent_once_with_coordinates_and_indicators(lake, cities, calls):
    responses_df = landing.fetch_and_land(
        lake, cities, [START], make_echo_transport(calls), strict=True
    )

    assert responses_df.count() == len(list(calls.iterdir())) == 4
    url = (
        lake.landing.read()
        .filter("city_name = 'Alba' AND feed = 'weather_data'")
        .first()
        .body
    )
    assert url.startswith(f"{WEATHER.url}?")
    assert parse_qs(urlsplit(url).query) == {
        "latitude": ["1.5"],
        "longitude": ["-2.0"],
        "hourly": list(WEATHER.indicators),
    }


@pytest.mark.parametrize("status, attempts", [(503, 3), (429, 3), (None, 3), (400, 1)])
def test_retries_transient_errors_and_lands_only_successes(
    lake, cities, calls, status, attempts
):
    responses_df = landing.fetch_and_land(
        lake, cities, [START], make_echo_transport(calls, status)
    )

    assert len(list(calls.iterdir())) == 2 + 2 * attempts
    assert values(responses_df.filter("city_name = 'Brod'"), "status") == [
        status,
        status,
    ]
    assert values(lake.landing.read(), "city_name") == ["Alba", "Alba"]


def test_strict_mode_reports_failures_and_rerun_fetches_only_failed_requests(
    lake, cities, calls
):
    with pytest.raises(
        BadInputError, match="Brod air_quality_data 400; Brod weather_data 400"
    ):
        landing.fetch_and_land(
            lake, cities, [START], make_echo_transport(calls, 400), strict=True
        )

    rerun_df = landing.fetch_and_land(
        lake, cities, [START], make_echo_transport(calls), strict=True
    )

    assert values(rerun_df, "city_name") == ["Brod", "Brod"]
    assert values(lake.landing.read(), "city_name") == ["Alba", "Alba", "Brod", "Brod"]


def test_http_get_returns_http_errors_and_timeouts_as_responses(monkeypatch):
    errors = [
        HTTPError("u", 429, "busy", {}, io.BytesIO("später".encode())),
        TimeoutError(),
    ]

    def raise_next_error(url, timeout):
        raise errors.pop(0)

    monkeypatch.setattr(transports, "urlopen", raise_next_error)
    assert [http_get("u", 1), http_get("u", 1)] == [(429, "später"), (None, None)]


def test_landing_deduplicates_responses_within_and_across_batches(spark, lake):
    first = make_response(1, "one")
    second = make_response(2, None, AIR_QUALITY)
    for batch in ([first, first], [first, second], [second]):
        landing.land(lake, table(spark, "feed_responses", batch))

    assert values(lake.landing.read(), "response_id", "body") == [(1, "one"), (2, "")]


def test_json_folder_round_trips_names_and_bodies(spark, tmp_path):
    rows = [
        make_response(i, f"line\r\n{name}\n", city=name)
        for i, name in enumerate(CITY_COORDINATES)
    ]
    root = tmp_path / "with space"

    assert landing.export_json_folder(
        table(spark, "feed_responses", rows), str(root)
    ) == len(rows)

    assert (
        root / "2025-03-29/weather_data/Alba.json"
    ).read_bytes() == b"line\r\nAlba\n"
    actual = values(read_json_folder(spark, str(root)), "city_name", "body")
    assert actual == sorted((row["city_name"], row["body"]) for row in rows)


def test_reads_selected_dates_from_external_json_folder(spark, tmp_path):
    for day in ("2025-01-01", "2025-01-02"):
        (tmp_path / day / "weather_data").mkdir(parents=True)
        (tmp_path / day / "weather_data" / "St. Mill+Farm 5%.json").write_text("{}")

    files_df = read_json_folder(spark, str(tmp_path), [date(2025, 1, 2)])

    assert values(files_df, "ds", "city_name") == [
        (date(2025, 1, 2), "St. Mill+Farm 5%")
    ]
