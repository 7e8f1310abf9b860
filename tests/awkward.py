"""Small input tables of edge cases. All names, readings and malformed bodies are synthetic."""

import json
import random
from datetime import timedelta

from aerostrata.feeds import AIR_QUALITY, INDICATORS, SOIL_INDICATORS, WEATHER, Feed
from tests.support import (
    make_bronze_row,
    make_document,
    make_response,
    silver_row,
    time_text,
)

SOIL = Feed("soil_data", "https://soil.invalid", SOIL_INDICATORS)
FEEDS = (WEATHER, AIR_QUALITY, SOIL)

# Names that are unsafe in paths or CSV. Locations cover the poles, both sides of the
# antimeridian and identical coordinates.
CITY_COORDINATES = {
    "Alba": (50.0, 20.0),
    "alba": (50.0, 20.0),
    " Alba ": (50.0, 20.0),
    "": (50.0, 20.0),
    "_Hidden": (50.0, 20.0),
    "..": (50.2, 20.1),
    "Up/Down: 5%41 + [x]*{y}?": (50.4, 20.2),
    '#"Quoted", back\\slash': (-10.0, 179.95),
    "Two\nlines\r\nand\rmore": (-10.1, -180.0),
    "Довга" * 70: (-10.0, -179.8),
    "North \U0001f9ca": (90.0, 10.0),
    "North Ａ": (89.85, -170.0),
    "Never polled": (-90.0, 0.0),
}
POLLED_CITIES = [*list(CITY_COORDINATES)[:-1], "Unlisted"]

INVALID_TIMES = [
    None,
    "",
    "n/a",
    "2025-04-31T05:00",
    "2025-03-29T24:00",
    "2025-03-29 01:00",
    "2025-3-29T01:00",
    "2025-03-29T01:00:00",
    "2025-03-29T01:00\n",
]


def bodies_with_verdicts(feed: Feed) -> list[tuple[str | None, str]]:
    """Return (response body, expected verdict) pairs for a feed. Most are deliberately invalid."""
    indicator = feed.indicators[0]
    valid_body = make_document(feed)
    hourly = json.loads(valid_body)["hourly"]
    units = {indicator: "°F", feed.indicators[1]: 7, "dust": "g"}
    return [
        (valid_body, "ok"),
        (
            " \n"
            + json.dumps({"hourly": dict(reversed(hourly.items()))}, indent=2)
            + "\n",
            "ok",
        ),
        (
            json.dumps({"hourly_units": units, "hourly": hourly | {"dust": [True, 2]}}),
            "ok",
        ),
        (make_document(feed, **{indicator: [None, 1e-7]}, note="free text"), "ok"),
        (make_document(feed, пил=[1, 2], дим=[3, ""]), "ok"),
        (make_document(feed, **{indicator: [None, None]}, short=[1]), "ok"),
        (None, "malformed"),
        ("", "malformed"),
        ("<html></html>", "malformed"),
        (valid_body[:-1], "malformed"),
        (valid_body + " trailing", "malformed"),
        (valid_body + valid_body, "malformed"),
        (f"{valid_body},{valid_body}", "malformed"),
        (valid_body + ",0]", "malformed"),
        (f"[{valid_body}]", "malformed"),
        (valid_body.replace('"', "'"), "malformed"),
        ("{}", "no_hourly"),
        ('{"hourly": null}', "no_hourly"),
        ('{"hourly": [1]}', "no_hourly"),
        (json.dumps({"hourly": json.dumps(hourly)}), "no_hourly"),
        (valid_body.replace("hourly", "Hourly"), "no_hourly"),
        ('{"hourly": {}}', "missing_array"),
        (valid_body.replace(indicator, indicator.upper()), "missing_array"),
        (make_document(feed, time=None), "missing_array"),
        (make_document(feed, **{indicator: "[1, 2]"}), "missing_array"),
        (make_document(feed, **{indicator: [1]}), "unequal_lengths"),
        (make_document(feed, **{indicator: [1, 2, None]}), "unequal_lengths"),
        (make_document(feed, **{indicator: ["n/a"]}), "unequal_lengths"),
        (make_document(feed, time=[]), "unequal_lengths"),
        (make_document(feed, **{indicator: [1, "12.5"]}), "wrong_type"),
        (make_document(feed, **{indicator: ["NaN", None]}), "wrong_type"),
        (make_document(feed, **{indicator: [[1], {"a": 1}]}), "wrong_type"),
        (make_document(feed, time=[time_text(0), 1]), "wrong_type"),
        (make_document(feed, hours=0), "empty"),
        (make_document(feed, time=[time_text(0), None]), "bad_time"),
        (make_document(feed, time=["н/д", "н/д"]), "bad_time"),
        (make_document(feed, time=[time_text(0)] * 2), "repeated_time"),
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "cities": [
            {"city_name": name, "latitude": latitude, "longitude": longitude}
            for name, (latitude, longitude) in CITY_COORDINATES.items()
        ],
        "feeds": [
            {"feed": f.name, "url": f.url, "indicators": f.indicators} for f in FEEDS
        ],
        "indicator_limits": [
            {
                "indicator": "temperature_2m",
                "unit": "°C",
                "min_value": 0,
                "max_value": 30,
            },
            {"indicator": "pm10", "unit": "μg/m³", "min_value": None, "max_value": 20},
            {
                "indicator": "ozone",
                "unit": "μg/m³",
                "min_value": None,
                "max_value": None,
            },
        ],
        "feed_responses": _make_responses(rng),
        "weather_hours": _make_bronze_rows(rng),
        "air_quality_hours": _make_bronze_rows(rng),
        "soil_hours": _make_bronze_rows(rng),
        "silver_history": _make_silver_rows(rng),
    }


def _make_readings(rng: random.Random) -> dict:
    boundary_values = [-1, 0, 3, 7, 10, 12, 20, 30]
    readings = {
        name: rng.choice([rng.choice(boundary_values), rng.randrange(400) / 10])
        for name in (*INDICATORS, *SOIL_INDICATORS)
    } | {
        "relative_humidity_2m": rng.choice([-1, 0, 19, 20, 55, 80, 100, 101]),
        "wind_direction_10m": rng.choice([-1, 0, 22, 23, 180, 337, 338, 360, 361]),
        "precipitation": rng.choice([0, 0, -0.5, 0.1, 2.5]),
        "pm2_5": (
            900 if rng.random() < 0.02 else rng.choice([0, 25, 30, 30, 41.5, 50, 50.5])
        ),
    }
    null_rate = rng.choice([0, 0, 0, 0, 0, 0.1, 0.1, 0.2, 0.9])
    return {
        name: None if rng.random() < null_rate else value
        for name, value in readings.items()
    }


def _make_silver_rows(rng: random.Random) -> list[dict]:
    # The runs span a year boundary, a DST transition and several block boundaries.
    runs = [-2130, -150, -125, -100, -75, -50, -30, -24, -23.5, -23.25, -1, 0, 24]
    rows = []
    for city in POLLED_CITIES:
        for run in rng.sample(runs, 9):
            hours = [
                int(run) + lead_hours
                for lead_hours in range(-2, 48)
                if rng.random() > 0.05
            ]
            hours += [hour + 0.5 for hour in rng.sample(hours, 4)] + rng.sample(
                hours, 3
            )
            rows += [
                silver_row(city, hour, run, **_make_readings(rng)) for hour in hours
            ]
    for row in rows:
        if row["city_name"] == "alba":
            row.update(temperature_2m=0.1, wind_speed_10m=None)
        elif row["city_name"] == " Alba ":
            row.update(pm2_5=None, temperature_2m=rng.choice([None, 1, 1, 2]))
    rows += [
        silver_row("Brief", pm2_5=0, precipitation=0),
        silver_row("Brief", hour=400),
    ]
    rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for city in POLLED_CITIES[:5]:
        for run in rng.sample([24, 25, 25.001, 48, 49, 49.001, 73, 96, 120, 143], 8):
            times = [time_text(hour) for hour in range(24, 30)] + INVALID_TIMES
            for time in rng.choices(times, k=20):
                readings = rng.choice(
                    [{}, {}, dict.fromkeys(INDICATORS), _make_readings(rng)]
                )
                rows.append(make_bronze_row(city, run=run, time=time, **readings))
    return rows


def _make_responses(rng: random.Random) -> list[dict]:
    rows = []
    for feed in (*FEEDS, Feed("pollen/data", "", ("birch", "grass"))):
        bodies = [body for body, _ in bodies_with_verdicts(feed)]
        bodies += [
            make_document(feed, hours=rng.randrange(1, 30), value=value)
            for value in range(90)
        ]
        for body in bodies:
            row = make_response(
                len(rows),
                body,
                feed,
                rng.choice(POLLED_CITIES),
                rng.choice([0, 1, 23.5, 26]),
            )
            row["received_at"] = row["run_at"] + timedelta(
                minutes=rng.choice([0, 1, 60, 61, 4000])
            )
            row["status"] = rng.choice([200] * 12 + [None, 429, 503])
            rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows
