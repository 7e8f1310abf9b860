"""Tests for timestamp parsing and arithmetic. The session time zone has a DST change on 2025-03-30."""

import random
from datetime import datetime

from pyspark.sql.functions import col

from aerostrata.functions.clock import (
    DAY,
    HOUR,
    parse_feed_time,
    start_of_hour,
    whole_periods,
)
from tests.support import at, silver_row, table


def parse_by_brute_force(text: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None
    return parsed if parsed.isoformat(timespec="minutes") == text else None


def test_parses_only_valid_timestamps_in_exact_format(spark):
    # Fuzz valid timestamps: up to three characters are replaced, deleted or expanded to two.
    rng, texts = random.Random(0), set()
    while len(texts) < 30_000:
        characters = list(rng.choice(["2024-02-29T23:59", "1999-03-30T02:00"]))
        for index in rng.sample(range(16), rng.choice([1, 2, 3])):
            characters[index] = rng.choice([*"12349:-+.TtZ \t\n\x7f٣", "", "00"])
        texts.add("".join(characters))
    df = table(spark, "weather_hours", [{"time": text} for text in texts])

    for text, parsed in df.select("time", parse_feed_time(col("time"))).collect():
        assert parsed == parse_by_brute_force(text), repr(text)


def test_time_arithmetic_ignores_dst_gap(spark):
    df = table(spark, "silver_history", [silver_row(run=26.5, hour=52.75)])
    start, end = col("run_at"), col("time")

    periods_df = df.select(*(whole_periods(start, end, unit) for unit in (HOUR, DAY)))

    assert periods_df.first() == (26, 1)
    assert df.select(start_of_hour(start)).first() == (at(26),)
