"""Timeline results must not depend on time block boundaries."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from aerostrata.functions.clock import HOUR
from aerostrata.operators.timeline import Timeline
from tests.support import at, silver_row, table, values

# Cover random half-hour offsets, a contiguous multi-block range, and many all-null blocks.
RANDOM_HOURS = [
    half_hours / 2 for half_hours in random.Random(4).sample(range(400), 150)
]
KNOWN_HOURS = sorted([*RANDOM_HOURS[:100], *range(300, 340), 380])
NULL = [-5, *RANDOM_HOURS[100:], *range(345, 375), 390, 400]


@pytest.fixture(params=[1, 5, 10_000])
def timeline(request) -> Timeline:
    return Timeline(["city_name"], block=request.param * HOUR)


@pytest.fixture
def series(spark):
    rows = [silver_row(hour=hour) for hour in KNOWN_HOURS]
    rows += [silver_row(hour=hour, pm2_5=None) for hour in NULL]
    return table(spark, "silver_history", rows)


def test_window_frames_span_block_boundaries(series, timeline):
    rolling_count = count("pm2_5").over(timeline.between(-7 * HOUR, 2 * HOUR))

    counts = timeline.in_blocks(series, 7 * HOUR, 2 * HOUR).withColumn(
        "around", rolling_count
    )

    expected = [
        (at(current), sum(-7 <= hour - current <= 2 for hour in KNOWN_HOURS))
        for current in KNOWN_HOURS + NULL
    ]
    assert values(counts.filter("NOT borrowed"), "time", "around") == sorted(expected)


def test_spells_group_consecutive_hours(series, timeline):
    expected = [[KNOWN_HOURS[0]]]
    for previous_hour, hour in pairwise(KNOWN_HOURS):
        if hour - previous_hour > 1:
            expected.append([])
        expected[-1].append(hour)

    islands = timeline.spells(
        timeline.in_blocks(series.dropna()), {"rows": (lit(1), F.sum)}
    )

    assert values(islands, "start_time", "end_time", "rows") == [
        (at(island[0]), at(island[-1]), len(island)) for island in expected
    ]


@pytest.mark.parametrize("shortest", [0, 2])
def test_stretches_report_gap_bounds_and_null_counts(series, timeline, shortest):
    interior_gaps = [
        (at(start), at(end), sum(start < hour < end for hour in NULL))
        for start, end in pairwise(KNOWN_HOURS)
        if end - start >= shortest
    ]
    leading_gap = (
        None,
        at(KNOWN_HOURS[0]),
        sum(hour < KNOWN_HOURS[0] for hour in NULL),
    )

    gaps = timeline.stretches(series, isnotnull("pm2_5"), shortest * HOUR)

    actual = values(gaps, "last_before", "next_after", "misses")
    assert actual == [leading_gap, *interior_gaps, (at(380), None, 2)]
