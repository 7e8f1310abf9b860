"""Tests for run-to-run comparison when a city's rows exceed the per-task limit."""

import re

import pytest

from aerostrata.operators import joins
from aerostrata.quality.audits import run_to_run_changes
from tests.support import at, make_bronze_row, table, values

COUNTS = ("run_at", "previous_run_at", "added", "dropped", "revised", "unchanged")


@pytest.mark.parametrize("growth", [1, 3])
def test_partition_count_scales_with_row_count(spark, monkeypatch, capsys, growth):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    hours = 10 * growth * spark.sparkContext.defaultParallelism
    rows = [
        make_bronze_row(hour=hour + run, run=run)
        for hour in range(hours)
        for run in (0, 1)
    ]

    changes = run_to_run_changes(table(spark, "air_quality_hours", rows))

    assert values(changes, *COUNTS) == [
        (at(0), None, hours, 0, 0, 0),
        (at(1), at(0), 1, 1, 0, hours - 1),
    ]
    changes.explain("formatted")
    partitions = re.findall(
        r"hashpartitioning\(.*\btime#.*, (\d+)\)", capsys.readouterr().out
    )
    assert partitions == [str(2 * len(rows) // 20)]


@pytest.mark.parametrize(
    "broadcast_rows", [0, joins.BROADCAST_ROWS], ids=["salted", "broadcast"]
)
def test_hot_and_regular_keys_aggregate_to_one_row_per_run(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [make_bronze_row(hour=0, run=run, ozone=None) for run in (0, 1)] * 40
    rows += [
        make_bronze_row(hour=1, run=run, ozone=i + run)
        for run in (0, 1)
        for i in range(40)
    ]
    rows += [
        make_bronze_row(hour=hour + run, run=run) for run in (0, 1) for hour in (2, 3)
    ]

    changes = run_to_run_changes(table(spark, "air_quality_hours", rows))

    assert values(changes, *COUNTS) == [
        (at(0), None, 4, 0, 0, 0),
        (at(1), at(0), 1, 1, 1, 2),
    ]
