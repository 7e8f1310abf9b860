"""End-to-end tests for multi-layer jobs and the CLI. All responses are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aerostrata.cli import main
from aerostrata.feeds import AIR_QUALITY, STANDARD_FEEDS, WEATHER
from aerostrata.plans import hourly, resumable
from aerostrata.plans.gold import publish_reports, read_report, read_reports
from aerostrata.plans.lake import Lake
from aerostrata.quality import polling
from aerostrata.reports.effects import WIND
from aerostrata.sources.dated import DatePartitionedTable
from tests.awkward import FEEDS
from tests.support import (
    START,
    arrow_table,
    assert_same_rows,
    at,
    make_bronze_row,
    make_document,
    get_file_mtimes,
    make_response,
    silver_row,
    table,
    values,
    write_tables,
)


def make_complete_run(run: int, feeds=STANDARD_FEEDS, city: str = "Alba") -> list[dict]:
    indexed_feeds = enumerate(feeds, start=10 * run)
    return [
        make_response(i, make_document(feed), feed, city, run)
        for i, feed in indexed_feeds
    ]


def reported_counts(lake: Lake) -> list[tuple[int, int]]:
    return [
        (ds.day, count)
        for ds, count in values(read_report(lake.gold, WIND), "ds", "count")
    ]


def test_processing_is_idempotent_across_layers(spark, lake):
    def snapshot_layers():
        tables = [
            lake.landing,
            lake.bronze(WEATHER),
            lake.bronze_quarantine(WEATHER),
            lake.silver,
        ]
        return [layer.read().toArrow() for layer in tables] + [
            read_reports(lake.gold).toArrow()
        ]

    rows = [
        *make_complete_run(0),
        *make_complete_run(1),
        make_response(99, "{", city="Brod"),
    ]
    hourly.process_responses(lake, table(spark, "feed_responses", rows))
    first_snapshot = snapshot_layers()

    hourly.process_responses(lake, table(spark, "feed_responses", rows))

    assert [layer.num_rows for layer in first_snapshot] == [5, 4, 1, 4, 5]
    for actual, expected in zip(snapshot_layers(), first_snapshot):
        assert_same_rows(actual, expected)


def test_processes_only_selected_dates_and_includes_extra_feed(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path), FEEDS)
    responses_df = table(
        spark,
        "feed_responses",
        make_complete_run(0, FEEDS) + make_complete_run(24, FEEDS),
    )

    hourly.process_responses(lake, responses_df, dates=[START.date()])

    assert reported_counts(lake) == [(29, 2)]
    assert lake.silver.read().columns[-1] == "precipitation_right"


def test_backfill_drops_stale_output_and_preserves_other_partitions(
    spark, lake, tmp_path
):
    history_df = table(
        spark, "silver_history", [silver_row(run=run) for run in (0, 1, 24, 48)]
    )
    lake.silver.append(history_df)
    publish_reports(history_df, lake.gold)
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "03-31" in path
    }
    weather_df = table(
        spark, "weather_hours", [make_bronze_row(run=run) for run in (1, 1, 24, 48, 48)]
    )
    air_quality_df = table(
        spark, "air_quality_hours", [make_bronze_row(run=run) for run in (1, 48)]
    )

    hourly.backfill(lake, START.date(), at(24).date(), [weather_df, air_quality_df])

    assert values(lake.silver.read(), "run_at") == [at(0), at(1), at(1), at(48)]
    assert reported_counts(lake) == [(29, 3), (31, 1)]
    assert other_mtimes and other_mtimes.items() <= get_file_mtimes(tmp_path).items()


@pytest.mark.parametrize("recorded", range(4))
def test_job_resumes_after_interruption_before_any_checkpoint(
    spark, lake, tmp_path, monkeypatch, recorded
):
    def interrupt(*_):
        raise InterruptedError

    def start_job():
        return resumable.bronze_to_gold(
            lake, bronze_dfs, checkpoint_log, dates_per_step=1
        )

    rows = [make_bronze_row(), make_bronze_row(hour=1), make_bronze_row(run=24)]
    bronze_dfs = [
        table(spark, name, rows) for name in ("weather_hours", "air_quality_hours")
    ]
    checkpoint_log = resumable.Ledger(spark, str(tmp_path / "ledger"))
    job = start_job()
    completed_steps = [next(job) for _ in range(recorded)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(checkpoint_log, "record", interrupt)
        next(job)

    completed_steps += start_job()

    assert [(layer, ds.day) for layer, (ds,) in completed_steps] == [
        (layer, day) for layer in ("silver", "gold") for day in (29, 30)
    ]
    assert reported_counts(lake) == [(29, 2), (30, 1)]
    final_mtimes = get_file_mtimes(tmp_path)
    assert list(start_job()) == []
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_retry_list_contains_missing_feeds_of_incomplete_run(spark):
    rows = [*make_complete_run(0), make_response(5, None, city="Brod", status=None)]
    rows.append(make_response(6, "", AIR_QUALITY, city="Cres"))

    retries_df = polling.retry_list(
        polling.get_first_success_times(table(spark, "feed_responses", rows))
    )

    assert values(retries_df, "city_name", "feed") == [
        ("Brod", "air_quality_data"),
        ("Brod", "weather_data"),
        ("Cres", "weather_data"),
    ]


def test_cli_run_backfill_and_resume(lake, tmp_path, tmp_path_factory, capsys):
    responses = make_complete_run(0, city="Kyiv")
    input_dir = write_tables(tmp_path_factory.mktemp("in"), feed_responses=responses)
    lake_arg = f"--lake={tmp_path}"

    for run_at in ("2025-03-29T05:00", "2025-03-29T06:00", "2025-03-29T08:00+02:00"):
        main(
            [
                "run",
                lake_arg,
                f"--run-at={run_at}",
                f"--recorded={input_dir}/feed_responses.parquet",
            ]
        )
    assert reported_counts(lake) == [(29, 4)]
    assert "peak_hours" in capsys.readouterr().out

    main(["backfill", lake_arg, "2025-03-01", "2025-03-31", "--latest-runs-only"])
    assert reported_counts(lake) == [(29, 2)]

    main(["resume", lake_arg, f"--ledger={tmp_path}/ledger"])
    assert reported_counts(lake) == [(29, 4)]


def test_cli_ingests_json_folder(lake, tmp_path):
    for num_hours in (3, 2):
        for feed in STANDARD_FEEDS:
            feed_dir = tmp_path / "json" / "2025-03-29" / feed.name
            feed_dir.mkdir(parents=True, exist_ok=True)
            (feed_dir / "Alba.json").write_text(make_document(feed, num_hours))

        main(
            [
                "process",
                f"--lake={tmp_path}",
                f"--json-folder={tmp_path}/json",
                "--strict",
            ]
        )

        assert reported_counts(lake) == [(29, num_hours)]


def test_deleted_partition_is_rebuilt_from_landing(spark, lake, tmp_path):
    hourly.process_responses(lake, table(spark, "feed_responses", make_complete_run(0)))
    for layer in (lake.bronze(WEATHER), lake.silver, lake.gold):
        layer.root.retire("ds=2025-03-29")

    main(
        [
            "process",
            f"--lake={tmp_path}",
            f"--responses={lake.landing_dir}",
            "--dates=2025-03-29",
        ]
    )

    assert reported_counts(lake) == [(29, 2)]
    assert lake.landing.read().count() == 2


def test_refresh_recovers_from_crash_during_partition_overwrite(
    lake, tmp_path, monkeypatch
):
    def ingest_file(name: str, rows: list[dict]) -> None:
        pq.write_table(arrow_table("feed_responses", rows), inbox / name)
        main(refresh_args)

    def drop_partition_and_fail(target_table: DatePartitionedTable, *_) -> None:
        target_table.root.retire("ds=2025-03-29")
        raise InterruptedError

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    refresh_args = ["refresh", f"--lake={tmp_path}", f"--inbox={inbox}"]
    ingest_file("runs.parquet", make_complete_run(0) + make_complete_run(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            DatePartitionedTable, "overwrite_partitions", drop_partition_and_fail
        )
        ingest_file("retry.parquet", [make_response(5, make_document(hours=1))])

    main(refresh_args)

    assert reported_counts(lake) == [(29, 3)]
    assert lake.bronze(WEATHER).read().count() == 3


def test_refresh_does_not_rewrite_unaffected_partitions(
    lake, tmp_path, tmp_path_factory
):
    def get_next_day_mtimes() -> dict[str, int]:
        return {
            path: mtime
            for path, mtime in get_file_mtimes(tmp_path).items()
            if "03-30" in path
        }

    inbox = tmp_path_factory.mktemp("inbox")
    snapshots = []
    for index, rows in enumerate(
        [make_complete_run(0) + make_complete_run(24), make_complete_run(1)]
    ):
        pq.write_table(arrow_table("feed_responses", rows), inbox / f"{index}.parquet")
        main(["refresh", f"--lake={tmp_path}", f"--inbox={inbox}"])
        snapshots.append(get_next_day_mtimes())

    assert reported_counts(lake) == [(29, 4), (30, 2)]
    assert (
        "gold/ds=2025-03-30/wind.csv" in snapshots[0] and snapshots[0] == snapshots[1]
    )


def test_cli_lists_and_runs_queries(spark, sample, tmp_path, capsys):
    main(["queries"])
    main(["query", "wind_effect", f"--tables={sample}", f"--out={tmp_path}/out"])

    assert "wind_effect: Show mean pollution" in capsys.readouterr().out
    assert values(spark.read.parquet(f"{tmp_path}/out"), "position") == [1, 2, 3, 4]
