"""Tests for job efficiency and fault tolerance. Responses, services and failures are simulated."""

import re
import shutil
from datetime import date
from itertools import count
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from aerostrata.cli import main
from aerostrata.feeds import AIR_QUALITY, STANDARD_FEEDS, WEATHER
from aerostrata.plans import bronze, gold, hourly, landing, takeover
from aerostrata.plans.gold import read_findings
from aerostrata.plans.lake import Lake
from aerostrata.plans.requests import OutageError
from aerostrata.plans.strict import BadInputError
from aerostrata.quality import polling
from aerostrata.sources.csv_files import ReportFolder
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.json_folder import read_json_folder
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.tables import SILVER_SCHEMA, make_schema
from aerostrata.sources.transports import HttpTransport
from aerostrata.streaming import batch_log
from tests.awkward import FEEDS, SOIL
from tests.support import (
    START,
    arrow_table,
    at,
    make_document,
    get_file_mtimes,
    make_response,
    silver_row,
    table,
    values,
)
from tests.test_jobs import make_complete_run, reported_counts

DAY = START.date()


def cities(spark, num_cities: int):
    rows = (
        {"city_name": f"{i:03}", "latitude": 0, "longitude": 0}
        for i in range(num_cities)
    )
    return table(spark, "cities", rows)


def make_failing_transport() -> HttpTransport:
    return HttpTransport(tasks=2, attempts=1, get=lambda url, timeout: (503, "down"))


def test_new_run_and_retry_do_not_read_or_modify_other_hour_partitions(
    spark, lake, tmp_path
):
    def ingest(rows: list[dict]) -> None:
        hourly.process_responses(lake, table(spark, "feed_responses", rows))

    def get_first_hour_mtimes() -> dict[str, int]:
        return {
            path: mtime
            for path, mtime in get_file_mtimes(tmp_path).items()
            if "run_hour=0/" in path
        }

    ingest(make_complete_run(0))
    for path in get_first_hour_mtimes():
        # Corrupt these files so that any job that reads them fails.
        (tmp_path / path).write_bytes(b"unreadable")
    mtimes_before = get_first_hour_mtimes()

    ingest(make_complete_run(1))
    ingest([make_response(19, make_document(hours=1), run=1)])

    assert reported_counts(lake) == [(29, 3)]
    assert {path.split("/")[0] for path in mtimes_before} == {
        "landing",
        "bronze",
        "silver",
    }
    assert get_first_hour_mtimes() == mtimes_before


def test_subtotals_are_recomputed_after_schema_change(spark, lake, monkeypatch):
    lake.silver.append(table(spark, "silver_history", [silver_row(nitrogen_dioxide=7)]))
    gold.refresh_reports(lake, [DAY])

    monkeypatch.setitem(gold._COMMON_MEANS, "nitrogen_dioxide", "avg_nitrogen_dioxide")
    gold.refresh_reports(lake, [DAY])

    subtotals_df = spark.read.parquet(f"{lake.silver_dir}/subtotals")
    assert values(subtotals_df, "rows", "sum_nitrogen_dioxide") == [(1, 7)]


@pytest.mark.parametrize("kind", ["rows", "reports"])
def test_overwrite_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, kind
):
    def write_runs(root, *runs: int) -> None:
        rows = [silver_row(run=run, ozone=len(runs)) for run in runs]
        df = table(spark, "silver_history", rows)
        if kind == "rows":
            get_hourly_table(root).overwrite_partitions(df, [DAY, at(24).date()])
        else:
            report = (df.select("ds", "ozone"), "ozone")
            ReportFolder(spark, str(root)).publish({"ozone": report}, [at(24).date()])

    def read_ozone(root) -> list[float]:
        if kind == "rows":
            return values(get_hourly_table(root).read(), "ozone")
        report_df = ReportFolder(spark, str(root)).read(
            "ozone", make_schema(ozone="double")
        )
        return values(report_df, "ozone")

    def get_hourly_table(root) -> DatePartitionedTable:
        return DatePartitionedTable(spark, str(root), SILVER_SCHEMA, hour_of="run_at")

    def move_or_interrupt(source, target):
        if next(rename_counter) >= max_renames:
            raise InterruptedError
        original_move_to(source, target)

    original_move_to = StoragePath.move_to
    outcomes = []
    write_runs(tmp_path / "old", 0, 1, 24)
    for max_renames in count():
        root, rename_counter = (
            shutil.copytree(tmp_path / "old", tmp_path / str(max_renames)),
            count(),
        )
        try:
            with monkeypatch.context() as patch:
                patch.setattr(StoragePath, "move_to", move_or_interrupt)
                write_runs(root, 0, 48)
            break
        except InterruptedError:
            outcomes.append(tuple(read_ozone(root)))

    assert set(outcomes) == {(3, 3, 3), (2, 2)} and read_ozone(root) == [2, 2]


def test_table_without_hour_partitions_is_rejected_until_rewritten(spark, tmp_path):
    df = table(spark, "silver_history", [silver_row(), silver_row(run=1)])
    DatePartitionedTable(spark, str(tmp_path), SILVER_SCHEMA).append(df)
    hourly_table = DatePartitionedTable(
        spark, str(tmp_path), SILVER_SCHEMA, hour_of="run_at"
    )

    with pytest.raises(ValueError, match="rewrite"):
        hourly_table.read([(DAY, 1)])
    hourly_table.rewrite()

    assert values(hourly_table.read([(DAY, 1)]), "run_at") == [at(1)]


def test_deduplication_does_not_shuffle_bodies_with_unique_keys(spark, lake, capsys):
    rows = [
        make_response(1, "a"),
        make_response(1, "a"),
        make_response(2, "b"),
        make_response(3, "c", city="Brod"),
    ]
    responses_df = table(spark, "feed_responses", rows)
    new_df = lake.landing.missing(responses_df, ["ds", "run_at", "response_id"])

    for deduplicated_df, bodies in (
        (new_df, "abc"),
        (bronze.get_latest_responses(responses_df, WEATHER), "bc"),
    ):
        deduplicated_df.explain()
        unique_keys_plan, duplicate_keys_plan = re.split(
            r"\n   \+- ", capsys.readouterr().out
        )

        assert values(deduplicated_df, "body") == list(bodies)
        assert (
            "LeftAnti" in unique_keys_plan
            and "hashpartitioning" not in unique_keys_plan
        )
        assert "LeftSemi" in duplicate_keys_plan


def test_optional_feed_adds_columns_without_dropping_rows(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path), FEEDS)
    rows = [
        *make_complete_run(0, FEEDS),
        *make_complete_run(1),
        make_response(19, "{", SOIL, run=1),
    ]

    hourly.process_responses(lake, table(spark, "feed_responses", rows))
    before_backfill = values(lake.silver.read(), "run_at", "soil_moisture")
    hourly.backfill(lake, DAY, DAY)

    assert before_backfill == [(at(0), 1), (at(0), 1), (at(1), None), (at(1), None)]
    assert values(lake.silver.read(), "run_at", "soil_moisture") == before_backfill
    assert reported_counts(lake) == [(29, 4)]
    assert Lake.under(spark, str(tmp_path), FEEDS, optional=()).merged_feeds == list(
        STANDARD_FEEDS
    )


def test_outage_fails_run_and_appears_in_audits(spark, lake):
    with pytest.raises(OutageError):
        hourly.run_hour(lake, cities(spark, 2), START, make_failing_transport())

    requests_df = lake.requests.read()
    readiness_df = polling.check_run_readiness(
        polling.get_first_success_times(requests_df)
    )
    freshness_df = polling.feed_freshness(
        requests_df, cities(spark, 2), [AIR_QUALITY.name]
    )
    assert values(readiness_df, "cities", "ready") == [(2, False)]
    assert values(freshness_df, "failed_runs") == [1, 1]


def test_strict_mode_persists_all_failed_requests(spark, lake):
    with pytest.raises(BadInputError, match="All 500 are listed") as exc_info:
        landing.fetch_and_land(
            lake, cities(spark, 250), [START], make_failing_transport(), strict=True
        )

    assert (
        len(set(values(spark.read.parquet(exc_info.value.path), "city_name", "feed")))
        == 500
    )


def test_external_json_folder_uses_literal_names_and_ignores_unrelated_files(
    spark, lake, tmp_path
):
    names = ["Zone%41", "_Hidden", "Київ: 5%"]
    for feed in STANDARD_FEEDS:
        (feed_dir := tmp_path / "json" / str(DAY) / feed.name).mkdir(parents=True)
        for name in names:
            (feed_dir / f"{name}.json").write_text(make_document(feed))
    for unrelated_path in (
        "manifest.json",
        f"{DAY}/manifest.json",
        f"{DAY}/weather_data/notes.txt",
    ):
        (tmp_path / "json" / unrelated_path).write_text("{}")

    main(["process", f"--lake={tmp_path}", f"--json-folder={tmp_path}/json"])

    assert (
        values(lake.silver.read().select("city_name").distinct(), "city_name") == names
    )
    assert reported_counts(lake) == [(29, 6)]
    assert values(read_findings(lake.gold), "wet_pm2_5", "peak_hours") == [(1, [0, 1])]


def test_json_folder_with_escaped_names_ignores_unrelated_files(spark, tmp_path):
    for path in (
        "manifest.json",
        "2025-01-01/manifest.json",
        "2025-01-01/feed/Zone%41.json",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("{}")

    files_df = read_json_folder(spark, str(tmp_path))

    assert values(files_df, "ds", "city_name") == [(date(2025, 1, 1), "ZoneA")]


def test_reimport_adds_only_new_runs(spark, lake, tmp_path_factory):
    legacy_landing, legacy_silver = (
        tmp_path_factory.mktemp(name) for name in ("landing", "silver")
    )
    (legacy_landing / f"{DAY}/weather_data").mkdir(parents=True)
    (legacy_landing / f"{DAY}/weather_data/Alba.json").write_text("{}")
    (legacy_silver / str(DAY)).mkdir()
    (legacy_silver / f"{DAY}/backup.parquet").write_text("no table")

    for num_runs in (1, 2):
        run_table = arrow_table("silver_history", [silver_row()]).drop_columns(
            ["ds", "run_at"]
        )
        pq.write_table(run_table, legacy_silver / f"{DAY}/{uuid4()}.parquet")

        skipped_df = takeover.import_lake(lake, str(legacy_landing), str(legacy_silver))

        assert values(skipped_df, "path") == [f"{DAY}/backup.parquet"]
        summary = values(
            takeover.summarize_lake_contents(lake), "documents", "runs", "row_count"
        )
        assert summary == [(1, num_runs, num_runs)]
        assert reported_counts(lake) == [(29, num_runs)]


def test_batch_log_compacts_and_replays_without_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "FOLDERS_PER_HOUR", 2)
    log = batch_log.BatchLog(spark, str(tmp_path), SILVER_SCHEMA)

    for batch_id in (0, 1, 2, 3, 3, 4, 4):
        hour = min(batch_id, 1)
        batch_df = table(
            spark, "silver_history", [silver_row(run=hour, ozone=batch_id)]
        )
        assert values(log.before(batch_id, [(DAY, hour)]), "ozone") == list(
            range(1, batch_id)
        )
        log.write(batch_df, batch_id, [(DAY, hour)])

    assert values(log.read(), "ozone") == [0, 1, 2, 3, 4]
    assert len(log.read([(DAY, 1)]).inputFiles()) == 2
