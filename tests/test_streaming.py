"""Streaming results must not depend on arrival order, micro-batch boundaries or failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.feeds import AIR_QUALITY, WEATHER
from aerostrata.plans.gold import read_report
from aerostrata.reports.effects import HOURLY
from aerostrata.streaming.inbox import run_available_now
from aerostrata.streaming.layers import BronzeIngest, FeedJoin
from aerostrata.streaming.monitors import (
    FetchHealth,
    PollutionAlerts,
    RunningStatistics,
)
from tests.support import (
    assert_same_rows,
    make_response,
    silver_row,
    run_named_sql,
    table,
    values,
)


@pytest.fixture
def ordeal(awkward, tmp_path_factory, monkeypatch):
    """Run a job on three randomly ordered batches, failing once after the second is written."""
    failures = [InterruptedError("made-up failure")]
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, on_batch):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1 and failures:
                raise failures.pop()

        return original_foreach_batch(writer, write_then_fail)

    def run_job(make_job, *table_names):
        input_dirs = {name: tmp_path_factory.mktemp(name) for name in table_names}
        for batch_id in range(3):
            for name, input_dir in input_dirs.items():
                source = pq.read_table(f"{awkward}/{name}.parquet")
                indices = random.Random(name).sample(range(len(source)), len(source))
                pq.write_table(
                    source.take(indices[batch_id::3]), input_dir / f"{batch_id}.parquet"
                )
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="made-up failure"):
                    run_available_now(make_job(*map(str, input_dirs.values())))
            else:
                run_available_now(make_job(*map(str, input_dirs.values())))

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    return run_job


def test_bronze_ingest(spark, tmp_path, awkward, ordeal):
    ingest = BronzeIngest(spark, str(tmp_path), AIR_QUALITY)

    ordeal(ingest.job, "feed_responses")

    assert_same_rows(
        ingest.log.read().drop("batch"), run_named_sql("stream_bronze_ingest", awkward)
    )
    quarantined_ids = values(ingest.quarantine.read(), "response_id")
    assert quarantined_ids and len(quarantined_ids) == len(set(quarantined_ids))


@pytest.mark.parametrize(
    "kind, source, statement",
    [
        (RunningStatistics, "silver_history", "stream_running_statistics"),
        (PollutionAlerts, "silver_history", "stream_pollution_alerts"),
        (FetchHealth, "feed_responses", "stream_fetch_health"),
    ],
)
def test_monitor(spark, tmp_path, awkward, ordeal, kind, source, statement):
    monitor = kind(spark, str(tmp_path))

    ordeal(monitor.job, source)

    assert_same_rows(monitor.read(), run_named_sql(statement, awkward))


@pytest.mark.parametrize("kind", [FeedJoin, PollutionAlerts, FetchHealth])
def test_batch_does_not_read_log_partitions_of_other_hours(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))

    for hour in range(3):
        batch_df = table(spark, "silver_history", [silver_row(run=hour, pm2_5=99)])
        if kind is FeedJoin:
            feeds = explode(lit([WEATHER.name, AIR_QUALITY.name]))
            batch_df = batch_df.withColumns(
                {"time": lit("2025-03-29T00:00"), "feed": feeds}
            )
        elif kind is FetchHealth:
            batch_df = table(
                spark, "feed_responses", [make_response(hour, "{}", run=hour)]
            )

        job.on_batch(batch_df, hour)

        log_files = list(tmp_path.glob(f"*/*/*_hour={hour}/*/*.parquet"))
        assert log_files
        for file in log_files:
            # Corrupt the file so that any later batch that reads it fails.
            file.write_bytes(b"unreadable")


def test_alert_is_cleared_by_newer_run_and_not_reactivated_by_late_data(
    spark, tmp_path
):
    alerts = PollutionAlerts(spark, str(tmp_path))
    states = []

    for batch_id, (run, pm2_5) in enumerate([(1, 50), (2, 80), (3, 10), (0, 90)]):
        alerts.on_batch(
            table(spark, "silver_history", [silver_row(run=run, pm2_5=pm2_5)]), batch_id
        )
        states.append(values(alerts.read(), "warning_runs", "active"))

    assert states == [[], [(1, True)], [(1, False)], [(2, False)]]
