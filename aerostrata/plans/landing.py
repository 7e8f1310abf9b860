"""Landing layer: fetch the feeds and store raw responses so that any run can be replayed."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, xxhash64

from aerostrata.feeds import Feed
from aerostrata.operators.execution import run_concurrently
from aerostrata.plans.lake import Lake
from aerostrata.plans.requests import REQUEST_KEY, fail_on_failed_requests, log_attempts
from aerostrata.sources.json_folder import (
    read_literal_documents,
    parse_literal_paths,
    read_json_folder,
    write_json_folder,
)
from aerostrata.sources.plain_files import list_files
from aerostrata.sources.transports import Transport
from aerostrata.sources.workspace import checkpoint


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with status 200, without validating their bodies."""
    return responses.filter(col("status") == 200)


def last_answers(responses: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest successful response per key, so retries supersede earlier attempts."""
    order_cols = ["received_at", "response_id"]
    response = struct(*order_cols, *responses.drop(*key_cols, *order_cols).columns)
    latest = (
        filter_successful_responses(responses)
        .groupBy(*key_cols)
        .agg(F.max(response).alias("answer"))
    )
    return latest.select(*key_cols, "answer.*")


def plan_requests(
    cities: DataFrame, feeds: Sequence[Feed], runs: Sequence[datetime]
) -> DataFrame:
    """Build one request per city, feed and run, with the fields a transport needs to send it."""
    feed_structs = [
        struct(lit(feed.name), lit(feed.url), lit(list(feed.indicators)))
        for feed in feeds
    ]
    feed_array = array(*feed_structs).cast(
        "array<struct<feed:string,url:string,indicators:array<string>>>"
    )
    run_timestamps = lit([run.isoformat() for run in runs]).cast("array<timestamp_ntz>")
    return (
        cities.select("city_name", "latitude", "longitude", inline(feed_array))
        .withColumn("run_at", explode(run_timestamps))
        .withColumn("ds", col("run_at").cast("date"))
    )


def fetch_and_land(
    lake: Lake,
    cities: DataFrame,
    runs: Sequence[datetime],
    transport: Transport,
    strict: bool = False,
) -> DataFrame:
    """Fetch the lake's feeds for every city, land the successes and return all responses.

    A restarted run only sends requests that have no landed response yet. In strict mode, failed
    requests raise after all attempts are logged and the successful responses are stored.
    """
    pending_requests = lake.landing.missing(
        plan_requests(cities, lake.feeds, runs), REQUEST_KEY
    )
    # Without the checkpoint, every later action would send the requests again.
    responses = checkpoint(transport(pending_requests))
    land(lake, responses)
    if strict:
        fail_on_failed_requests(lake, responses)
    return responses


def land(lake: Lake, responses: DataFrame) -> None:
    """Log all responses and store the successful ones. Both writes are idempotent."""

    def append_new_responses() -> None:
        new_responses = lake.landing.missing(
            filter_successful_responses(responses), [*REQUEST_KEY, "response_id"]
        )
        lake.landing.append(new_responses.fillna({"body": ""}))

    run_concurrently(append_new_responses, partial(log_attempts, lake, responses))


def export_json_folder(responses: DataFrame, root: str) -> int:
    """Write the latest successful response per date, feed and city to a JSON file, unless empty."""
    latest = last_answers(responses, ["ds", "feed", "city_name"])
    return write_json_folder(latest.filter(col("body") != ""), root)


def import_json_folder(
    spark: SparkSession,
    root: str,
    dates: Iterable[date] | None = None,
    escaped: bool = False,
) -> DataFrame:
    """Read the documents in a JSON landing directory as responses, ignoring other files.

    File names are treated as literal. Set ``escaped`` for files written by ``export_json_folder``.
    """
    if escaped:
        return checkpoint(documents_to_responses(read_json_folder(spark, root, dates)))
    files = parse_literal_paths(list_files(spark, root))
    selected_files = (
        files if dates is None else files.filter(col("ds").isin(list(dates)))
    )
    return checkpoint(
        documents_to_responses(read_literal_documents(selected_files, root))
    )


def documents_to_responses(documents: DataFrame) -> DataFrame:
    """Convert documents read from files to responses, treating each date as one run at midnight.

    A file rewritten since a previous import counts as a retry and supersedes the earlier version.
    """
    return documents.withColumns(
        {
            "response_id": xxhash64("ds", "feed", "city_name", "received_at", "body"),
            "run_at": col("ds").cast("timestamp_ntz"),
            "status": lit(200),
        }
    )
