"""End-to-end jobs across the layers: hourly run, backfill and full rebuild."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aerostrata.feeds import Feed
from aerostrata.operators.execution import run_concurrently, distinct_dates
from aerostrata.operators.joins import Scope
from aerostrata.operators.merge import RUN_KEY
from aerostrata.plans.bronze import build_bronze
from aerostrata.plans.gold import STANDARD_RULES, ReportRules, refresh_reports
from aerostrata.plans.lake import Lake
from aerostrata.plans.landing import fetch_and_land, land
from aerostrata.plans.requests import (
    OutageError,
    count_attempts,
    fail_on_failed_requests,
    classify_run_states,
)
from aerostrata.plans.silver import build_silver
from aerostrata.sources.transports import Transport
from aerostrata.sources.workspace import checkpoint

# Layers that a run can be sourced from, ordered upstream to downstream.
SOURCE_LAYERS = ("landing", "bronze", "silver")


def run_hour(
    lake: Lake,
    cities: DataFrame,
    run_at: datetime,
    transport: Transport,
    strict: bool = False,
    rules: ReportRules = STANDARD_RULES,
) -> DataFrame:
    """Execute one scheduled run: fetch all feeds, update every layer and return the responses.

    Raises ``OutageError``, after logging all attempts, if every request to a required feed failed.
    """
    responses = fetch_and_land(lake, cities, [run_at], transport, strict)
    run_ts = lit(run_at.isoformat()).cast("timestamp_ntz")
    attempts = lake.requests.read([(run_at.date(), run_at.hour)]).filter(
        col("run_at") == run_ts
    )
    rebuild(lake, attempts.select(*RUN_KEY, "feed"), strict, rules)
    if (
        not classify_run_states(lake, count_attempts(attempts))
        .filter("run_state = 'outage'")
        .isEmpty()
    ):
        raise OutageError(
            f"A required feed is down at {run_at}; see {lake.requests.root.uri}"
        )
    return responses


def process_responses(
    lake: Lake,
    responses: DataFrame,
    dates: Sequence[date] | None = None,
    strict: bool = False,
    rules: ReportRules = STANDARD_RULES,
) -> None:
    """Process recorded responses for the given dates (default: all) through all four layers."""
    if dates is not None:
        responses = responses.filter(col("ds").isin(list(dates)))
    land(lake, responses)
    if strict:
        fail_on_failed_requests(lake, responses)
    rebuild(lake, responses.select(*RUN_KEY, "feed"), strict, rules)


def rebuild(
    lake: Lake,
    affected_keys: DataFrame,
    strict: bool = False,
    rules: ReportRules = STANDARD_RULES,
) -> None:
    """Rebuild bronze and silver from landing for the affected keys, then refresh their reports.

    ``affected_keys`` contains ``feed`` and the ``RUN_KEY`` or ``DOCUMENT_KEY`` columns. Each layer
    is derived only from the previous one, so this is idempotent and safe to retry after a failure.
    """

    def rebuild_bronze(feed: Feed) -> None:
        feed_scope = Scope(affected_keys.filter(col("feed") == feed.name).drop("feed"))
        if feed_scope.parts:
            responses = feed_scope.inside(lake.landing.read(feed_scope.parts))
            build_bronze(lake, feed, responses, strict, feed_scope, arranged=True)

    is_merged_feed = col("feed").isin([feed.name for feed in lake.merged_feeds])
    scope = Scope(affected_keys.filter(is_merged_feed).drop("feed"))
    feed_jobs = (partial(rebuild_bronze, feed) for feed in lake.merged_feeds)
    dates, *_ = run_concurrently(lambda: scope.dates, *feed_jobs)
    if dates:
        _merge_stored_bronze(lake, scope, strict)
        refresh_reports(lake, dates, rules)


def rebuild_history(
    lake: Lake, dates: Sequence[date] | None = None, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Rebuild the given dates (default: all) from the most upstream layer containing each run.

    Runs in the request log are sourced from landing, even if none of their responses were landed.
    No data is fetched. Returns each run with its ``source`` layer.
    """

    def get_source_scope(*layers: str) -> Scope:
        return Scope(run_sources.filter(col("source").isin(*layers)).select(RUN_KEY))

    def rebuild_bronze(feed: Feed) -> None:
        responses = landing_scope.inside(lake.landing.read(landing_scope.parts))
        build_bronze(lake, feed, responses, scope=landing_scope, arranged=True)

    layer_tables = (
        [lake.requests, lake.landing],
        map(lake.bronze, lake.required_feeds),
        [lake.silver],
    )
    ranked_runs = [
        table.read(dates).select(*RUN_KEY, lit(rank).alias("rank"))
        for rank, tables in enumerate(layer_tables)
        for table in tables
    ]
    source_layer = lit(list(SOURCE_LAYERS))[F.min("rank")].alias("source")
    run_sources = checkpoint(
        reduce(DataFrame.union, ranked_runs).groupBy(RUN_KEY).agg(source_layer)
    )
    landing_scope = get_source_scope("landing")
    run_concurrently(*(partial(rebuild_bronze, feed) for feed in lake.merged_feeds))
    _merge_stored_bronze(lake, get_source_scope("landing", "bronze"))
    refresh_reports(lake, distinct_dates(run_sources), rules)
    return run_sources


def backfill(
    lake: Lake,
    start_date: date,
    end_date: date,
    bronze_dfs: Sequence[DataFrame] | None = None,
    rules: ReportRules = STANDARD_RULES,
) -> None:
    """Recompute silver and the reports from ``start_date`` to ``end_date`` inclusive in one job.

    ``bronze_dfs`` has one DataFrame per merged feed and defaults to the lake's bronze tables. No
    data is fetched, since the feeds would return today's forecast. Files for other dates are not
    modified.
    """
    dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    if bronze_dfs is None:
        bronze_dfs = [lake.bronze(feed).read(dates) for feed in lake.merged_feeds]
    build_silver(
        lake, [df.filter(col("ds").between(start_date, end_date)) for df in bronze_dfs]
    )
    refresh_reports(lake, dates, rules)


def _merge_stored_bronze(lake: Lake, scope: Scope, strict: bool = False) -> None:
    bronze_dfs = [
        scope.inside(lake.bronze(feed).read(scope.parts)) for feed in lake.merged_feeds
    ]
    build_silver(lake, bronze_dfs, strict, scope)
