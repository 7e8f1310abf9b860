"""Request log: record every fetch attempt, successful or failed, and track its outcome."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    isnotnull,
    isnull,
    some,
    when,
    zeroifnull,
)

from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.operators.merge import DOCUMENT_KEY, RUN_KEY
from aerostrata.plans.lake import Lake
from aerostrata.plans.strict import fail_on_invalid_rows
from aerostrata.sources.workspace import checkpoint

REQUEST_KEY = [*RUN_KEY, "feed", "city_name"]


class OutageError(RuntimeError):
    """Raised when all of a run's requests to a required feed fail."""


def log_attempts(lake: Lake, responses: DataFrame) -> None:
    """Log responses without their bodies, skipping duplicates and those already logged."""
    lake.requests.append(
        lake.requests.missing(responses.drop("body"), [*REQUEST_KEY, "response_id"])
    )


def count_attempts(attempts: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``failures`` per request, setting ``failed`` if none succeeded."""
    failures = count_if(~col("status").eqNullSafe(200)).alias("failures")
    counts = attempts.groupBy(REQUEST_KEY).agg(count("*").alias("attempts"), failures)
    return counts.withColumn("failed", col("failures") == col("attempts"))


def fail_on_failed_requests(lake: Lake, responses: DataFrame) -> None:
    """Raise if any request in ``responses`` has no successful attempt in the log.

    The responses must already be logged.
    """
    attempts = lake.requests.read(lake.requests.parts_of(responses))
    failed_requests = count_attempts(attempts).filter("failed")
    statuses = responses.select("city_name", "feed", "status", *RUN_KEY).distinct()
    failed_responses = statuses.join(failed_requests, REQUEST_KEY, "semi").select(
        statuses.columns
    )
    fail_on_invalid_rows(
        failed_responses.drop("ds"), "Requests failed", lake.offenders_dir
    )


def classify_run_states(lake: Lake, attempt_counts: DataFrame) -> DataFrame:
    """Classify each run in ``count_attempts`` output as ``complete``, ``partial`` or ``outage``."""
    is_required_feed = col("feed").isin([feed.name for feed in lake.required_feeds])
    feed_failures = attempt_counts.groupBy(*RUN_KEY, "feed").agg(
        every("failed").alias("all_failed"), some("failed").alias("some_failed")
    )
    state = (
        when(some(is_required_feed & col("all_failed")), "outage")
        .when(some("some_failed"), "partial")
        .otherwise("complete")
    )
    return feed_failures.groupBy(RUN_KEY).agg(state.alias("run_state"))


def build_request_ledger(lake: Lake) -> DataFrame:
    """Return every logged request with its outcome, silver row count and run state."""
    attempt_counts = checkpoint(count_attempts(lake.requests.read()))
    quarantine_dfs = (lake.bronze_quarantine(feed).read() for feed in lake.merged_feeds)
    quarantined = reduce(DataFrame.union, quarantine_dfs).select(*REQUEST_KEY, "reason")
    silver_counts = (
        lake.silver.read().groupBy(DOCUMENT_KEY).agg(count("*").alias("hours"))
    )
    is_merged_feed = col("feed").isin([feed.name for feed in lake.merged_feeds])
    outcome = (
        when(col("failed"), "failed")
        .when(~is_merged_feed, "landed_only")
        .when(isnotnull("reason"), "unsound")
        .when(isnull("hours"), "unpaired")
        .otherwise("merged")
    )
    return (
        broadcast_or_salted_join(
            attempt_counts,
            checkpoint(classify_run_states(lake, attempt_counts)),
            RUN_KEY,
        )
        .join(quarantined, REQUEST_KEY, "left")
        .join(silver_counts, DOCUMENT_KEY, "left")
        .select(
            *REQUEST_KEY,
            "attempts",
            "failures",
            zeroifnull(when(is_merged_feed, col("hours"))).alias("silver_rows"),
            outcome.alias("outcome"),
            "run_state",
        )
    )
