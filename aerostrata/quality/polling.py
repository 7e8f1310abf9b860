"""Polling health checks: run completeness and data freshness per city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    explode,
    greatest,
    isnotnull,
    isnull,
    when,
)

from aerostrata.feeds import AIR_QUALITY, STANDARD_FEEDS, WEATHER
from aerostrata.functions.clock import HOUR, whole_periods
from aerostrata.functions.constants import collection_literal
from aerostrata.operators.merge import DOCUMENT_KEY, RUN_KEY
from aerostrata.operators.timeline import Timeline
from aerostrata.sources.tables import make_schema

RETRY_LIST_SCHEMA = make_schema(
    ds="date", run_at="timestamp_ntz", city_name="string", feed="string"
)

_FEED_NAMES = [feed.name for feed in STANDARD_FEEDS]


def get_first_success_times(responses: DataFrame) -> DataFrame:
    """Return the time of the first HTTP 200 per run and city, with one column per standard feed."""
    first_success_aggs = (
        F.min(when((col("feed") == feed) & (col("status") == 200), col("received_at")))
        for feed in _FEED_NAMES
    )
    standard_responses = responses.filter(col("feed").isin(_FEED_NAMES))
    return (
        standard_responses.groupBy(DOCUMENT_KEY)
        .agg(*first_success_aggs)
        .toDF(*DOCUMENT_KEY, *_FEED_NAMES)
    )


def check_run_readiness(success_times: DataFrame) -> DataFrame:
    """Report whether, and since when, each run has both feeds for all of its cities.

    Expects the output of ``get_first_success_times``.
    """
    has_weather = isnotnull(WEATHER.name)
    has_air = isnotnull(AIR_QUALITY.name)
    is_ready = every(has_weather & has_air)
    return success_times.groupBy(RUN_KEY).agg(
        count("*").alias("cities"),
        count_if(has_weather).alias("with_weather"),
        count_if(has_air).alias("with_air_quality"),
        count_if(has_weather & has_air).alias("with_both"),
        is_ready.alias("ready"),
        when(is_ready, F.max(greatest(*_FEED_NAMES))).alias("ready_at"),
    )


def retry_list(success_times: DataFrame) -> DataFrame:
    """List each run, city and feed to retry, given the output of ``get_first_success_times``."""
    arrivals = success_times.unpivot(DOCUMENT_KEY, _FEED_NAMES, "feed", "arrived_at")
    return arrivals.filter(isnull("arrived_at")).drop("arrived_at")


def feed_freshness(
    responses: DataFrame, cities: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    """Return the data age and the longest gap between successful runs for every city and feed.

    Includes combinations that were never polled. Age is relative to the latest run in the
    responses rather than to wall-clock time.
    """
    key_cols = ["city_name", "feed"]
    has_success = F.max(col("status").eqNullSafe(200))
    runs = responses.groupBy(*key_cols, "run_at").agg(has_success.alias("good"))
    gap_hours = whole_periods(col("last_before"), col("next_after"), HOUR)
    polling_stats = (
        Timeline(key_cols, "run_at", block=HOUR)
        .stretches(runs, hit=col("good"))
        .groupBy(key_cols)
        .agg(
            count("next_after").alias("good_runs"),
            F.sum("misses").alias("failed_runs"),
            F.max("next_after").alias("last_good_run"),
            F.max(gap_hours).alias("longest_wait_hours"),
            F.sum(when(isnull("next_after"), col("misses"))).alias("failed_since"),
        )
    )
    expected_keys = cities.select(
        "city_name", explode(collection_literal(list(feeds), "array<string>"))
    )
    latest_run_at = responses.agg(F.max("run_at")).scalar()
    return (
        expected_keys.toDF(*key_cols)
        .join(polling_stats, key_cols, "left")
        .fillna(0, ["good_runs", "failed_runs", "failed_since"])
        .select(
            *key_cols,
            "good_runs",
            "failed_runs",
            "last_good_run",
            whole_periods(col("last_good_run"), latest_run_at, HOUR).alias("age_hours"),
            "longest_wait_hours",
            "failed_since",
        )
    )
