"""Validation, flattening and schema drift detection for landed feed documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    inline,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    posexplode,
    struct,
    transform,
    when,
)

from aerostrata.feeds import Feed
from aerostrata.functions import documents as doc
from aerostrata.functions.constants import collection_literal
from aerostrata.operators.execution import ensure_parallelism
from aerostrata.plans.landing import filter_successful_responses
from aerostrata.sources.tables import RESPONSES_SCHEMA, with_columns

QUARANTINED_RESPONSES_SCHEMA = with_columns(RESPONSES_SCHEMA, verdict="string")


def validate_responses(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each distinct response with a ``verdict``: its first validation error, or ``ok``.

    Only invalid responses keep their body. Deduplication runs after validation so that valid
    bodies, which make up nearly all of the data, are not shuffled.
    """
    verdict = when(~col("status").eqNullSafe(200), "http_error")
    for feed in feeds:
        verdict = verdict.when(col("feed") == feed.name, doc.verdict(col("body"), feed))
    return (
        ensure_parallelism(responses, "response_id")
        .withColumn("verdict", verdict.otherwise("unknown_feed"))
        .withColumn("body", when(col("verdict") != "ok", col("body")))
        .select(QUARANTINED_RESPONSES_SCHEMA.names)
        .distinct()
    )


def flatten_all_indicators(responses: DataFrame) -> DataFrame:
    """Flatten all indicators found in the documents to one row per response, indicator and hour."""
    body, hourly = col("body"), col("hourly")
    has_aligned_arrays = map_contains_key(hourly, "time") & doc.have_equal_lengths(
        map_values(hourly)
    )
    series = when(
        has_aligned_arrays, map_filter(hourly, lambda name, _: name != "time")
    )
    times = doc.nullify_non_strings(doc.extract_hourly_times(body), hourly["time"])
    id_cols = ["response_id", "feed", "city_name"]
    return (
        filter_successful_responses(responses)
        .select(*id_cols, "body")
        .distinct()
        .withColumn("hourly", doc.extract_json_map(body, "hourly"))
        .withColumns({"time": times, "units": doc.units(body)})
        .select("*", explode(series).alias("indicator", "series"))
        .withColumn("value", doc.to_double_array(col("series")))
        .withColumn("unit", col("units")[col("indicator")])
        .select("*", posexplode(arrays_zip("time", "value")).alias("position", "hour"))
        .select(*id_cols, "indicator", "position", "hour.time", "hour.value", "unit")
    )


def detect_schema_drift(
    responses: DataFrame, feeds: Sequence[Feed], units: Mapping[str, str]
) -> DataFrame:
    """Report indicators that are ``added``, ``missing`` or ``unit_changed`` per date and feed."""

    def to_drift_records(kind: str, names: Column) -> Column:
        return transform(
            names, lambda name: struct(name.alias("indicator"), lit(kind).alias("kind"))
        )

    indicators_by_feed = collection_literal(
        {feed.name: feed.indicators for feed in feeds}, "map<string,array<string>>"
    )
    expected = indicators_by_feed[col("feed")]
    actual = col("sent")
    expected_units = collection_literal(dict(units), "map<string,string>")
    mismatched_units = map_filter(
        doc.units(col("body")), lambda name, unit: unit != expected_units[name]
    )
    unit_changed = array_intersect(
        expected, coalesce(map_keys(mismatched_units), array())
    )
    drift = concat(
        to_drift_records("added", array_except(actual, array_append(expected, "time"))),
        to_drift_records("missing", array_except(expected, actual)),
        to_drift_records("unit_changed", unit_changed),
    )
    return (
        ensure_parallelism(
            filter_successful_responses(responses).filter(expected.isNotNull()),
            "response_id",
        )
        .withColumn(
            "sent", map_keys(doc.extract_json_map(col("body"), "hourly", "string"))
        )
        .select("ds", "feed", "response_id", "city_name", "received_at", inline(drift))
        .groupBy("ds", "feed", "indicator", "kind")
        .agg(
            count_distinct("response_id").alias("responses"),
            count_distinct("city_name").alias("cities"),
            F.min("received_at").alias("first_seen"),
        )
    )
