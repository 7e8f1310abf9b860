"""Bronze layer: flatten documents of parallel arrays into typed rows, one per forecast hour."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from aerostrata.feeds import Feed
from aerostrata.functions.documents import decode
from aerostrata.operators.execution import run_concurrently, distinct_dates
from aerostrata.operators.joins import (
    Scope,
    deduplicate_by_key,
    broadcast_or_salted_join,
)
from aerostrata.operators.merge import DOCUMENT_KEY, RUN_KEY
from aerostrata.plans.lake import Lake
from aerostrata.plans.landing import last_answers, filter_successful_responses
from aerostrata.plans.strict import fail_on_invalid_rows
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.workspace import checkpoint

# Up to this many responses, checkpointing the decoded arrays is cheaper than a second scan.
CHECKPOINTED_RESPONSES = 100_000


def decode_documents(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add typed ``hourly`` arrays to valid documents and a failure ``reason`` to invalid ones.

    The result is checkpointed so that the bronze and quarantine outputs share one parse. Only
    invalid documents keep their body.
    """
    documents = _decode_responses(responses, feed)
    return checkpoint(
        documents.withColumn("body", when(isnotnull("reason"), col("body")))
    )


def _decode_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    decoded_df = responses.withColumn("decoded", _decode_body_expr(feed))
    return decoded_df.select(*responses.columns, "decoded.*")


@cache
def _decode_body_expr(feed: Feed) -> Column:
    """Build the large decode expression, cached so streaming jobs reuse it across batches."""
    return decode(col("body"), feed)


def get_latest_responses(
    responses: DataFrame,
    feed: Feed,
    apply_layout: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return the latest successful response per run and city, shuffling only duplicate keys."""
    feed_responses = filter_successful_responses(responses).filter(
        col("feed") == feed.name
    )
    return deduplicate_by_key(
        feed_responses,
        DOCUMENT_KEY,
        lambda duplicates: apply_layout(last_answers(duplicates, DOCUMENT_KEY)),
    )


def decode_latest_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Decode the latest successful response per run and city, even if its document is invalid."""
    return decode_documents(get_latest_responses(responses, feed), feed)


def flatten(documents: DataFrame) -> DataFrame:
    """Explode each valid document into one row per array ``position``, leaving values unchanged."""
    array_fields = documents.schema["hourly"].dataType.names
    hours = arrays_zip(*(col("hourly")[name].alias(name) for name in array_fields))
    id_cols = ["response_id", *DOCUMENT_KEY]
    exploded_df = documents.select(
        *id_cols, posexplode(hours).alias("position", "hour")
    )
    return exploded_df.select(*id_cols, "position", "hour.*")


def unsound(documents: DataFrame) -> DataFrame:
    """Return the decoded documents that are invalid and should be quarantined."""
    return documents.filter(isnotnull("reason")).drop("hourly")


def build_bronze(
    lake: Lake,
    feed: Feed,
    responses: DataFrame,
    strict: bool = False,
    scope: Scope | None = None,
    arranged: bool = False,
) -> None:
    """Flatten a feed's responses into its bronze table and quarantine invalid documents.

    Overwrites the existing rows within ``scope``, which defaults to the runs in ``responses``.
    Set ``arranged`` if the responses are already partitioned by hour, as in landing, to skip
    repartitioning. Large jobs write parsed rows without checkpointing them, then reparse only the
    documents that produced no rows to populate the quarantine. Strict mode validates all documents
    up front, so an invalid one raises before any row is written.
    """
    table = lake.bronze(feed)
    quarantine = lake.bronze_quarantine(feed)
    scope = scope or Scope(responses.filter(col("feed") == feed.name).select(RUN_KEY))
    if arranged:
        latest_df = partitioned_df = get_latest_responses(
            responses, feed, table.arrange
        )
    else:
        latest_df = get_latest_responses(responses, feed)
        partitioned_df = table.arrange(latest_df)
    if strict:
        invalid_df = unsound(_decode_responses(latest_df, feed)).select(
            "city_name", "feed", "reason", "run_at"
        )
        fail_on_invalid_rows(
            checkpoint(invalid_df), "Unsound documents", lake.offenders_dir
        )
    if responses.count() <= CHECKPOINTED_RESPONSES:
        documents = decode_documents(partitioned_df, feed)
        run_concurrently(
            partial(table.replace, flatten(documents), scope, arranged=True),
            partial(quarantine.replace, unsound(documents), scope),
        )
    else:
        table.replace(
            flatten(_decode_responses(partitioned_df, feed)), scope, arranged=True
        )
        unmatched_df = _find_unmatched_documents(latest_df, table.read(scope.parts))
        quarantine.replace(unsound(decode_documents(unmatched_df, feed)), scope)


def _find_unmatched_documents(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the documents with no bronze rows, using an anti join over the key columns only."""
    unmatched_keys = documents.select(DOCUMENT_KEY).join(
        rows.select(DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "anti"
    )
    return broadcast_or_salted_join(
        documents, checkpoint(unmatched_keys), DOCUMENT_KEY, "semi"
    )


def upsert_latest_run(table: DatePartitionedTable, rows: DataFrame) -> None:
    """Upsert bronze rows into a table that holds one run per date and city.

    An incoming run fully replaces the existing run unless the existing one is newer. Only affected
    date partitions are rewritten. The input is scanned several times.
    """
    city_date_key = ["ds", "city_name"]
    existing_df = table.read(distinct_dates(rows))
    latest_runs = (
        rows.select(*DOCUMENT_KEY, lit(True).alias("is_new"))
        .unionByName(existing_df.select(*DOCUMENT_KEY, lit(False).alias("is_new")))
        .groupBy(city_date_key)
        .agg(F.max(struct("run_at", "is_new")).alias("newest"))
    )
    upsert_keys = checkpoint(
        latest_runs.filter("newest.is_new").select(*city_date_key, "newest.run_at")
    )
    table.replace(
        broadcast_or_salted_join(rows, upsert_keys, DOCUMENT_KEY, "semi"),
        Scope(upsert_keys.select(city_date_key)),
    )
