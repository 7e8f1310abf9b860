"""Streaming counterparts of the bronze, silver and gold jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.feeds import STANDARD_FEEDS, Feed, bronze_schema, indicator_type
from aerostrata.operators.execution import run_concurrently, distinct_dates
from aerostrata.operators.joins import Scope
from aerostrata.operators.merge import DOCUMENT_KEY, merge_feeds, with_valid_time
from aerostrata.plans.bronze import decode_documents, flatten, unsound
from aerostrata.plans.gold import STANDARD_RULES, ReportRules
from aerostrata.plans.hourly import rebuild
from aerostrata.plans.lake import REJECTED_DOCUMENTS_SCHEMA, Lake
from aerostrata.plans.landing import land, filter_successful_responses
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.tables import (
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
    make_schema,
    with_columns,
)
from aerostrata.sources.workspace import checkpoint
from aerostrata.streaming.batch_log import BatchLog, first_seen
from aerostrata.streaming.inbox import for_each_batch, read_inbox


def refresh_job(
    lake: Lake, folder: str, inbox: str, rules: ReportRules = STANDARD_RULES
) -> DataStreamWriter:
    """Build a streaming job that updates all lake layers as responses arrive.

    Each batch is written to landing and then used only to identify the documents to rebuild. These
    are read back from landing, so a retried request or a run's other feed can arrive in any batch.
    A retried batch rebuilds its dates in full, since the extent of the failure is unknown.
    """
    marker_dir = StoragePath(lake.spark, f"{folder}/started")

    def on_batch(responses: DataFrame, batch_id: int) -> None:
        land(lake, responses)
        affected = filter_successful_responses(responses)
        if (marker_dir / str(batch_id)).exists():
            affected = lake.landing.read(distinct_dates(affected))
        else:
            marker_dir.publish_text(str(batch_id), "")
        rebuild(lake, affected.select(*DOCUMENT_KEY, "feed"), rules=rules)

    return for_each_batch(
        read_inbox(lake.spark, inbox, RESPONSES_SCHEMA), folder, on_batch
    )


class BronzeIngest:
    """Appends a feed's responses to a bronze log exactly once, deduplicated by ``response_id``."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        self.spark = spark
        self.folder = folder
        self.feed = feed
        key_fields = {"ds": "date", "run_at": "timestamp_ntz"}
        schema = make_schema(
            response_id="long",
            position="integer",
            **key_fields,
            city_name="string",
            time="string",
            **{name: indicator_type(name) for name in feed.indicators},
        )
        self.log = BatchLog(spark, f"{folder}/hours", schema)
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", REJECTED_DOCUMENTS_SCHEMA
        )
        self._receipts = BatchLog(
            spark, f"{folder}/receipts", make_schema(**key_fields, response_id="long")
        )

    def job(self, inbox: str) -> DataStreamWriter:
        """Build the streaming job that ingests this feed's successful responses from an inbox."""
        responses = filter_successful_responses(
            read_inbox(self.spark, inbox, RESPONSES_SCHEMA)
        )
        feed_responses = responses.filter(col("feed") == self.feed.name)
        return for_each_batch(feed_responses, self.folder, self.on_batch)

    def on_batch(self, responses: DataFrame, batch_id: int) -> None:
        """Deduplicate responses within and across batches, then append or quarantine them."""
        hours = self.log.hours_of(responses)
        seen_ids = self._receipts.before(batch_id, hours).select("response_id")
        new_responses = responses.dropDuplicates(["response_id"]).join(
            seen_ids, "response_id", "anti"
        )
        documents = decode_documents(new_responses, self.feed)
        run_concurrently(
            partial(self.log.write, flatten(documents), batch_id, hours),
            partial(self.quarantine.write, unsound(documents), batch_id, hours),
            partial(self._receipts.write, documents, batch_id, hours),
        )


class FeedJoin:
    """Joins hourly weather and air-quality rows that arrive on separate streams, in any order.

    Each side's distinct rows are logged. A joined row is appended to silver by the batch in which
    the later of its two inputs arrives. Each batch reads the affected hour partitions of the logs
    once and shuffles only the rows for its own runs and cities.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.silver = BatchLog(spark, f"{folder}/silver", SILVER_SCHEMA)
        self._schemas = {
            feed.name: bronze_schema(feed.indicators) for feed in STANDARD_FEEDS
        }
        self._sides = {
            feed: BatchLog(
                spark, f"{folder}/{feed}", with_columns(schema, time="timestamp_ntz")
            )
            for feed, schema in self._schemas.items()
        }

    def job(self, weather_inbox: str, air_quality_inbox: str) -> DataStreamWriter:
        """Build the streaming job that reads bronze rows from both inboxes."""
        inboxes = zip((weather_inbox, air_quality_inbox), self._schemas.items())
        streams = (
            read_inbox(self.spark, inbox, schema).withColumn("feed", lit(feed))
            for inbox, (feed, schema) in inboxes
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return for_each_batch(combined, self.folder, self.on_batch)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the new rows of each ``feed`` and append newly joined rows to silver."""

        def deduplicate_with_history(feed: str) -> DataFrame:
            incoming_rows = batch_df.filter(col("feed") == feed).select(
                self._schemas[feed].names
            )
            previous_rows = scope.inside(
                self._sides[feed].before(batch_id, scope.parts)
            )
            return checkpoint(
                first_seen(with_valid_time(incoming_rows), previous_rows, batch_id)
            )

        scope = Scope(batch_df.select(DOCUMENT_KEY))
        feed_dfs = run_concurrently(
            *(partial(deduplicate_with_history, feed) for feed in self._sides)
        )
        joined = merge_feeds(feed_dfs).withColumn(
            "batch", greatest("batch", "batch_right")
        )
        run_concurrently(
            *(
                partial(
                    log.write,
                    df.filter(col("batch") == batch_id),
                    batch_id,
                    scope.parts,
                )
                for log, df in zip(
                    [*self._sides.values(), self.silver], [*feed_dfs, joined]
                )
            )
        )
