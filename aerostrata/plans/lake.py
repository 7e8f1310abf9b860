"""Table locations and schemas for the four layers of the lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aerostrata.feeds import STANDARD_FEEDS, Feed, bronze_schema
from aerostrata.operators.merge import merged_schema
from aerostrata.sources.csv_files import ReportFolder
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.tables import RESPONSES_SCHEMA, with_columns

REJECTED_DOCUMENTS_SCHEMA = with_columns(RESPONSES_SCHEMA, reason="string")
ATTEMPTS_SCHEMA = StructType(
    [field for field in RESPONSES_SCHEMA if field.name != "body"]
)


@dataclass(frozen=True)
class Lake:
    """Directory layout and feed configuration for the four layers.

    * landing: raw responses, from which all other layers can be rebuilt
    * bronze: one table per feed, with a row per run, city and forecast hour
    * silver: the feeds joined into one table, with parsed timestamps
    * gold: the CSV reports and findings for each date

    All ``feeds`` are fetched and landed. Silver contains the hours present in every ``required``
    feed. The ``optional`` feeds (default: all others) are left-joined to add their columns.
    """

    spark: SparkSession
    landing_dir: str
    bronze_dir: str
    silver_dir: str
    gold_dir: str
    feeds: tuple[Feed, ...] = STANDARD_FEEDS
    required: tuple[str, ...] = tuple(feed.name for feed in STANDARD_FEEDS)
    optional: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        unknown = {*self.required, *(self.optional or ())} - {
            feed.name for feed in self.feeds
        }
        if unknown:
            raise ValueError(
                f"Feeds to merge are not defined: {', '.join(sorted(unknown))}"
            )

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        feeds: tuple[Feed, ...] = STANDARD_FEEDS,
        **kwargs,
    ) -> Lake:
        """Create a lake with each layer in a subdirectory of ``root``."""
        layer_dirs = (
            f"{root}/{layer}" for layer in ("landing", "bronze", "silver", "gold")
        )
        return cls(spark, *layer_dirs, feeds, **kwargs)

    @property
    def required_feeds(self) -> list[Feed]:
        """Feeds that must all contain an hour for it to be included in silver."""
        return [feed for feed in self.feeds if feed.name in self.required]

    @property
    def merged_feeds(self) -> list[Feed]:
        """Feeds that contribute columns to silver: required first, then optional."""
        other_feeds = (feed for feed in self.feeds if feed.name not in self.required)
        optional_feeds = (
            feed
            for feed in other_feeds
            if self.optional is None or feed.name in self.optional
        )
        return [*self.required_feeds, *optional_feeds]

    @property
    def offenders_dir(self) -> str:
        """Directory where strict-mode jobs write the invalid rows that caused them to fail."""
        return f"{self.landing_dir}/_offenders"

    @property
    def requests(self) -> DatePartitionedTable:
        """Log of all request attempts, without response bodies."""
        return DatePartitionedTable(
            self.spark,
            f"{self.landing_dir}/_requests",
            ATTEMPTS_SCHEMA,
            hour_of="run_at",
        )

    @property
    def landing(self) -> DatePartitionedTable:
        """Table of all successful responses with their raw bodies."""
        return DatePartitionedTable(
            self.spark, self.landing_dir, RESPONSES_SCHEMA, ("ds", "feed"), "run_at"
        )

    def bronze(self, feed: Feed) -> DatePartitionedTable:
        """Return the table of flattened documents for a feed."""
        path = f"{self.bronze_dir}/{feed.name}"
        return DatePartitionedTable(
            self.spark, path, bronze_schema(feed.indicators), hour_of="run_at"
        )

    def bronze_quarantine(self, feed: Feed) -> DatePartitionedTable:
        """Return the table of a feed's documents that could not be flattened, with the reason."""
        path = f"{self.bronze_dir}/quarantine/{feed.name}"
        return DatePartitionedTable(self.spark, path, REJECTED_DOCUMENTS_SCHEMA)

    @property
    def silver(self) -> DatePartitionedTable:
        """Table of merged hourly rows for all runs."""
        schema = with_columns(
            self._merged_schema(self.merged_feeds), time="timestamp_ntz"
        )
        return DatePartitionedTable(
            self.spark, f"{self.silver_dir}/hours", schema, hour_of="run_at"
        )

    @property
    def silver_quarantine(self) -> DatePartitionedTable:
        """Table of merged rows whose ``time`` is not a valid timestamp."""
        schema = self._merged_schema(self.required_feeds)
        return DatePartitionedTable(self.spark, f"{self.silver_dir}/quarantine", schema)

    @property
    def gold(self) -> ReportFolder:
        """The published reports."""
        return ReportFolder(self.spark, self.gold_dir)

    @staticmethod
    def _merged_schema(feeds: list[Feed]) -> StructType:
        return merged_schema([bronze_schema(feed.indicators) for feed in feeds])
