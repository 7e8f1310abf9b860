"""A date-partitioned table with atomic loads and snapshot isolation for readers."""

import json
from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerostrata.sources.dated import list_partition_dates
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.tables import create_empty_df


class SnapshotTable:
    """A table where each load writes a new directory, then commits a manifest of live partitions.

    Files are immutable, so a failed load leaves the latest snapshot intact, and loads do not
    affect running queries. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.schema = schema.toNullable()
        self._snapshots = self.root / "snapshots"

    def current_folders(self) -> dict[str, str]:
        """Map each day to its partition path. Unreferenced paths under ``loads`` may be expired."""
        manifests = self._snapshots.names()
        return (
            json.loads((self._snapshots / manifests[-1]).read_text())
            if manifests
            else {}
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days from the current snapshot, or all days by default."""
        partitions = self.current_folders()
        selected_days = (
            partitions.keys()
            if days is None
            else partitions.keys() & {str(day) for day in days}
        )
        if not selected_days:
            return create_empty_df(self.spark, self.schema)
        paths = [(self.root / partitions[day]).uri for day in sorted(selected_days)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace_days(self, df: DataFrame, day_col: Column) -> None:
        """Atomically overwrite the day partitions present in ``df``."""
        latest_manifest = max(self._snapshots.names(), default="0")
        version = int(latest_manifest.removesuffix(".json")) + 1
        partitions = self.current_folders()
        load_dir = f"loads/{uuid4().hex}"
        rebalanced = (
            df.to(self.schema).withColumn("day", day_col).hint("rebalance", "day")
        )
        rebalanced.write.partitionBy("day").parquet((self.root / load_dir).uri)
        days = list_partition_dates(self.root / load_dir, "day")
        partitions |= {str(day): f"{load_dir}/day={day}" for day in days}
        self._snapshots.publish_text(
            f"{version:012d}.json", json.dumps(partitions, indent=1)
        )
