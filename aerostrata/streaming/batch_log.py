"""An append-only streaming sink with exactly-once semantics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from aerostrata.operators.execution import Hour
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.tables import with_columns

# Compact an hour partition once it has more than this many batch directories.
FOLDERS_PER_HOUR = 16


class BatchLog:
    """A Parquet table partitioned by date, hour and ``batch``.

    After a failure Spark retries the last batch with the same input and ID. The retry overwrites
    its own partitions and ignores them when deduplicating, so no rows are lost or duplicated.
    The log is tied to one job's checkpoint directory and is stored next to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "ds",
        hour_of: str = "run_at",
    ):
        log_schema = with_columns(schema, batch="long")
        self._table = DatePartitionedTable(
            spark, path, log_schema, (date_column, "batch"), hour_of
        )

    def hours_of(self, rows: DataFrame) -> list[Hour]:
        """Return the hour partitions that the rows would be written to."""
        return self._table.parts_of(rows)

    def read(self, hours: Iterable[Hour] | None = None) -> DataFrame:
        """Read the given hours, or all by default. Each row was written at or before its ``batch``."""
        return self._table.read(hours)

    def before(self, batch: int, hours: Iterable[Hour]) -> DataFrame:
        """Read the rows that earlier batches wrote to the given hour partitions."""
        return self.read(hours).filter(col("batch") < batch)

    def write(self, rows: DataFrame, batch: int, hours: Sequence[Hour]) -> None:
        """Write a batch and compact any of its hour partitions that have too many directories.

        Earlier batches are never retried, so they can be merged under the previous batch's ID.
        """
        table = self._table
        table.overwrite_partitions(rows.withColumn("batch", lit(batch)))
        if batch < FOLDERS_PER_HOUR:
            return
        batch_dirs = {hour: (table.root / table.folder(hour)).names() for hour in hours}
        if hours_to_compact := [
            hour for hour in hours if len(batch_dirs[hour]) > FOLDERS_PER_HOUR
        ]:
            compacted = self.read(hours_to_compact).withColumn(
                "batch", greatest("batch", lit(batch - 1))
            )
            table.overwrite_partitions(compacted, hours_to_compact)


def first_seen(rows: DataFrame, previous_rows: DataFrame, batch: int) -> DataFrame:
    """Deduplicate rows across the current and previous batches, keeping the earliest ``batch``."""
    combined = rows.withColumn("batch", lit(batch)).unionByName(previous_rows)
    return combined.groupBy(rows.columns).agg(F.min("batch").alias("batch"))
