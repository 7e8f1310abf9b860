"""Parquet tables partitioned by date and optionally by hour."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from aerostrata.operators.execution import Hour, collect_small, distinct_dates
from aerostrata.operators.joins import (
    Scope,
    deduplicate_by_key,
    broadcast_or_salted_join,
)
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.tables import create_empty_df
from aerostrata.sources.workspace import checkpoint

# A date partition or one of its hour partitions.
Partition = date | Hour


def list_partition_dates(root: StoragePath, column: str = "ds") -> list[date]:
    """Return the dates with a ``<column>=<date>`` partition under the root, in ascending order."""
    root.finish_swap()
    split_names = (name.partition("=") for name in root.names())
    return [date.fromisoformat(value) for key, _, value in split_names if key == column]


class DatePartitionedTable:
    """A plain partitioned Parquet table whose first partition column is a date.

    With ``hour_of``, each date is subpartitioned by the hour of that timestamp column, so a job
    reads and rewrites only the hours it needs. Runs and cities are not partition columns, as that
    would create millions of small files. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_columns: Sequence[str] = ("ds",),
        hour_of: str | None = None,
    ):
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.schema = schema.toNullable()
        self.date_column, *subpartition_columns = partition_columns
        self._hour_of = hour_of
        self._hour_column = hour_of and f"{hour_of.removesuffix('_at')}_hour"
        self.partitions = [
            self.date_column,
            *filter(None, [self._hour_column]),
            *subpartition_columns,
        ]

    def dates(self) -> list[date]:
        """Return the stored partition dates in ascending order."""
        return list_partition_dates(self.root, self.date_column)

    def parts_of(self, df: DataFrame) -> list[Partition]:
        """Return the target partitions for ``df``: hours if partitioned by hour, else dates."""
        if not self._hour_of:
            return distinct_dates(df, self.date_column)
        hours = df.select(self.date_column, F.hour(self._hour_of)).distinct()
        return sorted(map(tuple, collect_small(hours)))

    def folder(self, partition: Partition) -> str:
        """Return the path of a date or hour partition, relative to the table root."""
        if isinstance(partition, date):
            return f"{self.date_column}={partition}"
        return f"{self.folder(partition[0])}/{self._hour_column}={partition[1]}"

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        folders = self._stored_folders(
            self.dates() if partitions is None else partitions
        )
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.uri)
        return reader.parquet(*((self.root / name).uri for name in folders)).to(
            self.schema
        )

    def editions(self, dates: Iterable[date]) -> dict[Hour, str]:
        """Return a digest per hour partition of ``dates`` that changes whenever its rows do.

        Files are immutable and their names are never reused, so hashing the names is enough.
        """
        digests = defaultdict(sha256)
        path_pattern = re.compile(
            rf".*/{self.date_column}=([-\d]+)/{self._hour_column}=(\d+)/(.*)"
        )
        for file in sorted(self.read(dates).inputFiles()):
            if not (match := path_pattern.fullmatch(file)):
                raise ValueError(
                    f"{file} is in no hour's folder; call rewrite() on its table"
                )
            digests[date.fromisoformat(match[1]), int(match[2])].update(
                match[3].encode()
            )
        return {hour: digest.hexdigest() for hour, digest in digests.items()}

    def missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row of ``df`` per key not yet in the table, using null-safe key comparison.

        The key must determine a row's partition. Only keys are compared, so new rows without
        duplicates are not shuffled.
        """
        deduplicated = deduplicate_by_key(
            df, key, lambda duplicates: duplicates.dropDuplicates(list(key))
        )
        if not self.dates():
            return deduplicated
        join_key = struct(*key).alias("identity")
        stored_keys = self.read(self.parts_of(df)).select(join_key).distinct()
        matched_keys = checkpoint(
            stored_keys.join(df.select(join_key).distinct(), "identity", "semi")
        )
        new_rows = broadcast_or_salted_join(
            deduplicated.select("*", join_key), matched_keys, ["identity"], "anti"
        )
        return new_rows.drop("identity")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions get one file and large ones get several."""
        df = df.withColumns(self._derived)
        return df.hint("rebalance", *self.partitions).drop(*self._derived)

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows without modifying existing files.

        Set ``arranged`` to skip the shuffle when each task already holds many rows from few table
        partitions, as in a scan of a table with the same partitioning.
        """
        self.root.finish_swap()
        self._writer(df, arranged).mode("append").parquet(self.root.uri)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions_to_clear: Iterable[Partition] = (),
        arranged: bool = False,
    ) -> None:
        """Overwrite the leaf partitions that receive rows, plus all of ``partitions_to_clear``.

        ``df`` may be derived from this table. The output is staged and swapped in as a whole, so
        a crash at any point leaves either all the old rows or all the new ones.
        """

        def iter_swap_paths(names: list[str], depth: int) -> Iterator[str]:
            for name in names:
                if (
                    depth == 1
                    or name in folders_to_drop
                    or not (self.root / name).exists()
                ):
                    yield name
                else:
                    yield from iter_swap_paths(
                        [f"{name}/{n}" for n in (staging / name).names()], depth - 1
                    )

        folders_to_drop = set(self._stored_folders(partitions_to_clear))
        with self.root.staging() as staging:
            self._writer(df, arranged).parquet(staging.uri)
            self.root.swap_in(
                staging,
                set(iter_swap_paths(staging.names(), len(self.partitions))),
                folders_to_drop,
            )

    def replace(self, df: DataFrame, scope: Scope, arranged: bool = False) -> None:
        """Replace the rows within ``scope`` with ``df``, keeping all other rows.

        If no stored rows are in scope, as for every new run, this is just an append.
        Otherwise the partitions in scope are rewritten.
        """
        if not self._holds_any(scope):
            self.append(df, arranged)
            return
        retained_rows = scope.outside(self.read(scope.parts))
        self.overwrite_partitions(
            retained_rows.unionByName(df.to(self.schema)), scope.parts
        )

    def rewrite(self, dates: Sequence[date] | None = None) -> None:
        """Rewrite ``dates`` (all by default) to compact small files and add hour partitions."""
        dates = self.dates() if dates is None else dates
        self.overwrite_partitions(self.read(dates), dates)

    @property
    def _derived(self) -> dict:
        return {self._hour_column: F.hour(self._hour_of)} if self._hour_of else {}

    def _holds_any(self, scope: Scope) -> bool:
        if not self.dates() or not self._stored_folders(scope.parts):
            return False
        return not scope.inside(
            self.read(scope.parts).select(scope.columns).distinct()
        ).isEmpty()

    def _stored_folders(self, partitions: Iterable[Partition]) -> list[str]:
        """Return the minimal set of existing folders that covers the given partitions.

        If the table is not partitioned by hour, an hour resolves to its whole date.
        """
        requested = defaultdict(set)
        for partition in partitions:
            day = partition if isinstance(partition, date) else partition[0]
            requested[day].add(self.folder(partition if self._hour_of else day))
        folders = []
        for day in sorted(requested.keys() & self.dates()):
            date_folder = self.folder(day)
            names = (
                []
                if date_folder in requested[day]
                else (self.root / date_folder).names()
            )
            if not all(name.startswith(f"{self._hour_column}=") for name in names):
                raise ValueError(
                    f"{self.root.uri}/{date_folder} is not divided by hour; call rewrite()"
                )
            hour_folders = {f"{date_folder}/{name}" for name in names}
            folders += (
                [date_folder]
                if hour_folders <= requested[day]
                else sorted(hour_folders & requested[day])
            )
        return folders

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        df = df.to(self.schema)
        df = df if arranged else self.arrange(df)
        return df.withColumns(self._derived).write.partitionBy(*self.partitions)
