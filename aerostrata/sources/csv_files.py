"""CSV exports: UTF-8 with a header row and spreadsheet-compatible quoting (RFC 4180)."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from aerostrata.operators.execution import run_concurrently
from aerostrata.sources.dated import list_partition_dates
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.tables import create_empty_df, with_columns

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that preserves commas, quotes, line breaks and surrounding whitespace."""
    return df.write.format("csv").options(**_CSV_OPTIONS)


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for ``csv_writer`` output that fails on malformed values."""
    options = _CSV_OPTIONS | {"multiLine": True, "mode": "FAILFAST"}
    return spark.read.format("csv").schema(schema).options(**options)


class ReportFolder:
    """Small reports stored as ``<root>/ds=<date>/<name>.csv`` and published together per date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = StoragePath(spark, path)

    def dates(self) -> list[date]:
        """Return the dates that have reports, in ascending order."""
        return list_partition_dates(self.root)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read one report across all dates, with ``ds`` followed by the columns of ``schema``."""
        schema_with_ds = with_columns(schema, ds="date")
        df = create_empty_df(self.spark, schema_with_ds)
        if self.dates():
            df = csv_reader(self.spark, schema_with_ds).load(
                self.root.uri, pathGlobFilter=f"{name}.csv"
            )
        return df.select("ds", *schema.names)

    def publish(
        self, reports: Mapping[str, tuple[DataFrame, str]], dates: Iterable[date] = ()
    ) -> None:
        """Publish reports, given as a mapping of name to (DataFrame, ascending sort column).

        Each date's files are staged and then committed together in a crash-safe swap. Superseded
        reports are removed, as are reports for any of ``dates`` that no longer have rows.
        """
        with self.root.staging() as staging:
            run_concurrently(
                *(
                    partial(self._stage, staging, name, *report)
                    for name, report in reports.items()
                )
            )
            staged_partitions = {f"ds={day}" for day in list_partition_dates(staging)}
            self.root.swap_in(
                staging, staged_partitions, {f"ds={day}" for day in dates}
            )

    def _stage(
        self, staging: StoragePath, name: str, df: DataFrame, sort_column: str
    ) -> None:
        output_dir = staging / name
        one_file_per_date = df.repartition("ds").sortWithinPartitions("ds", sort_column)
        csv_writer(one_file_per_date).partitionBy("ds").save(
            output_dir.uri, maxRecordsPerFile=0
        )
        for folder in output_dir.names():
            (part_file,) = (output_dir / folder).names()
            (output_dir / folder / part_file).move_to(staging / folder / f"{name}.csv")
