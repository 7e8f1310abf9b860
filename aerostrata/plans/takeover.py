"""Migrate the landing and silver directories of a single-machine installation.

The source landing directory contains ``<ds>/<feed>/<city_name>.json`` files with unescaped names,
overwritten by every run. The source silver directory contains one ``<ds>/<uuid>.parquet`` file per
run and is the only record of earlier runs.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    isnull,
    lit,
    octet_length,
    row_number,
    split,
    substring_index,
    when,
)

from aerostrata.functions.clock import MICROSECOND
from aerostrata.operators.execution import run_concurrently, distinct_dates
from aerostrata.operators.joins import Scope, broadcast_or_salted_join
from aerostrata.operators.merge import RUN_KEY
from aerostrata.plans.gold import STANDARD_RULES, ReportRules, refresh_reports
from aerostrata.plans.lake import Lake
from aerostrata.plans.landing import documents_to_responses, land
from aerostrata.sources.dated import DatePartitionedTable
from aerostrata.sources.json_folder import read_literal_documents, parse_literal_paths
from aerostrata.sources.plain_files import folder_date, list_files
from aerostrata.sources.tables import make_schema
from aerostrata.sources.workspace import checkpoint

_RUN_FILES_SCHEMA = make_schema(ds="date", file="string", run_at="timestamp_ntz")
_UUID_PATTERN = "-".join("[0-9a-f]" * digits for digits in (8, 4, 4, 4, 12))


def import_lake(
    lake: Lake, landing_root: str, silver_root: str, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Import both directories and refresh the reports for the imported silver dates.

    The source directories are not modified. Reimporting creates no duplicates, even if files have
    been added. Returns the persisted list of skipped files.
    """
    landing_files = parse_literal_paths(list_files(lake.spark, landing_root))
    is_run_file = col("path").rlike(rf"\A[^/]*/{_UUID_PATTERN}\.parquet\z")
    run_files = list_files(lake.spark, silver_root)
    run_files = run_files.withColumn("ds", when(is_run_file, folder_date()))
    run_concurrently(
        lambda: land(
            lake,
            checkpoint(
                documents_to_responses(
                    read_literal_documents(landing_files, landing_root)
                )
            ),
        ),
        partial(
            _import_silver, lake, silver_root, run_files.dropna(subset="ds"), rules
        ),
    )
    skipped_dfs = [
        files.filter(isnull("ds")).select(lit(root).alias("root"), "path")
        for files, root in ((landing_files, landing_root), (run_files, silver_root))
    ]
    root = lake.landing.root / "_imports"
    with root.staging() as staging_dir:
        skipped_dfs[0].union(skipped_dfs[1]).write.parquet(
            (staging_dir / "skipped").uri
        )
        root.swap_in(staging_dir, {"skipped"})
    return lake.spark.read.parquet((root / "skipped").uri)


def summarize_lake_contents(lake: Lake) -> DataFrame:
    """Summarize landing and silver by date and city, for reconciling an import."""
    key_cols = ["ds", "city_name"]
    body_bytes = F.sum(octet_length("body")).alias("body_bytes")
    landing_stats = (
        lake.landing.read()
        .groupBy(key_cols)
        .agg(count("*").alias("documents"), body_bytes)
    )
    silver_stats = (
        lake.silver.read()
        .groupBy(key_cols)
        .agg(
            count_distinct("run_at").alias("runs"),
            count("*").alias("row_count"),
            F.max("time").alias("last_time"),
            avg("pm2_5").alias("avg_pm2_5"),
        )
    )
    count_cols = ["documents", "body_bytes", "runs", "row_count"]
    return landing_stats.join(silver_stats, key_cols, "full").fillna(0, count_cols)


def _import_silver(lake: Lake, root: str, files: DataFrame, rules: ReportRules) -> None:
    if not (dates := distinct_dates(files)):
        return
    runs = _assign_run_timestamps(
        lake, files.withColumn("file", substring_index("path", "/", -1))
    )
    schema = lake.silver.read([]).drop(*RUN_KEY).schema
    reader = lake.spark.read.schema(schema).option(
        "pathGlobFilter", f"{_UUID_PATTERN}.parquet"
    )
    partition_date = element_at(split("_metadata.file_path", "/"), -2).cast("date")
    df = reader.parquet(*(f"{root}/{ds}" for ds in dates)).select(
        "*", partition_date.alias("ds"), col("_metadata.file_name").alias("file")
    )
    lake.silver.replace(
        broadcast_or_salted_join(df, runs, ["ds", "file"]), Scope(runs.select(RUN_KEY))
    )
    refresh_reports(lake, dates, rules)


def _assign_run_timestamps(lake: Lake, files: DataFrame) -> DataFrame:
    """Assign a synthetic ``run_at`` to each file, since the source files do not record one.

    Timestamps are spaced one microsecond apart after midnight, in file modification order. They
    are persisted, so a file maps to the same run in every later import.
    """
    manifest = DatePartitionedTable(
        lake.spark, f"{lake.silver_dir}/imported_files", _RUN_FILES_SCHEMA
    )
    latest = manifest.read().groupBy("ds").agg(F.max("run_at").alias("latest"))
    row_num = row_number().over(Window.partitionBy("ds").orderBy("modified_at", "file"))
    run_at = coalesce("latest", col("ds").cast("timestamp_ntz")) + row_num * lit(
        MICROSECOND
    )
    new_files = files.join(manifest.read(), ["ds", "file"], "anti").join(
        latest, "ds", "left"
    )
    manifest.append(new_files.withColumn("run_at", run_at))
    return checkpoint(manifest.read().join(files, ["ds", "file"], "semi"))
