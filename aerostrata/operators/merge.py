"""Join the hourly tables of multiple feeds."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, xxhash64
from pyspark.sql.types import StructType

from aerostrata.functions.clock import parse_feed_time
from aerostrata.operators.joins import find_hot_keys

# Forecasts from different runs overlap in time, so the hourly key includes the run.
RUN_KEY = ["ds", "run_at"]
DOCUMENT_KEY = [*RUN_KEY, "city_name"]
RUN_HOUR_KEY = [*DOCUMENT_KEY, "time"]


def merge_feeds(
    tables: Sequence[DataFrame], optional_tables: Sequence[DataFrame] = ()
) -> DataFrame:
    """Inner join the tables on run, city and time.

    Unmatched hours are dropped and duplicate keys fan out. Columns follow table order, and
    conflicting names get the suffix ``_right``. ``optional_tables`` are left joined and only add
    columns: missing hours yield nulls, and duplicate hours resolve to the maximum.

    All joins share one key, so each table is shuffled once. The key is granular enough to spread a
    large city, run or date evenly, and Spark's skew handling splits heavily duplicated hours.
    """
    merged_df, *other_tables = tables
    # Spark can only split a skewed join that has its own shuffles. When chained joins have a hot
    # key, force those shuffles with an extra key column that differs for each join.
    key_dfs = (table.select(RUN_HOUR_KEY) for table in tables)
    hot_keys = (len(other_tables) > 1 or optional_tables) and find_hot_keys(
        reduce(DataFrame.union, key_dfs)
    )
    joins = [(table, "inner") for table in other_tables]
    joins += [(_deduplicate_hours(table), "left") for table in optional_tables]
    for join_index, (table, how) in enumerate(joins):
        right_df = table.toDF(
            *_resolve_name_collisions(table.columns, merged_df.columns)
        )
        columns = [*merged_df.columns, *right_df.drop(*RUN_HOUR_KEY).columns]
        extra_key = (
            {"lane": xxhash64(lit(join_index), *RUN_HOUR_KEY)} if hot_keys else {}
        )
        merged_df = merged_df.withColumns(extra_key).join(
            right_df.withColumns(extra_key), [*RUN_HOUR_KEY, *extra_key], how
        )
        merged_df = merged_df.select(columns)
    return merged_df


def merged_schema(schemas: Sequence[StructType]) -> StructType:
    """Return the output schema of ``merge_feeds`` for the given input schemas."""
    merged = StructType()
    for schema in schemas:
        for name, field in zip(
            _resolve_name_collisions(schema.names, merged.names), schema
        ):
            if name not in merged.names:
                merged.add(name, field.dataType)
    return merged


def with_valid_time(bronze: DataFrame) -> DataFrame:
    """Parse ``time`` as a timestamp and drop the bronze rows where it is invalid."""
    # Exploding a one-element array stops the optimizer from inlining the parse into the filter.
    parsed_time = explode(array(parse_feed_time(col("time"))))
    return bronze.withColumn("time", parsed_time).filter(isnotnull("time"))


def merge_hours(
    tables: Sequence[DataFrame], optional_tables: Sequence[DataFrame] = ()
) -> DataFrame:
    """Join bronze tables into silver rows, parsing timestamps first for a smaller join key."""
    return merge_feeds(
        [*map(with_valid_time, tables)], [*map(with_valid_time, optional_tables)]
    )


def merge_invalid_hours(tables: Sequence[DataFrame]) -> DataFrame:
    """Return the joined rows ``merge_hours`` drops because all feeds sent the same invalid time."""
    is_invalid = parse_feed_time(col("time")).isNull()
    return merge_feeds([table.filter(is_invalid) for table in tables])


def _deduplicate_hours(table: DataFrame) -> DataFrame:
    indicators = table.drop(*RUN_HOUR_KEY).columns
    return table.groupBy(RUN_HOUR_KEY).agg(
        *(F.max(name).alias(name) for name in indicators)
    )


def _resolve_name_collisions(
    columns: Sequence[str], existing_names: Sequence[str]
) -> list[str]:
    names = []
    for name in columns:
        while name not in RUN_HOUR_KEY and (name in existing_names or name in names):
            name += "_right"
        names.append(name)
    return names
