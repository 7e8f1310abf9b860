"""The input tables and their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DataType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aerostrata.feeds import (
    POLLUTANTS,
    SOIL_INDICATORS,
    STANDARD_FEEDS,
    WEATHER,
    Feed,
    bronze_schema,
)
from aerostrata.operators.execution import collect_small


def make_schema(**columns: str | DataType) -> StructType:
    """Build a schema from column names and types. Unlike parsing DDL, this needs no session."""
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


def with_columns(schema: StructType, **columns: str | DataType) -> StructType:
    """Return a copy of the schema with the given columns retyped, or appended if missing."""
    return make_schema(**{field.name: field.dataType for field in schema} | columns)


RESPONSES_SCHEMA = make_schema(
    response_id="long",
    ds="date",
    run_at="timestamp_ntz",
    feed="string",
    city_name="string",
    received_at="timestamp_ntz",
    status="integer",
    body="string",
)
SILVER_SCHEMA = with_columns(
    bronze_schema(WEATHER.indicators),
    time="timestamp_ntz",
    **dict.fromkeys(POLLUTANTS, "double"),
)
SCHEMAS = {
    "cities": make_schema(city_name="string", latitude="double", longitude="double"),
    "feeds": make_schema(
        feed="string", url="string", indicators=ArrayType(StringType())
    ),
    "indicator_limits": make_schema(
        indicator="string", unit="string", min_value="double", max_value="double"
    ),
    "feed_responses": RESPONSES_SCHEMA,
    "weather_hours": bronze_schema(WEATHER.indicators),
    "air_quality_hours": bronze_schema(POLLUTANTS),
    "soil_hours": bronze_schema(SOIL_INDICATORS),
    "silver_history": SILVER_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet").to(schema)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver rows of all previous runs, the input to most analyses."""
    return read_table(spark, data_dir, "silver_history")


def create_small_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame, converting NaN to null. Reading it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = [
        pa.array([row[index] for row in rows], field.type, from_pandas=True)
        for index, field in enumerate(to_arrow_schema(schema))
    ]
    return spark.createDataFrame(pa.table(columns, schema.names), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def collect_feed_definitions(feeds: DataFrame) -> list[Feed]:
    """Collect a ``feeds`` table as ``Feed`` objects: weather, air quality, then others by name."""
    rows = collect_small(feeds)
    feeds_by_name = {
        row.feed: Feed(row.feed, row.url, tuple(row.indicators)) for row in rows
    }
    standard_feeds = [
        feeds_by_name.pop(feed.name)
        for feed in STANDARD_FEEDS
        if feed.name in feeds_by_name
    ]
    return standard_feeds + [feeds_by_name[name] for name in sorted(feeds_by_name)]
