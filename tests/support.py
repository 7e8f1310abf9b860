"""Helpers for building small test inputs and comparing results."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aerostrata.feeds import INDICATORS, WEATHER, Feed
from aerostrata.sources.tables import SCHEMAS
from aerostrata.sqltext import load_sql

START = datetime(2025, 3, 29)


def sample_data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def at(hours: float) -> datetime:
    """Return ``START`` offset by the given number of hours."""
    return START + timedelta(hours=hours)


def time_text(hours: float) -> str:
    return at(hours).isoformat(timespec="minutes")


def silver_row(city: str = "Alba", hour: float = 0, run: float = 0, **values) -> dict:
    """Build a silver row, defaulting unspecified indicators to 1."""
    keys = {
        "ds": at(run).date(),
        "run_at": at(run),
        "city_name": city,
        "time": at(hour),
    }
    return keys | dict.fromkeys(INDICATORS, 1) | values


def make_bronze_row(
    city: str = "Alba", hour: float = 0, run: float = 0, **values
) -> dict:
    """Build a row compatible with the bronze schema of any feed."""
    return silver_row(city, hour, run, **{"time": time_text(hour)} | values)


def make_document(
    feed: Feed = WEATHER, hours: int = 2, value: int = 1, **overrides
) -> str:
    """Build a feed's JSON document, valid by default, with optional hourly array overrides."""
    hourly = {"time": [time_text(hour) for hour in range(hours)]}
    hourly |= {name: [value] * hours for name in feed.indicators}
    return json.dumps({"hourly": hourly | overrides})


def make_response(
    sequence_number: int,
    body: str | None,
    feed: Feed = WEATHER,
    city: str = "Alba",
    run: float = 0,
    **overrides,
) -> dict:
    """Build a successful response row; higher sequence numbers get a later ``received_at``."""
    return {
        "response_id": sequence_number,
        "ds": at(run).date(),
        "run_at": at(run),
        "feed": feed.name,
        "city_name": city,
        "received_at": at(run) + timedelta(seconds=sequence_number),
        "status": 200,
        "body": body,
    } | overrides


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_nulls_first)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Map the relative path of each file under a directory to its modification time."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the input tables in ``data_dir``."""
    return run_sql(load_sql(name), data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for view in SCHEMAS:
            conn.execute(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert tables are equal ignoring row order, with a float tolerance for summation order."""
    actual, expected = (_sorted(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-8, err_msg=name
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs ({actual_col.type}, {expected_col.type})"


def _nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _sorted(data: pa.Table | DataFrame) -> pa.Table:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            pc.binary_join(column.cast(pa.list_(pa.string())), ",")
            if pa.types.is_list(column.type)
            else column
        )
        for name, column in zip(data.column_names, data.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
