"""Range checks that quarantine physically impossible readings."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from aerostrata.feeds import INDICATORS
from aerostrata.operators.execution import collect_small, run_concurrently
from aerostrata.operators.joins import Scope
from aerostrata.sources.dated import DatePartitionedTable

# Inclusive (min, max) bounds per indicator; None means unbounded.
Limits = Mapping[str, tuple[float | None, float | None]]


def collect_limits(indicator_limits: DataFrame) -> Limits:
    """Collect the ``indicator_limits`` table into a mapping of indicator to (min, max)."""
    rows = collect_small(indicator_limits)
    return {row.indicator: (row.min_value, row.max_value) for row in rows}


def split_by_range(silver: DataFrame, limits: Limits) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with a ``violations`` array. Nulls are valid."""
    violation_sides = {}
    for name in INDICATORS:
        low, high = (
            lit(limit).cast("double") for limit in limits.get(name, (None, None))
        )
        violation_sides[name] = when(col(name) < low, "low").when(
            col(name) > high, "high"
        )
    checks = (
        struct(
            lit(name).alias("indicator"),
            col(name).cast("double").alias("value"),
            side.alias("side"),
        )
        for name, side in violation_sides.items()
    )
    violations = F.filter(array(*checks), lambda check: check["side"].isNotNull())
    is_valid = coalesce(*violation_sides.values()).isNull()
    return silver.filter(is_valid), silver.filter(~is_valid).withColumn(
        "violations", violations
    )


def quarantine_by_range(
    silver: DataFrame, limits: Limits, clean_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write date-partitioned clean and quarantine tables, and return the quarantined rows.

    Every date in the input is overwritten in both tables, so changed limits can move rows from
    one to the other. Silver is scanned twice, but neither cached nor shuffled.
    """
    valid_rows, invalid_rows = split_by_range(silver, limits)
    clean_table = DatePartitionedTable(
        silver.sparkSession, clean_dir, valid_rows.schema
    )
    quarantine_table = DatePartitionedTable(
        silver.sparkSession, quarantine_dir, invalid_rows.schema
    )
    dates = Scope(silver.select("ds"))
    run_concurrently(
        partial(clean_table.replace, valid_rows, dates, arranged=True),
        partial(quarantine_table.replace, invalid_rows, dates),
    )
    return quarantine_table.read()
