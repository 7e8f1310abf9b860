"""Column expressions shared by several operators. All run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    # Splitting on a single literal character is much faster than a regex match per word.
    normalized = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return size(words(text)).cast("long")


def carried(docs_df: DataFrame) -> list[Column]:
    """Alias all columns by position to avoid name collisions with intermediate columns."""
    escaped_names = (name.replace("`", "``") for name in docs_df.columns)
    return [
        col(f"`{name}`").alias(f"carried{i}") for i, name in enumerate(escaped_names)
    ]


def restore_columns(
    rows: DataFrame, docs_df: DataFrame, **columns: Column
) -> DataFrame:
    """Restore the ``docs_df`` columns aliased by ``carried``, replacing or adding ``columns``."""
    original_cols = {
        name.lower(): col(f"carried{i}").alias(name)
        for i, name in enumerate(docs_df.columns)
    }
    return rows.select(
        *(
            original_cols
            | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator so the optimizer cannot duplicate their expressions downstream."""
    new_cols = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(new_cols)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row.

    Spark would otherwise re-evaluate it for each reference, and for each element inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def total(values: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    The stride doubles on each pass (Hillis-Steele), costing O(n log n) versus O(n²) for appending.
    """

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    exponents = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return aggregate(exponents, values, scan_pass)
