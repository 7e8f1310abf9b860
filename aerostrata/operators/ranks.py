"""Running totals, exact ranks and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, spark_partition_id, when

from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.sources.workspace import checkpoint

# Maximum group size for Spark's built-in median, which holds the whole group in memory.
IN_MEMORY_VALUES = 100_000


def running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], amount_col: str
) -> DataFrame:
    """Add each group's exclusive running sum (``below``) and ``total`` of ``amount_col``.

    Rows are range partitioned evenly in the given order. Each partition only needs the totals of
    the preceding ones, so no group has to fit in a single task. Keys must not be null.
    """
    # Range boundaries are sampled, so checkpoint to give both branches the same partitions.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn("slice", spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    partition_totals = partitioned_df.groupBy(*keys, "slice").agg(
        F.sum(amount_col).alias("size")
    )
    offsets = partition_totals.select(
        *keys,
        "slice",
        (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
            "offset"
        ),
        F.sum("size").over(group_window).alias("total"),
    )
    partition_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    running_sum = F.sum(amount_col).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = col("offset") + running_sum - col(amount_col)
    return partitioned_df.join(offsets, [*keys, "slice"]).select(
        *rows.columns, preceding_sum.alias("below"), "total"
    )


def rank_values(
    rows: DataFrame, keys: Sequence[str], value: str = "value"
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its rank in the group.

    ``copies`` counts the rows with that value, ``below`` those with a smaller value, and ``total``
    all non-null values in the group. Rows are aggregated into a histogram first.
    """
    histogram = (
        rows.dropna(subset=value).groupBy(*keys, value).agg(count("*").alias("copies"))
    )
    return running_total(histogram, keys, [value], "copies")


def value_at(index: Column, value: str = "value") -> Column:
    """Aggregate ``rank_values`` output to the value at a zero-based index in ascending order."""
    return F.max(when(col("below") <= index, col(value)))


def nearest_rank(quantile: float, value: str = "value") -> Column:
    """Aggregate ``rank_values`` output to the quantile at the nearest rank, not interpolated."""
    return value_at(floor((col("total") - 1) * quantile + 0.5), value)


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's exact ``median`` and its count of non-null ``values``.

    Groups are counted first, and those too large for one task use distributed ranking. The input
    is scanned more than once, so it should be cheap to read.
    """

    def compute_in_memory(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.median(value).alias("median"), count(value).alias("values")
        )

    large_groups = (
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > IN_MEMORY_VALUES)
        .select(*keys)
    )
    if large_groups.isEmpty():
        return compute_in_memory(rows)
    large_groups = checkpoint(large_groups)
    midpoint = (col("total") - 1) / 2
    median = (value_at(floor(midpoint), value) + value_at(ceil(midpoint), value)) / 2
    ranked_groups = rank_values(
        broadcast_or_salted_join(rows, large_groups, keys, "semi"), keys, value
    ).groupBy(*keys)
    return compute_in_memory(
        broadcast_or_salted_join(rows, large_groups, keys, "anti")
    ).unionByName(
        ranked_groups.agg(median.alias("median"), F.max("total").alias("values"))
    )
