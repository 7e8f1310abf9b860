"""Exact descriptive statistics for weather and air quality metrics."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from aerostrata.feeds import METRICS
from aerostrata.functions.clock import DAY, whole_periods
from aerostrata.functions.constants import collection_literal
from aerostrata.functions.stats import snap_to_zero
from aerostrata.operators.execution import run_concurrently
from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.operators.merge import RUN_KEY
from aerostrata.operators.moments import Moments, moments
from aerostrata.operators.ranks import nearest_rank, rank_values, running_total
from aerostrata.sources.tables import create_small_df
from aerostrata.sources.workspace import checkpoint


def unpivot_metrics(
    silver: DataFrame, id_columns: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot silver to ``id_columns``, ``metric`` and ``value``, keeping null values."""
    return silver.unpivot(list(id_columns), list(metrics), "metric", "value")


def summary_statistics(
    silver: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per metric.

    All statistics are derived from one histogram, so silver is scanned only once.
    """
    value = col("value")
    frequency = col("copies")
    n = F.sum("copies")
    placeholder_rows = [(name, None, 0) for name in metrics]
    histogram = (
        unpivot_metrics(silver, metrics=metrics)
        .groupBy("metric", "value")
        .count()
        .union(
            create_small_df(
                silver.sparkSession,
                placeholder_rows,
                "metric string, value double, count long",
            )
        )
        .withColumn("copies", when(isnull(value), 0).otherwise(col("count")))
    )
    ranked = running_total(histogram, ["metric"], ["value"], "copies")
    means = ranked.groupBy("metric").agg(
        try_divide(F.sum(value * frequency), n).alias("mean")
    )
    sum_of_squares = F.sum(frequency * F.pow(value - col("mean"), 2))
    quantiles = {"min": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1.0}
    return (
        broadcast_or_salted_join(ranked, means, ["metric"], lookup_rows=len(metrics))
        .groupBy("metric")
        .agg(
            n.alias("count"),
            (F.sum("count") - n).alias("null_count"),
            F.max("mean").alias("mean"),
            when(n > 1, snap_to_zero(sqrt(try_divide(sum_of_squares, n - 1)))).alias(
                "std"
            ),
            *(
                nearest_rank(fraction).alias(name)
                for name, fraction in quantiles.items()
            ),
        )
    )


def profile_dataset(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute size, time range, null counts and completeness, excluding the run key columns."""
    columns = silver.drop(*RUN_KEY).columns
    total_nulls = sum(col(f"nulls_{name}") for name in columns)
    total_cells = col("total_records") * len(columns)
    return (
        silver.groupBy(*by)
        .agg(
            count("*").alias("total_records"),
            lit(len(columns)).alias("total_columns"),
            whole_periods(F.min("time"), F.max("time"), DAY)
            .cast("int")
            .alias("date_range_days"),
            *((count("*") - count(name)).alias(f"nulls_{name}") for name in columns),
        )
        .withColumn("total_nulls", total_nulls)
        .withColumn("completeness", (1 - try_divide("total_nulls", total_cells)) * 100)
    )


def correlation_matrix(
    silver: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over rows with no missing metrics."""
    complete = silver.select([col(name).cast("double") for name in metrics]).dropna()
    value_moments, rank_moments = run_concurrently(
        partial(moments, complete, metrics), partial(_rank_moments, complete)
    )
    pearson = value_moments.correlation
    spearman = rank_moments.correlation
    pairs = [
        (a, b, value_moments.count, pearson[i, j], spearman[i, j])
        for (i, a), (j, b) in combinations(enumerate(metrics), 2)
    ]
    schema = "indicator_a string, indicator_b string, count long, pearson double, spearman double"
    return create_small_df(silver.sparkSession, pairs, schema)


def _rank_moments(complete: DataFrame) -> Moments:
    """Compute moments of the column ranks, sorting only distinct values and joining ranks back."""
    metrics = complete.columns
    centred_rank = col("below") + (col("copies") - col("total")) / 2
    ranked = rank_values(unpivot_metrics(complete, metrics=metrics), ["metric"])
    ranks = checkpoint(ranked.withColumn("rank", centred_rank))
    # Safe to collect: fewer than 1,000 values per metric can each exceed 0.1% of the rows.
    hot_values_agg = collect_list(
        when(col("copies") > col("total") / 1000, col("value"))
    )
    for name, distinct_count, hot_values in sorted(
        ranks.groupBy("metric").agg(count("*"), hot_values_agg).collect()
    ):
        lookup = ranks.filter(col("metric") == name).select(
            col("value").alias(name), "rank"
        )
        is_hot = array_contains(
            collection_literal(hot_values, "array<double>"), col(name)
        )
        joined = broadcast_or_salted_join(
            complete, lookup, [name], lookup_rows=distinct_count, hot=is_hot
        )
        complete = joined.drop(name).withColumnRenamed("rank", name)
    return moments(complete, metrics, origin=[0.0] * len(metrics))
