"""Sketch- and sample-based estimates for histories where exact computation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    stddev_samp,
    struct,
    xxhash64,
)

from aerostrata.feeds import METRICS
from aerostrata.functions.bands import WIND_BANDS
from aerostrata.operators.sampling import deterministic_sample
from aerostrata.sources.tables import make_schema

# A KLL sketch of this size has a rank error of at most 0.04% with 99% confidence.
_KLL_SIZE = 8192
# 2**15 HyperLogLog registers give a standard error of 0.6%.
_HLL_BITS = 15

COVERAGE_SKETCHES_SCHEMA = make_schema(
    ds="date", row_count="long", cities="binary", city_hours="binary"
)


def approximate_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of each metric per date and overall (rows with a null ``ds``).

    Each estimate is an observed value with a rank error below 0.1%. The overall percentiles come
    from merging the per-date sketches, so every reading is sketched only once.
    """
    sketches = (
        struct(
            lit(name).alias("metric"),
            count(name).alias("count"),
            kll_sketch_agg_double(col(name).cast("double"), _KLL_SIZE).alias("sketch"),
        )
        for name in METRICS
    )
    merge_aggs = [
        F.sum("count").alias("count"),
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    ]
    partial_sketches = silver.groupBy("ds", _sketch_merge_group()).agg(
        array(*sketches).alias("sketches")
    )
    merged = (
        partial_sketches.select("ds", inline("sketches"))
        .filter(col("count") > 0)
        .groupBy("ds", "metric")
        .agg(*merge_aggs)
        .groupingSets([["ds", "metric"], ["metric"]], "ds", "metric")
        .agg(*merge_aggs)
    )
    values = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    values_by_percentile = map_from_arrays(lit(list(percentiles)), values)
    estimates = merged.select(
        "*", explode(values_by_percentile).alias("percentile", "value")
    )
    return estimates.select("ds", "metric", "percentile", "count", "value")


def build_coverage_sketches(silver: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches for distinct counts, in one row of at most 64 KB per date."""
    partial_sketches = silver.groupBy("ds", _sketch_merge_group()).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("city_name"), _HLL_BITS).alias("cities"),
        hll_sketch_agg(xxhash64("city_name", "time"), _HLL_BITS).alias("city_hours"),
    )
    union_aggs = (hll_union_agg(name).alias(name) for name in ("cities", "city_hours"))
    return partial_sketches.groupBy("ds").agg(
        F.sum("row_count").alias("row_count"), *union_aggs
    )


def estimate_trailing_coverage(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7)
) -> DataFrame:
    """Count rows and estimate distinct cities and city-hours over each date's trailing windows."""
    day_offset = col("age")
    return (
        sketches.withColumn("span_days", explode(lit(list(window_days))))
        .withColumn("age", explode(sequence(lit(0), col("span_days") - 1)))
        .groupBy(date_add("ds", day_offset).alias("ds"), "span_days")
        .agg(
            F.min(day_offset).alias("age"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("cities")).alias("cities"),
            hll_sketch_estimate(hll_union_agg("city_hours")).alias("city_hours"),
        )
        .filter(day_offset == 0)
        .drop("age")
    )


def sampled_wind_effect(
    silver: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Estimate mean PM2.5 and its standard error per wind band from a deterministic sample."""
    readings = silver.select(
        WIND_BANDS.label().alias("wind_category"), "pm2_5"
    ).dropna()
    sample_size = count("*")
    return (
        deterministic_sample(readings, 1 / one_in, seed)
        .groupBy("wind_category")
        .agg(
            sample_size.alias("sampled"),
            (sample_size * one_in).alias("estimated_count"),
            avg("pm2_5").alias("avg_pm2_5"),
            (stddev_samp("pm2_5") / sqrt(sample_size)).alias("std_error"),
        )
    )


def _sketch_merge_group() -> Column:
    """Group every 512 input partitions so no single task merges all sketches of a large date."""
    return shiftright(spark_partition_id(), 9).alias("lane")
