"""Audits of rows dropped, duplicated or revised by the silver merge and the hourly reruns.

Each audit is a chain of progressively coarser aggregations. Heavily duplicated rows are partially
aggregated before the shuffle, and no group is ever collected into a list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    when,
)

from aerostrata.functions.clock import HOUR, parse_feed_time
from aerostrata.operators.joins import (
    is_hot_key,
    broadcast_or_salted_join,
    estimate_num_partitions,
)
from aerostrata.operators.latest import CITY_HOUR_KEY
from aerostrata.operators.merge import DOCUMENT_KEY, RUN_HOUR_KEY
from aerostrata.operators.timeline import Timeline
from aerostrata.sources.workspace import checkpoint


def audit_join_loss(weather: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Count matched, dropped and fanned-out rows per date and city without running the merge."""

    def tag_source(df: DataFrame, is_weather: bool) -> DataFrame:
        time = parse_feed_time(col("time")).alias("time")
        return df.select(*DOCUMENT_KEY, time, lit(is_weather).alias("is_weather"))

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    weather_count = col("in_weather")
    air_count = col("in_air")
    is_valid = isnotnull("time")
    joined_count = weather_count * air_count
    return (
        tag_source(weather, True)
        .unionByName(tag_source(air_quality, False))
        .groupBy(RUN_HOUR_KEY)
        .agg(
            count_if("is_weather").alias("in_weather"),
            count_if(~col("is_weather")).alias("in_air"),
        )
        .groupBy("ds", "city_name")
        .agg(
            F.sum(weather_count).alias("weather_rows"),
            F.sum(air_count).alias("air_rows"),
            sum_if(weather_count + air_count, ~is_valid).alias("bad_time_rows"),
            sum_if(weather_count, is_valid & (air_count == 0)).alias(
                "weather_unmatched"
            ),
            sum_if(air_count, is_valid & (weather_count == 0)).alias("air_unmatched"),
            count_if(is_valid & (joined_count > 0)).alias("matched_keys"),
            sum_if(joined_count, is_valid).alias("merged_rows"),
            count_if(is_valid & (joined_count > 1)).alias("multiplied_keys"),
        )
    )


def audit_rerun_inflation(silver: DataFrame) -> DataFrame:
    """Measure how much reruns and duplicates inflate row counts and bias mean PM2.5 per date."""
    run_hour_stats = (
        silver.distinct()
        .groupBy(RUN_HOUR_KEY)
        .agg(count("*").alias("variants"), F.max("pm2_5").alias("pm2_5"))
    )
    city_hour_stats = run_hour_stats.groupBy("ds", "city_name", "time").agg(
        F.sum("variants").alias("distinct_rows"),
        count_if(col("variants") > 1).alias("conflicting_keys"),
        max_by("pm2_5", "run_at").alias("pm2_5"),
    )
    deduplicated_stats = city_hour_stats.groupBy("ds").agg(
        F.sum("distinct_rows").alias("distinct_rows"),
        count("*").alias("city_hours"),
        F.sum("conflicting_keys").alias("conflicting_keys"),
        avg("pm2_5").alias("avg_pm2_5_once"),
    )
    raw_stats = silver.groupBy("ds").agg(
        count("*").alias("row_count"),
        count_distinct("run_at").alias("runs"),
        avg("pm2_5").alias("avg_pm2_5_all"),
    )
    return raw_stats.join(deduplicated_stats, "ds").select(
        "ds",
        "row_count",
        "runs",
        "distinct_rows",
        "city_hours",
        "conflicting_keys",
        (col("row_count") / col("city_hours")).alias("inflation"),
        "avg_pm2_5_all",
        "avg_pm2_5_once",
    )


def run_to_run_changes(bronze: DataFrame) -> DataFrame:
    """Count each run's added, dropped, revised and unchanged hours since the city's previous run.

    The grouping key is nearly unique, so map-side aggregation would only waste memory. Rows are
    instead repartitioned by city and hour, with the partition count scaled to the table size.
    Only hot keys, which have too many rows for one task, rely on map-side aggregation.
    """
    readings = bronze.filter(isnotnull("time")).drop("ds")
    city_run_key = ["city_name", "run_at"]
    run_pairs = (
        Timeline(["city_name"], "run_at", block=HOUR)
        .stretches(readings.select(city_run_key).distinct(), hit=lit(True))
        .withColumn(
            "run_at", explode(array_compact(array("last_before", "next_after")))
        )
    )
    # A row is compared twice: as the new side in its own run, and as the old side in the next.
    run_pair_key = ["city_name", "next_after", "last_before"]
    is_new = col("run_at") == col("next_after")
    in_new = col("in_new")
    in_old = col("in_old")
    differs = col("differs")

    def compare_hours(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*run_pair_key, *readings.drop(*city_run_key).columns)
            .agg(F.max(is_new).alias("in_new"), F.max(~is_new).alias("in_old"))
            .groupBy(*run_pair_key, "time")
            .agg(
                F.max(in_new).alias("in_new"),
                F.max(in_old).alias("in_old"),
                F.max(in_new != in_old).alias("differs"),
            )
        )

    joined = broadcast_or_salted_join(readings, checkpoint(run_pairs), city_run_key)
    is_hot = is_hot_key(readings, CITY_HOUR_KEY)
    num_partitions = max(
        estimate_num_partitions(2 * readings.count()),
        readings.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        compare_hours(
            joined.filter(~is_hot).repartition(num_partitions, *CITY_HOUR_KEY)
        )
        .unionByName(compare_hours(joined.filter(is_hot)))
        .groupBy(run_pair_key)
        .agg(
            count_if(~in_old).alias("added"),
            count_if(~in_new).alias("dropped"),
            count_if(in_new & in_old & differs).alias("revised"),
            count_if(~differs).alias("unchanged"),
        )
        .withColumnsRenamed({"next_after": "run_at", "last_before": "previous_run_at"})
    )
