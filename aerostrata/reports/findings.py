"""Headline findings: the effect of rain on PM2.5, weather correlations and peak hours.

Results are grouped by ``group_cols``, such as date or city, or computed overall if it is empty.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    hour,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from aerostrata.functions.bands import has_precipitation
from aerostrata.functions.stats import EPSILON, snap_to_zero, pearson, percent_drop
from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.operators.subtotals import (
    roll_up_subtotals,
    correlation,
    moment_subtotals,
    pair_sums,
    pooled,
)
from aerostrata.sources.workspace import checkpoint

# Maps each correlation's output column name to its indicator pair.
CORRELATIONS = {
    "wind_pm25_correlation": ("wind_speed_10m", "pm2_5"),
    "wind_pm10_correlation": ("wind_speed_10m", "pm10"),
    "temp_pm25_corr": ("temperature_2m", "pm2_5"),
    "temp_ozone_corr": ("temperature_2m", "ozone"),
    "humidity_pm25_corr": ("relative_humidity_2m", "pm2_5"),
    "humidity_ozone_corr": ("relative_humidity_2m", "ozone"),
}
# SQL aggregates over subtotals, from which the rain metrics and correlations are derived.
_SUM_EXPRESSIONS = {
    f"{stat}_{kind}": f"sum({stat}_pm2_5) FILTER (WHERE has_precipitation = {kind == 'wet'})"
    for kind in ("dry", "wet")
    for stat in ("sum", "count")
} | {
    column: aggregate
    for name, pair in CORRELATIONS.items()
    for column, aggregate in pair_sums(name, *pair).items()
}


def rain_improvement(silver: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage drop in PM2.5 during rain for groups with both dry and wet rows."""
    counts = [
        count_if(~has_precipitation()).alias("dry_count"),
        count_if(has_precipitation()).alias("wet_count"),
    ]
    rain_stats = silver.groupBy(*group_cols).agg(*counts, *_rain_columns())
    return rain_stats.filter("dry_count > 0 AND wet_count > 0")


def weather_correlations(
    silver: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlations of wind, temperature and humidity with pollution."""
    return silver.groupBy(*group_cols).agg(
        count("*").alias("count"), *_correlation_columns()
    )


def find_extreme_hours(silver: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Find the hours of day with the ``peak`` and ``lowest`` mean PM2.5, including ties."""
    mean = col("avg_pm2_5")
    group_window = Window.partitionBy(*group_cols)
    kinds = array(
        when(F.max(mean).over(group_window) - mean <= EPSILON, "peak"),
        when(mean - F.min(mean).over(group_window) <= EPSILON, "lowest"),
    )
    return (
        silver.groupBy(*group_cols, hour("time").alias("hour"))
        .agg(avg("pm2_5").alias("avg_pm2_5"))
        .withColumn("kinds", array_compact(kinds))
        .select(*group_cols, explode("kinds").alias("kind"), "hour", mean)
    )


def findings(silver: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute all findings in a single scan, returning one row per group."""
    keys = [
        *group_cols,
        hour("time").alias("hour"),
        has_precipitation().alias("has_precipitation"),
    ]
    return _aggregate_hourly_findings(
        compute_finding_subtotals(silver, keys), group_cols
    )


def compute_finding_subtotals(
    silver: DataFrame,
    keys: Sequence[str | Column],
    extra_indicators: Iterable[str] = (),
) -> DataFrame:
    """Compute the subtotals required by the findings, plus those for any ``extra_indicators``."""
    return moment_subtotals(silver, keys, CORRELATIONS.values(), extra_indicators)


def compute_findings(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the findings from the output of ``compute_finding_subtotals``.

    The subtotals must be grouped by at least ``hour`` and ``has_precipitation``.
    """
    return _aggregate_hourly_findings(
        roll_up_subtotals(totals, [*group_cols, "hour", "has_precipitation", "gaps"]),
        group_cols,
    )


def _aggregate_hourly_findings(
    totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    def get_extreme_hours(extreme_fn: Callable[[Column], Column]) -> Column:
        tied = F.filter(
            means, lambda x: F.abs(x["mean"] - extreme_fn(means["mean"])) <= EPSILON
        )
        return sort_array(tied["hour"])

    means = col("means")
    hour_window = Window.partitionBy(*group_cols, "hour")
    mean = try_divide(
        F.sum("sum_pm2_5").over(hour_window), F.sum("count_pm2_5").over(hour_window)
    )
    finding_exprs = _finding_columns(col)
    return (
        totals.withColumn("mean", mean)
        .groupBy(*group_cols)
        .agg(collect_set(struct("hour", "mean")).alias("means"), *_sum_columns())
        .select(
            *group_cols,
            *(expr.alias(name) for name, expr in finding_exprs.items()),
            get_extreme_hours(array_max).alias("peak_hours"),
            get_extreme_hours(array_min).alias("lowest_hours"),
        )
    )


def estimate_jackknife_errors(silver: DataFrame) -> DataFrame:
    """Return the jackknife standard error and the most influential city per date and finding.

    Silver is scanned once and aggregated to sums per date and city, so the leave-one-city-out
    totals can be derived by subtraction.
    """
    key_cols = ["ds", "finding"]
    value = col("value")
    estimate = col("estimate")
    replicates = checkpoint(_leave_one_city_out(silver))
    deviation = F.abs(value - estimate)
    n = count("*")
    is_defined = (n >= 2) & (count(value) == n) & (count(estimate) == n)
    error_stats = replicates.groupBy(key_cols).agg(
        n.alias("cities"),
        when(is_defined, snap_to_zero(sqrt((n - 1) * var_pop(value)))).alias(
            "std_error"
        ),
        when(is_defined, F.max(deviation)).alias("farthest"),
    )
    most_influential = F.min(
        when(col("farthest") - deviation <= EPSILON, struct("city_name", value))
    )
    return (
        broadcast_or_salted_join(replicates, checkpoint(error_stats), key_cols)
        .groupBy(key_cols)
        .agg(
            *(F.max(name).alias(name) for name in ("estimate", "cities", "std_error")),
            most_influential["city_name"].alias("swaying_city"),
            most_influential["value"].alias("without_city"),
        )
    )


def _leave_one_city_out(silver: DataFrame) -> DataFrame:
    """Return the full ``estimate`` and the leave-one-out ``value`` per date, city and finding."""

    def get_date_total(name: str) -> Column:
        return col(f"all_{name}")

    def get_next_extreme(name: str) -> Column:
        """Return the min or max after excluding one city with that value; unchanged on ties."""
        is_extreme = col(name) == get_date_total(name)
        extreme_fn = F.min if name.startswith("min") else F.max
        next_extreme = extreme_fn(when(~is_extreme, col(name)))
        return when(count_if(is_extreme) > 1, extreme_fn(name)).otherwise(next_extreme)

    def get_total_excluding_city(name: str) -> Column:
        if name not in min_max_cols:
            return get_date_total(name) - zeroifnull(name)
        is_extreme = col(name) == get_date_total(name)
        return when(is_extreme, col(f"next_{name}")).otherwise(get_date_total(name))

    min_max_cols = [
        name for name in _SUM_EXPRESSIONS if name.startswith(("min", "max"))
    ]
    totals = compute_finding_subtotals(
        silver, ["ds", "city_name", has_precipitation().alias("has_precipitation")]
    )
    city_totals = checkpoint(totals.groupBy("ds", "city_name").agg(*_sum_columns()))
    date_totals = checkpoint(
        city_totals.groupBy("ds").agg(
            *(pooled(column).alias(f"all_{column}") for column in _SUM_EXPRESSIONS)
        )
    )
    city_totals = broadcast_or_salted_join(city_totals, date_totals, ["ds"])
    next_extreme_aggs = (
        get_next_extreme(name).alias(f"next_{name}") for name in min_max_cols
    )
    city_totals = broadcast_or_salted_join(
        city_totals,
        checkpoint(city_totals.groupBy("ds").agg(*next_extreme_aggs)),
        ["ds"],
    )
    estimates = _finding_columns(get_date_total)
    values = _finding_columns(col)
    finding_names = ("pm25_improvement", *CORRELATIONS)
    finding_structs = array(
        *(struct(lit(name), estimates[name], values[name]) for name in finding_names)
    )
    leave_one_out_totals = city_totals.withColumns(
        {name: get_total_excluding_city(name) for name in _SUM_EXPRESSIONS}
    )
    return leave_one_out_totals.select(
        "ds", "city_name", inline(finding_structs).alias("finding", "estimate", "value")
    )


def _sum_columns() -> list[Column]:
    return [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in _SUM_EXPRESSIONS.items()
    ]


def _finding_columns(get_total: Callable[[str], Column]) -> dict[str, Column]:
    dry_mean, wet_mean = (
        try_divide(get_total(f"sum_{kind}"), get_total(f"count_{kind}"))
        for kind in ("dry", "wet")
    )
    rain_exprs = {
        "dry_pm2_5": dry_mean,
        "wet_pm2_5": wet_mean,
        "pm25_improvement": percent_drop(dry_mean, wet_mean),
    }
    return rain_exprs | {name: correlation(name, get_total) for name in CORRELATIONS}


def _rain_columns() -> list[Column]:
    dry_mean = avg(when(~has_precipitation(), col("pm2_5")))
    wet_mean = avg(when(has_precipitation(), col("pm2_5")))
    improvement = percent_drop(dry_mean, wet_mean)
    return [
        dry_mean.alias("dry_pm2_5"),
        wet_mean.alias("wet_pm2_5"),
        improvement.alias("pm25_improvement"),
    ]


def _correlation_columns() -> list[Column]:
    return [pearson(*pair).alias(name) for name, pair in CORRELATIONS.items()]
