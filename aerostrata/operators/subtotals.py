"""Two-stage means and correlations: pre-aggregate at a fine grain, then roll up as needed."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, try_divide, when

from aerostrata.functions.stats import snap_to_zero


def mean_names(*indicators: str, **aliases: str) -> dict[str, str]:
    """Map mean column names to their indicators; the default name is ``avg_<indicator>``."""
    return {f"avg_{indicator}": indicator for indicator in indicators} | aliases


def subtotals(
    df: DataFrame,
    keys: Sequence[str],
    indicators: Iterable[str],
    extra_aggs: Iterable[Column] = (),
) -> DataFrame:
    """Compute each group's row count (``rows``) and a ``sum_`` and ``count_`` per indicator."""
    aggs = [count("*").alias("rows")]
    for name in indicators:
        aggs.append(F.sum(col(name).cast("double")).alias(f"sum_{name}"))
        aggs.append(count(name).alias(f"count_{name}"))
    return df.groupBy(*keys).agg(*aggs, *extra_aggs)


def moment_subtotals(
    df: DataFrame,
    keys: Sequence[str | Column],
    pairs: Collection[tuple[str, str]],
    extra_indicators: Iterable[str] = (),
) -> DataFrame:
    """Compute ``subtotals`` of ``pairs`` and ``extra_indicators`` for use with ``pair_sums``.

    Rows are also grouped by ``gaps``, a null bitmask of the paired indicators. Each group is then
    fully included in or excluded from a pair, so all pairs share one set of sums per indicator.
    """
    paired_cols = list(dict.fromkeys(chain(*pairs)))
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(paired_cols)
    )
    products = [*pairs, *zip(paired_cols, paired_cols)]
    extra_aggs = [f"sum(double({a}) * {b}) AS sum_{a}_by_{b}" for a, b in products]
    extra_aggs += [
        f"{agg}(double({name})) AS {agg}_{name}"
        for name in paired_cols
        for agg in ("min", "max")
    ]
    indicators = dict.fromkeys([*paired_cols, *extra_indicators])
    return subtotals(
        df, [*keys, expr(null_mask).alias("gaps")], indicators, map(expr, extra_aggs)
    )


def pair_sums(name: str, x_col: str, y_col: str) -> dict[str, str]:
    """Build SQL aggregates over ``moment_subtotals`` for rows where both columns are non-null."""
    x, y = x_col, y_col
    terms = {
        "x": x,
        "y": y,
        "xx": f"{x}_by_{x}",
        "yy": f"{y}_by_{y}",
        "xy": f"{x}_by_{y}",
    }
    sums = {f"sum_{term}": f"sum(sum_{value})" for term, value in terms.items()}
    bounds = {
        f"{agg}_{term}": f"{agg}({agg}_{terms[term]})"
        for agg in ("min", "max")
        for term in "xy"
    }
    return {
        f"{stat}_{name}": f"{aggregate} FILTER (WHERE count_{x} > 0 AND count_{y} > 0)"
        for stat, aggregate in ({"count": "sum(rows)"} | sums | bounds).items()
    }


def pooled(subtotal: str) -> Column:
    """Roll up a subtotal column with min or max if its name has that prefix, otherwise with sum."""
    return {"min": F.min, "max": F.max}.get(subtotal[:3], F.sum)(subtotal)


def roll_up_subtotals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up subtotals to a subset of their grouping keys."""
    names = [
        name
        for name in totals.columns
        if name.startswith(("sum_", "count_", "min_", "max_"))
    ]
    return (
        totals.groupBy(*keys)
        .agg(*map(pooled, ["rows", *names]))
        .toDF(*keys, "rows", *names)
    )


def correlation(name: str, get_total: Callable[[str], Column]) -> Column:
    """Compute Pearson's correlation from ``pair_sums`` totals; null if a column is constant."""

    def get_stat(stat: str) -> Column:
        return get_total(f"{stat}_{name}")

    def centred_sum(a: str, b: str) -> Column:
        return get_stat(f"sum_{a}{b}") - try_divide(
            get_stat(f"sum_{a}") * get_stat(f"sum_{b}"), get_stat("count")
        )

    denominator_sq = centred_sum("x", "x") * centred_sum("y", "y")
    has_variance = (
        (get_stat("min_x") < get_stat("max_x"))
        & (get_stat("min_y") < get_stat("max_y"))
        & (denominator_sq > 0)
    )
    return when(
        has_variance,
        snap_to_zero(try_divide(centred_sum("x", "y"), sqrt(denominator_sq))),
    )


def pooled_means(means: Mapping[str, str]) -> list[Column]:
    """Aggregate ``subtotals`` into means of the underlying rows; null if there are no values."""
    return [
        try_divide(F.sum(f"sum_{indicator}"), F.sum(f"count_{indicator}")).alias(name)
        for name, indicator in means.items()
    ]
