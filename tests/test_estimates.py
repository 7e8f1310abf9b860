"""Tests that sketch- and sample-based estimates stay within their error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd

from aerostrata.feeds import METRICS
from aerostrata.operators.sampling import deterministic_sample
from aerostrata.reports import estimates, queries
from aerostrata.sources.tables import read_history
from tests.support import assert_same_rows, silver_row, run_named_sql, table, values


def read_history_pandas(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/silver_history.parquet")


def assert_ranks_are_close(quantiles: list, history: pd.DataFrame) -> None:
    assert len(quantiles) == (history.ds.nunique() + 1) * len(METRICS) * 4
    for ds, metric, percentile, count, value in quantiles:
        exact = (history if ds is None else history[history.ds == ds])[metric].dropna()
        assert count == len(exact) and (exact == value).any()
        assert (exact < value).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (exact <= value).sum() >= (percentile / 100 - 0.001) * count - 1


def test_quantiles_are_within_rank_error_bounds(spark, data_dir):
    quantiles = queries.approx_summary_quantiles(spark, data_dir).collect()

    assert_ranks_are_close(quantiles, read_history_pandas(data_dir))


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    metric_exprs = (
        f"exp(randn({seed})) AS {name}" for seed, name in enumerate(METRICS)
    )
    history = spark.range(300_000).selectExpr("id % 2 AS ds", *metric_exprs)

    quantiles = estimates.approximate_quantiles(history).collect()

    assert_ranks_are_close(quantiles, history.toArrow().to_pandas())


def test_all_null_metric_has_no_quantiles(spark):
    history = table(spark, "silver_history", [silver_row(ozone=None)])

    quantiles = estimates.approximate_quantiles(history)

    assert set(values(quantiles, "metric")) == set(METRICS) - {"ozone"}


def test_approx_distinct_coverage(spark, data_dir):
    history = read_history_pandas(data_dir)

    coverage = queries.approx_distinct_coverage(spark, data_dir).collect()

    assert len(coverage) == 2 * history.ds.nunique()
    for ds, span_days, row_count, cities, city_hours in coverage:
        rows = history[history.ds.between(ds - timedelta(span_days - 1), ds)]
        assert row_count == len(rows)
        for estimate, key in (
            (cities, ["city_name"]),
            (city_hours, ["city_name", "time"]),
        ):
            exact = len(rows.drop_duplicates(key))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sampled_wind_effect(spark, data_dir):
    history = run_named_sql("labelled_history", data_dir).to_pandas()
    exact_stats = history.groupby("wind_category").pm2_5.agg(["count", "mean", "std"])

    sample_stats = queries.sampled_wind_effect(spark, data_dir).collect()

    assert len(sample_stats) == len(exact_stats)
    for wind_category, sample_size, estimated_count, mean, std_error in sample_stats:
        count, true_mean, stddev = exact_stats.loc[wind_category]
        assert abs(sample_size - 0.05 * count) <= 5 * np.sqrt(0.05 * count) + 5
        assert abs(mean - true_mean) <= 6 * stddev / np.sqrt(sample_size)
        assert estimated_count == 20 * sample_size and std_error > 0


def test_sample_is_independent_of_row_order_and_partitioning(spark, sample):
    history = read_history(spark, sample)

    assert_same_rows(
        *map(estimates.sampled_wind_effect, (history, history.repartition(7)))
    )


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(100_000).selectExpr("1 AS value")

    assert 4_700 < deterministic_sample(duplicates_df, 0.05).count() < 5_300
    assert deterministic_sample(duplicates_df, 1.0).count() == 100_000
