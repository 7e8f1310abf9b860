"""Test the models against dense reference solutions, holdout data and synthetic ground truth."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from aerostrata.feeds import METRICS, POLLUTANTS
from aerostrata.models import (
    anomalies,
    apportionment,
    cities,
    linear,
    prediction,
    queries,
)
from aerostrata.sources.tables import read_history
from tests.support import assert_same_rows, at, silver_row, run_named_sql, table, values

CUTOFF = date(2025, 4, 5)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def least_squares(hours: pd.DataFrame, predictors: list[str], target: str):
    design = np.column_stack([np.ones(len(hours)), hours[predictors]])
    coefficients = np.linalg.lstsq(design, hours[target])[0]
    return design, coefficients, hours[target] - design @ coefficients


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def test_weather_regression_matches_least_squares(spark, data_dir):
    predictors = list(linear.WEATHER_PREDICTORS)
    hours = (
        run_named_sql("city_hours", data_dir)
        .to_pandas()
        .dropna(subset=[*predictors, "pm2_5"])
    )
    design, coefficients, residuals = least_squares(hours, predictors, "pm2_5")
    variances = (
        np.diag(np.linalg.inv(design.T @ design))
        * (residuals**2).sum()
        / (len(hours) - 5)
    )

    fit = to_pandas(queries.pm25_weather_regression(spark, data_dir))

    assert list(fit.term) == ["intercept", *predictors] and set(fit.hours) == {
        len(hours)
    }
    np.testing.assert_allclose(fit.coefficient, coefficients)
    np.testing.assert_allclose(fit.std_error, np.sqrt(variances))
    np.testing.assert_allclose(fit.r_squared, 1 - residuals.var() / hours.pm2_5.var())


def test_ozone_models_match_least_squares(spark, data_dir):
    predictors = ["temperature_2m", "relative_humidity_2m"]
    hours = (
        run_named_sql("city_hours", data_dir)
        .to_pandas()
        .dropna(subset=[*predictors, "ozone"])
    )
    by_city = {
        city: rows for city, rows in hours.groupby("city_name") if len(rows) >= 48
    }

    models = queries.city_ozone_models(spark, data_dir).collect()

    assert sorted(model.city_name for model in models) == sorted(by_city)
    for city, count, *fit in models:
        design, coefficients, residuals = least_squares(
            by_city[city], predictors, "ozone"
        )
        is_full_rank = np.linalg.matrix_rank(design) == 3
        assert count == len(design)
        expected = (
            [*coefficients, residuals.std(ddof=0)] if is_full_rank else [None] * 4
        )
        assert fit == pytest.approx(expected)


def test_collinear_predictors_have_no_unique_fit(spark):
    rng = np.random.default_rng(0)
    rows = [
        silver_row(hour=hour, **dict(zip(METRICS, rng.integers(99, size=9).tolist())))
        for hour in range(60)
    ]
    rows = [
        row | {"temperature_2m": 0.1 * row["relative_humidity_2m"] - 3} for row in rows
    ]
    silver_df = table(spark, "silver_history", rows)

    assert linear.weather_regression(silver_df).isEmpty()
    assert linear.city_ozone_models(silver_df).first() == (
        "Alba",
        60,
        None,
        None,
        None,
        None,
    )
    assert linear.principal_components(
        silver_df.withColumn("ozone", lit(0.1))
    ).isEmpty()


def test_predictor_constant_in_latest_run_has_no_unique_fit(spark):
    rng = np.random.default_rng(0)
    rows = [
        silver_row(
            hour=hour, **dict(zip(METRICS, rng.integers(1, 99, size=9).tolist()))
        )
        for hour in range(60)
    ]
    revised = [row | {"run_at": at(23), "precipitation": 0.1} for row in rows]

    assert linear.weather_regression(table(spark, "silver_history", rows)).count() == 5
    assert linear.weather_regression(
        table(spark, "silver_history", rows + revised)
    ).isEmpty()


def test_principal_components_match_svd(spark, data_dir):
    readings = pd.read_parquet(f"{data_dir}/silver_history.parquet")[
        list(METRICS)
    ].dropna()
    standardised = (readings - readings.mean()) / readings.std(ddof=0)
    _, singular_values, vt = np.linalg.svd(standardised, full_matrices=False)

    components = to_pandas(queries.indicator_principal_components(spark, data_dir))

    assert len(components) == 27
    for k, component in components.groupby("component"):
        loadings = vt[k - 1]
        variance_ratio = singular_values[k - 1] ** 2 / readings.size
        np.testing.assert_allclose(
            component.loading, loadings * np.sign(max(loadings, key=abs))
        )
        np.testing.assert_allclose(component.explained_share, variance_ratio)


def test_each_city_is_assigned_to_nearest_centroid(spark, data_dir):
    history = pd.read_parquet(f"{data_dir}/silver_history.parquet")
    means = history.groupby("city_name")[list(cities.CLIMATE_FEATURES)].mean().dropna()
    profiles = (means - means.mean()) / means.std(ddof=0)

    clusters_df = queries.city_climate_clusters(spark, data_dir)

    result = to_pandas(clusters_df).set_index("city_name").sort_index()
    centroids = profiles.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.index) == list(means.index) and len(centroids) == 4
    assert all(
        name == members.index.min() for name, members in result.groupby("cluster")
    )
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-6)
    np.testing.assert_allclose(result.avg_pm2_5, means.pm2_5)
    repartitioned_df = read_history(spark, data_dir).repartition(5)
    assert_same_rows(cities.climate_clusters(repartitioned_df), clusters_df)


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    row_counts = {"A": 1, "B": 3, "C": 7}
    rows = [
        silver_row(city, ozone=0.1)
        for city, count in row_counts.items()
        for _ in range(count)
    ]
    rows.append(silver_row("D", ozone=0.1, pm2_5=9))

    clusters_df = cities.climate_clusters(table(spark, "silver_history", rows))

    assert values(clusters_df, "cluster") == ["A", "A", "A", "D"]


def test_city_effects_match_least_squares(spark, data_dir):
    daily = run_named_sql("daily_pm2_5", data_dir).to_pandas()
    city_effect = daily.groupby("city_name").avg_pm2_5.transform("mean")
    for _ in range(500):
        day_effect = (
            (daily.avg_pm2_5 - city_effect).groupby(daily.day).transform("mean")
        )
        city_effect = (
            (daily.avg_pm2_5 - day_effect).groupby(daily.city_name).transform("mean")
        )

    result = to_pandas(queries.city_and_day_effects(spark, data_dir)).sort_values(
        "city_name"
    )

    np.testing.assert_allclose(
        result.adjusted_pm2_5, city_effect.groupby(daily.city_name).first()
    )


def test_city_effects_are_recovered_for_chained_and_disconnected_cities(spark):
    day_effects = [-4, 1, -1, 3, -3, 4]
    rows = [
        silver_row(
            f"link {city_index}", 24 * day, pm2_5=10 * city_index + day_effects[day]
        )
        for city_index in range(5)
        for day in (city_index, city_index + 1)
    ]
    rows += [silver_row("remote", 24 * day, pm2_5=day) for day in (100, 102)]

    result_df = cities.city_and_day_effects(table(spark, "silver_history", rows))

    assert values(result_df, "adjusted_pm2_5") == pytest.approx(
        [0, 10, 20, 30, 40, 101], abs=1e-9
    )


def test_saved_model_predicts_exceedance_from_weather_only(spark, sample, tmp_path):
    history_df = read_history(spark, sample)

    scored_df = prediction.exceedance_probabilities(
        history_df, CUTOFF, str(tmp_path / "model")
    )

    holdout = to_pandas(scored_df)
    assert area_under_curve(holdout.probability, holdout.exceeded) > 0.8
    is_train = col("time").cast("date") < CUTOFF
    masked_df = history_df.withColumns(
        {name: when(is_train, col(name)) for name in POLLUTANTS}
    )
    prediction.exceedance_probabilities(masked_df, CUTOFF, str(tmp_path / "blind"))
    model = prediction.HourlyModel.load(spark, str(tmp_path / "blind"))
    rescored_df = model.score(
        prediction.hourly_features(masked_df, prediction.weather_features())
    )
    rescored_df = rescored_df.select(
        "city_name", "time", vector_to_array("probability")[1].alias("again")
    )
    joined = holdout.merge(to_pandas(rescored_df), how="left")
    np.testing.assert_allclose(joined.again, joined.probability, atol=1e-5)


def test_next_day_forecast_beats_persistence_baseline_without_leakage(
    spark, sample, tmp_path
):
    history_df = read_history(spark, sample)
    is_cutoff_day = col("time").cast("date") == CUTOFF
    perturbed_df = history_df.withColumn(
        "pm2_5", col("pm2_5") + when(is_cutoff_day, 99).otherwise(0)
    )

    forecast_df = prediction.next_day_forecast(
        history_df, CUTOFF, str(tmp_path / "model")
    )
    perturbed_forecast_df = prediction.next_day_forecast(
        perturbed_df, CUTOFF, str(tmp_path / "other")
    )

    result = to_pandas(forecast_df)
    mae = result[["predicted", "day_before"]].sub(result.actual, axis=0).abs().mean()
    assert mae.predicted < 0.7 * mae.day_before
    assert_same_rows(
        *(
            df.where(is_cutoff_day).drop("actual")
            for df in (forecast_df, perturbed_forecast_df)
        )
    )


@pytest.mark.parametrize("days_to_learn_from", [0, 2])
def test_predictions_handle_unseen_cities_and_minimal_training_data(
    spark, tmp_path, days_to_learn_from
):
    rows = [silver_row(hour=hour, wind_speed_10m=None) for hour in range(0, 72, 12)]
    rows += [
        silver_row("New", hour, **dict.fromkeys(METRICS) | {"pm2_5": -3})
        for hour in (48, 72)
    ]
    silver_df = table(spark, "silver_history", rows)
    cutoff = at(24 * days_to_learn_from).date()

    exceedance = to_pandas(
        prediction.exceedance_probabilities(silver_df, cutoff, str(tmp_path / "a"))
    )
    forecast = to_pandas(
        prediction.next_day_forecast(silver_df, cutoff, str(tmp_path / "b"))
    )

    assert exceedance.probability.between(0, 1).all() and "New" in set(
        exceedance.city_name
    )
    assert forecast.predicted.between(0, 1).all() and "New" in set(forecast.city_name)


def test_models_are_saved_with_empty_training_set(spark, tmp_path):
    rows = [silver_row(hour=0, pm2_5=12.5), silver_row(hour=24, pm2_5=40.0)]
    silver_df = table(spark, "silver_history", rows)
    cutoff = at(0).date()
    paths = [str(tmp_path / name) for name in ("odds", "forecast")]

    prediction.exceedance_probabilities(silver_df, cutoff, paths[0])
    forecast_df = prediction.next_day_forecast(silver_df, cutoff, paths[1])

    features_df = prediction.hourly_features(
        silver_df, prediction.next_day_features()
    ).where("pm2_5 = 40")
    exceedance_row, forecast_row = (
        prediction.HourlyModel.load(spark, path).score(features_df).first()
        for path in paths
    )
    assert list(exceedance_row.probability) == [0.5, 0.5]
    assert (
        np.expm1(forecast_row.prediction)
        == pytest.approx(12.5)
        == forecast_df.first().predicted
    )


def test_predictions_cover_exactly_the_holdout_hours(spark, awkward):
    cutoff = pd.read_parquet(f"{awkward}/silver_history.parquet").ds.max() - timedelta(
        4
    )
    hours = run_named_sql("pm2_5_hours", awkward).to_pandas()
    holdout = hours[hours.time.dt.date >= cutoff]
    lagged = hours.assign(time=hours.time + timedelta(1)).rename(
        columns={"pm2_5": "day_before"}
    )

    exceedance_df = queries.pm25_exceedance_classifier(spark, awkward).dropna()
    forecast_df = queries.pm25_next_day_forecast(spark, awkward).dropna()

    expected = zip(holdout.city_name, holdout.time, holdout.pm2_5 > 25)
    assert values(exceedance_df, "city_name", "time", "exceeded") == sorted(expected)
    expected = holdout.merge(lagged).itertuples(index=False)
    assert values(forecast_df, "city_name", "time", "actual", "day_before") == sorted(
        expected
    )


def test_injected_in_range_faults_get_high_anomaly_scores(spark, sample):
    # Inject synthetic faults into 1% of hours: swap PM10 and PM2.5, or triple the ozone.
    hash_bucket = pmod(xxhash64("city_name", "time"), lit(200))
    faulty_df = read_history(spark, sample).withColumns(
        {
            "pm10": when(hash_bucket == 0, col("pm2_5")).otherwise(col("pm10")),
            "pm2_5": when(hash_bucket == 0, col("pm10")).otherwise(col("pm2_5")),
            "ozone": col("ozone") * when(hash_bucket == 1, 3).otherwise(1),
        }
    )

    scored = to_pandas(
        anomalies.score_hourly_anomalies(faulty_df).withColumn("lot", hash_bucket)
    )

    assert area_under_curve(scored.score, scored.lot <= 1) > 0.95
    assert scored[scored.lot > 1].unusual.mean() < 0.02
    assert (scored[scored.lot == 1].suspect == "ozone").mean() > 0.9


def test_every_hour_is_scored_despite_missing_values(spark, awkward):
    scored = to_pandas(queries.unusual_hour_scores(spark, awkward))

    assert len(scored) == run_named_sql("city_hours", awkward).num_rows
    assert np.isfinite(scored.score).all() and scored.indicators.min() == 0


def test_apportionment_recovers_synthetic_sources(spark):
    rng = np.random.default_rng(1)
    profiles = np.array(
        [[2, 1, 90, 20, 0], [12, 1, 70, 2, 0], [1, 9, 0, 0, 0], [1, 1, 60, 0, 50]]
    )
    strengths = rng.gamma(0.7, size=(400, 4))
    rows = [
        silver_row(f"{city:03}", **dict(zip(POLLUTANTS, [fine + coarse, fine, *gases])))
        for city, (fine, coarse, *gases) in enumerate(strengths @ profiles)
    ]

    result = to_pandas(
        apportionment.source_contributions(table(spark, "silver_history", rows))
    )

    assert result.misfit.median() < 0.02
    for index, (source, marker) in enumerate(apportionment.MARKERS.items()):
        contributions = result[result.source == source].sort_values("city_name")[marker]
        assert np.corrcoef(contributions, strengths[:, index])[0, 1] > 0.95


def test_source_profiles_are_saved_and_shares_are_stable_at_tighter_tolerance(
    spark, sample, tmp_path
):
    history_df = spark.read.parquet(f"{sample}/silver_history.parquet")
    profiles_dir = f"{tmp_path}/profiles"

    default_df = apportionment.source_contributions(history_df, profiles_dir)
    tighter_df = apportionment.source_contributions(history_df, tolerance=1e-10)

    default, tighter = (
        to_pandas(df).set_index(["city_name", "day", "source"])
        for df in (default_df, tighter_df)
    )
    assert (default.share - tighter.share).abs().max() < 1e-4
    assert values(spark.read.parquet(profiles_dir), "source") == sorted(
        apportionment.MARKERS
    )


def test_fit_profiles_raises_on_non_convergence():
    daily_values = np.random.default_rng(1).random((20, 5))

    with pytest.raises(ArithmeticError):
        apportionment.fit_profiles(
            lambda profiles: apportionment.day_moments(daily_values, profiles),
            tolerance=-1,
        )


def test_source_shares_sum_to_one_and_contributions_are_non_negative(spark, data_dir):
    result = to_pandas(queries.pollution_source_profiles(spark, data_dir))

    share_totals = result.groupby(["city_name", "day"]).share.sum()
    assert (result[["share", "misfit", *apportionment.SPECIES]] >= 0).all(axis=None)
    np.testing.assert_allclose(share_totals[share_totals > 0], 1, atol=1e-5)
