"""Models that predict PM2.5 from the weather, for hours missing from the air-quality feed.

Both models are trained only on hours before a cutoff date and score the hours on or after it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    expm1,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    sin,
    try_divide,
    zeroifnull,
)

from aerostrata.feeds import POLLUTED_PM2_5
from aerostrata.functions.bands import has_precipitation
from aerostrata.functions.clock import DAY, HOUR, forecast_day
from aerostrata.functions.stats import log_scale
from aerostrata.models.linear import WEATHER_PREDICTORS
from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.operators.latest import CITY_HOUR_KEY, city_hours
from aerostrata.operators.timeline import CITY_TIMELINE, ZERO_DURATION
from aerostrata.sources.tables import create_empty_df, make_schema
from aerostrata.sources.workspace import checkpoint

# Per-city baseline features, which let a model separate persistent pollution from daily variation.
_CITY_FEATURES = ("log_pm2_5", "log_wind", "temperature_2m")
# City features are shrunk towards the network-wide mean, with a prior weight of this many hours.
_PRIOR_HOURS = 24


@dataclass(frozen=True)
class HourlyModel:
    """A fitted MLlib pipeline for scoring city-hours, with its per-city feature table."""

    stages: PipelineModel
    city_traits: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        estimator: Estimator,
        path: str,
    ) -> HourlyModel:
        """Train on rows that have the estimator's label and save the model to a new path.

        Missing features are mean-imputed, and unseen cities default to the network-wide mean.
        """
        mean_exprs = (
            zeroifnull(avg(name)).alias(name) for name in {*features, *_CITY_FEATURES}
        )
        means = train_df.agg(*mean_exprs).first().asDict()
        city_features = {
            f"city_{name}": F.sum(col(name) - means[name])
            / (count(name) + _PRIOR_HOURS)
            for name in _CITY_FEATURES
        }
        city_df = (
            train_df.groupBy("city_name")
            .agg(*city_features.values())
            .toDF("city_name", *city_features)
        )
        city_df.write.parquet(f"{path}/city_traits")
        saved_city_df = train_df.sparkSession.read.schema(city_df.schema).parquet(
            f"{path}/city_traits"
        )

        defaults = {name: means.get(name, 0.0) for name in [*features, *city_features]}
        impute_exprs = (
            f"coalesce({name}, {value!r}D) AS x_{name}"
            for name, value in defaults.items()
        )
        preprocessing = [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[f"x_{name}" for name in defaults], outputCol="features"
            ),
        ]
        fitted_model = estimator.fit(
            cls(PipelineModel(preprocessing), saved_city_df).score(train_df)
        )
        stages = PipelineModel([*preprocessing, fitted_model])
        stages.save(f"{path}/stages")
        return cls(stages, saved_city_df)

    @classmethod
    def untrained(
        cls, spark: SparkSession, stages: list[Transformer], path: str
    ) -> HourlyModel:
        """Save a fixed fallback model without city features, for when there is no training data."""
        create_empty_df(spark, make_schema(city_name="string")).write.parquet(
            f"{path}/city_traits"
        )
        PipelineModel(stages).save(f"{path}/stages")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HourlyModel:
        """Load a model saved by ``fit`` or ``untrained``."""
        return cls(
            PipelineModel.load(f"{path}/stages"),
            spark.read.parquet(f"{path}/city_traits"),
        )

    def score(self, hourly_df: DataFrame) -> DataFrame:
        """Add the model's output columns to rows produced by ``hourly_features``."""
        enriched_df = broadcast_or_salted_join(
            hourly_df, self.city_traits, ["city_name"], "left"
        )
        return self.stages.transform(enriched_df)


def weather_features() -> dict[str, Column]:
    """Build cyclical time-of-day features and current and trailing weather features."""
    angle = hour("time") * (2 * math.pi / 24)
    features = {name: col(name) for name in ("temperature_2m", "relative_humidity_2m")}
    for name in ("log_wind", "wet"):
        features[name] = col(name)
        for hours in (6, 24):
            features[f"{name}_{hours}h"] = _rolling_mean(name, hours * HOUR)
    for cycles in (1, 2):
        features |= {
            f"sin_{cycles}": sin(cycles * angle),
            f"cos_{cycles}": cos(cycles * angle),
        }
    return features


def next_day_features() -> dict[str, Column]:
    """Build the weather features plus pollution and weather features lagged by one day."""
    lag_window = CITY_TIMELINE.between(-DAY, -DAY)
    features = weather_features() | {
        "log_pm2_5_same_hour": F.max("log_pm2_5").over(lag_window)
    }
    for name in ("log_pm2_5", "log_wind", "wet"):
        features[f"{name}_day_before"] = _rolling_mean(name, DAY, lag=DAY)
    return features


def hourly_features(silver_df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Return one row per city-hour with its nullable ``pm2_5`` and the given features."""
    hourly_df = city_hours(silver_df, [*WEATHER_PREDICTORS, "pm2_5"]).withColumns(
        {
            "log_pm2_5": log_scale("pm2_5"),
            "log_wind": log_scale("wind_speed_10m"),
            "wet": has_precipitation().cast("double"),
        }
    )
    return (
        CITY_TIMELINE.in_blocks(hourly_df, back=2 * DAY)
        .withColumns(features)
        .filter(~col("borrowed"))
        .select(*CITY_HOUR_KEY, "pm2_5", "log_pm2_5", *features)
    )


def exceedance_probabilities(
    silver_df: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Return each hour's predicted PM2.5 exceedance probability and its actual outcome.

    Uses logistic regression on the weather. Without training data, the saved model predicts 0.5.
    """
    features = weather_features()
    hourly_df = checkpoint(
        hourly_features(silver_df, features).filter(isnotnull("pm2_5"))
    )
    hourly_df = hourly_df.withColumn("exceeded", col("pm2_5") > POLLUTED_PM2_5)
    train_df, test_df = _train_test_split(
        hourly_df.withColumn("label", col("exceeded").cast("double")), cutoff
    )
    if train_df.isEmpty():
        fallback_stages = [
            SQLTransformer(
                statement="SELECT *, 0.5D AS clean, 0.5D AS polluted FROM __THIS__"
            ),
            VectorAssembler(inputCols=["clean", "polluted"], outputCol="probability"),
        ]
        model = HourlyModel.untrained(
            silver_df.sparkSession, fallback_stages, model_dir
        )
    else:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-3)
        model = HourlyModel.fit(train_df, list(features), estimator, model_dir)
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.score(test_df).select(
        *CITY_HOUR_KEY, "exceeded", probability.alias("probability")
    )


def next_day_forecast(silver_df: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Forecast PM2.5 a day ahead, returning the ``predicted``, ``actual`` and previous-day values.

    The regression is on a log scale, so it targets the median and is robust to spikes. Without
    training data, the saved model predicts the previous day's value (a persistence forecast).
    """
    features = next_day_features()
    day_before = F.max("pm2_5").over(CITY_TIMELINE.between(-DAY, -DAY))
    hourly_df = hourly_features(silver_df, features | {"day_before": day_before})
    train_df, test_df = _train_test_split(
        checkpoint(hourly_df.dropna(subset=["pm2_5", "day_before"])), cutoff
    )
    log_prediction = col("prediction")
    if train_df.isEmpty():
        fallback_stage = SQLTransformer(
            statement="SELECT *, log_pm2_5_same_hour AS prediction FROM __THIS__"
        )
        model = HourlyModel.untrained(
            silver_df.sparkSession, [fallback_stage], model_dir
        )
    else:
        estimator = LinearRegression(
            labelCol="log_pm2_5", regParam=1e-3, solver="normal"
        )
        model = HourlyModel.fit(train_df, list(features), estimator, model_dir)
        # Cap predictions at the training maximum to guard against outliers in the weather data.
        log_prediction = least(
            log_prediction, train_df.agg(F.max("log_pm2_5")).scalar()
        )
    predicted = F.round(expm1(log_prediction), 4)
    return model.score(test_df).select(
        *CITY_HOUR_KEY,
        col("pm2_5").alias("actual"),
        "day_before",
        greatest(predicted, lit(0.0)).alias("predicted"),
    )


def _rolling_mean(
    column: str, span: timedelta, lag: timedelta = ZERO_DURATION
) -> Column:
    """Average the ``span`` ending ``lag`` ago, using cumulative sums to avoid a sliding frame.

    Subtracting cumulative sums is accurate only because all the features are small in magnitude.
    """
    end_window = CITY_TIMELINE.until(-lag)
    start_window = CITY_TIMELINE.until(-lag - span)
    total = F.sum(column).over(end_window) - zeroifnull(
        F.sum(column).over(start_window)
    )
    return try_divide(
        total, count(column).over(end_window) - count(column).over(start_window)
    )


def _train_test_split(
    hourly_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    return hourly_df.filter(forecast_day() < cutoff), hourly_df.filter(
        forecast_day() >= cutoff
    )
