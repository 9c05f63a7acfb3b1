"""Linear regression model that predicts a road's next flow from its recent flows and speeds.

One model serves all roads. MLlib fits it in a single distributed pass, and inference is a column
expression, so neither step collects examples to the driver.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    avg,
    col,
    count,
    flatten,
    get,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from freshet.plans.traffic.views import SEQUENCE_LENGTH
from freshet.session import materialize
from freshet.sinks.folders import VersionedTable

# A small ridge penalty keeps the fit well defined when features are constant or collinear. It must
# remain negligible even when one high-volume road scales all other roads' flows close to zero.
RIDGE_PENALTY = 1e-12
# A flow above this multiple of the example's median is treated as a redelivery burst, not traffic.
BURST_FACTOR = 10


@dataclass(frozen=True)
class FeatureRange:
    """A feature's minimum and maximum training values, used to scale it to [0, 1]."""

    low: float | None
    high: float | None

    def scale(self, value: Column) -> Column:
        """Min-max scale `value`, returning 0 if the bounds are equal and null if they are missing."""
        if self.low is None:
            return lit(None).cast("double")
        if self.low == self.high:
            return when(value.isNotNull(), 0.0)
        return (value - self.low) / (self.high - self.low)

    def unscale(self, value: Column) -> Column:
        return value * (self.high - self.low) + self.low


@dataclass(frozen=True)
class MinMaxScaling:
    """The training ranges of flow and speed, saved with the fitted model."""

    flow: FeatureRange
    speed: FeatureRange

    @staticmethod
    def measure(training_features: DataFrame) -> DataFrame:
        """Compute each feature's minimum and maximum as the single row expected by `of`."""
        flow = col("vehicle_count").cast("double")
        speed = col("avg_speed_kph")
        return training_features.agg(
            *(
                struct(F.min(value).alias("low"), F.max(value).alias("high")).alias(
                    name
                )
                for name, value in (("flow", flow), ("speed", speed))
            )
        )

    @classmethod
    def of(cls, feature_stats: Row) -> Self:
        return cls(
            FeatureRange(*feature_stats.flow), FeatureRange(*feature_stats.speed)
        )

    def inputs(self) -> Column:
        """Convert the `steps` column to an array of scaled [flow, speed] pairs."""
        return transform(
            "steps",
            lambda step: array(
                self.flow.scale(step["flow"]), self.speed.scale(step["speed"])
            ),
        )

    def target(self) -> Column:
        return self.flow.scale(col("vehicle_count"))


@dataclass(frozen=True)
class Forecaster:
    """A fitted model and its feature scaling. `weights` is empty if there were no training examples."""

    scaling: MinMaxScaling
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model that `train` saved under `path`."""
        model_row = VersionedTable(spark, path).read().first()
        return cls(
            MinMaxScaling.of(model_row), tuple(model_row.weights), model_row.intercept
        )

    def forecast(self) -> Column:
        """Predict the next vehicle count from `steps`, or null if steps or weights are missing."""
        if not self.weights:
            return lit(None).cast("double")
        features = flatten(self.scaling.inputs())
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        scaled_prediction = aggregate(
            terms, lit(self.intercept), lambda acc, term: acc + term
        )
        predicted_flow = greatest(
            self.scaling.flow.unscale(scaled_prediction), lit(0.0)
        )
        return when(col("steps").isNotNull(), predicted_flow)


def train(
    training_features: DataFrame, training_examples: DataFrame, path: str
) -> None:
    """Fit the scaling and the model, and save both as a new single-row table version under `path`."""
    feature_stats = MinMaxScaling.measure(training_features)
    scaling = MinMaxScaling.of(feature_stats.first())
    # Training takes several passes, so materialize to avoid rebuilding the sequences on each one.
    training_data = materialize(
        training_examples.select(
            array_to_vector(flatten(scaling.inputs())).alias("features"),
            scaling.target().alias("label"),
            _sample_weight().alias("weight"),
        )
    )
    weights, intercept = [], 0.0
    if not training_data.isEmpty():
        regression = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
        )
        model = regression.fit(training_data)
        weights = model.coefficients.toArray().tolist()
        intercept = model.intercept
    model_cols = {
        "weights": lit(weights).cast("array<double>"),
        "intercept": lit(intercept),
    }
    VersionedTable(feature_stats.sparkSession, path).write(
        feature_stats.withColumns(model_cols)
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute vehicle-count MSE, RMSE and MAE for `predicted_flow` and the naive `previous_flow` baseline."""
    metrics = [count("*").alias("test_examples")]
    for prefix, prediction_col in (
        ("", "predicted_flow"),
        ("baseline_", "previous_flow"),
    ):
        error = col(prediction_col).cast("double") - col("actual_flow")
        metrics += [
            avg(error * error).alias(f"{prefix}mse"),
            sqrt(avg(error * error)).alias(f"{prefix}rmse"),
            avg(F.abs(error)).alias(f"{prefix}mae"),
        ]
    return predictions.agg(*metrics)


def _sample_weight() -> Column:
    """Return a weight of 1, reduced for examples with a burst whose squared error would dominate the fit."""
    flows = sort_array(array_append(col("steps.flow"), col("vehicle_count")))
    median = get(flows, SEQUENCE_LENGTH // 2)
    peak = array_max(flows)
    return least(F.pow(median * BURST_FACTOR / peak, 4), lit(1.0))
