"""Queries over vehicle passages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freshet.plans import DEFAULT_AS_OF
from freshet.plans.traffic import jobs, views
from freshet.plans.traffic.forecaster import forecast_errors
from freshet.session import new_scratch_folder
from freshet.sources.source import Source


def road_minute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sensor vehicle count and mean camera speed per road and minute."""
    return views.minute_features(
        views.minute_totals(Source(spark, folder).table("road_passages"))
    )


def recent_road_features(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the features for the most recent complete minutes, used as forecast input."""
    return views.recent_features(
        road_minute_features(spark, folder), as_of, views.DEFAULT_ZONE
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-step sequences of scaled flow and speed, each labelled with the next flow."""
    return jobs.prepare_sequences(
        Source(spark, folder), new_scratch_folder(spark, "sequences")
    )


def held_out_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the forecaster, then score the test set with the reloaded model."""
    return _train_and_evaluate(spark, folder).drop("previous_flow")


def held_out_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return test set error metrics for the forecaster and a naive last-value baseline."""
    return forecast_errors(_train_and_evaluate(spark, folder))


def congestion_outlook(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Train the forecaster, then stream the passages to forecast each road's next-minute flow."""
    training_output = new_scratch_folder(spark, "forecaster")
    jobs.train_forecaster(Source(spark, folder), training_output)
    job = jobs.TrafficPredictionJob.backfill(
        spark, folder, as_of=as_of, model=f"{training_output}/model"
    )
    return job.read("outlook")


def road_histories(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish and return each road's last three hours of flow and speed, newest first."""
    outbox_path = new_scratch_folder(spark, "road_histories")
    return jobs.publish_road_histories(Source(spark, folder), outbox_path, as_of)


def _train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.train_forecaster(
        Source(spark, folder), new_scratch_folder(spark, "forecaster")
    )
