"""Jobs that train the traffic flow model, run streaming inference, and publish road histories."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at

from freshet.functions.time import to_local_time
from freshet.operators.windows import temporal_filter
from freshet.plans.traffic import forecaster, views
from freshet.plans.traffic.forecaster import Forecaster, MinMaxScaling
from freshet.sinks.folders import VersionedTable
from freshet.sinks.outbox import Outbox, decode_outbox_messages
from freshet.sources.inputs import table
from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.job import ClockedJob


def prepare_sequences(
    source: Source, output: str, split_time: datetime = views.DEFAULT_SPLIT
) -> DataFrame:
    """Build scaled, labelled sequences and save the scaling parameters under `output`."""
    features = _materialize_features(source, output, split_time)
    scaling_stats = MinMaxScaling.measure(features.filter("split_name = 'train'"))
    scaling = MinMaxScaling.of(
        VersionedTable(source.spark, f"{output}/scaling").write(scaling_stats).first()
    )
    return views.build_training_sequences(features).select(
        *views.ROAD_MINUTE_KEY,
        "split_name",
        scaling.inputs().alias("inputs"),
        scaling.target().alias("target_flow"),
    )


def train_forecaster(
    source: Source, output: str, split_time: datetime = views.DEFAULT_SPLIT
) -> DataFrame:
    """Train a forecaster on data before `split_time` and return its test set predictions.

    Writes `features`, `model`, `scores` (predictions) and `errors` (metrics) under `output`.
    """
    spark = source.spark
    features = _materialize_features(source, output, split_time)
    train_df, test_df = (
        features.filter(col("split_name") == name) for name in ("train", "test")
    )
    forecaster.train(
        train_df, views.build_training_sequences(train_df), f"{output}/model"
    )

    predictions = views.build_training_sequences(test_df).select(
        *views.ROAD_MINUTE_KEY,
        col("vehicle_count").alias("actual_flow"),
        Forecaster.load(spark, f"{output}/model").forecast().alias("predicted_flow"),
        element_at("steps", -1)["flow"].alias("previous_flow"),
    )
    scores = VersionedTable(spark, f"{output}/scores").write(predictions)
    VersionedTable(spark, f"{output}/errors").write(forecaster.forecast_errors(scores))
    return scores


@dataclass(kw_only=True)
class TrafficPredictionJob(ClockedJob):
    """Predict next-minute flow per road with `model`, and publish new or changed forecasts."""

    model: str
    zone: str = views.DEFAULT_ZONE

    inputs = {"passages": table("road_passages", *views.PASSAGE_COLUMNS)}
    keyed_tables = {
        "minute_totals": views.ROAD_MINUTE_KEY,
        "features": views.ROAD_MINUTE_KEY,
        "outlook": ("road_id",),
        "forecast_history": views.ROAD_MINUTE_KEY,
    }
    sorted_by = dict.fromkeys(
        ("features", "forecast_history"), ("window_start", "road_id")
    )
    outboxes = ("forecasts",)

    @cached_property
    def forecaster(self) -> Forecaster:
        return Forecaster.load(self.spark, self.model)

    def update(self, batch: Batch) -> None:
        batch.accumulate("minute_totals", views.minute_totals(batch["passages"]))
        forecast = self.forecaster.forecast()
        batch.refresh("features", views.minute_features, "minute_totals")

        _, as_of = self.clock(batch)
        sequences = views.latest_sequences(
            views.recent_features(batch.read("features"), as_of, self.zone)
        )
        batch.overwrite("outlook", views.congestion_outlook(sequences, forecast))
        batch.upsert("forecast_history", batch.written("outlook"))
        batch.append("forecasts", batch.revised("forecast_history"))

    def recent_forecasts(self) -> DataFrame:
        """Return the stored forecasts from three hours before the job's `as_of` time onwards."""
        local_as_of = to_local_time(self.as_of, self.zone)
        history = self.read("forecast_history")
        return temporal_filter(
            history, "window_start", local_as_of, lower=-views.HISTORY_WINDOW
        )


def publish_road_histories(
    source: Source, output: str, as_of: datetime, zone: str = views.DEFAULT_ZONE
) -> DataFrame:
    """Publish each road's three-hour history as one JSON message and return the published rows."""
    histories = views.road_histories(_load_features(source), as_of, zone)
    outbox = Outbox(source.spark, output)
    batch_id = outbox.next_batch()
    outbox.append(batch_id, histories)
    return decode_outbox_messages(outbox.written(batch_id), histories.schema)


def _load_features(source: Source) -> DataFrame:
    return views.minute_features(views.minute_totals(source.table("road_passages")))


def _materialize_features(
    source: Source, output: str, split_time: datetime
) -> DataFrame:
    """Materialize the features so that scaling, training and scoring do not each recompute them."""
    features = views.with_train_test_split(_load_features(source), split_time)
    return VersionedTable(source.spark, f"{output}/features").write(features)
