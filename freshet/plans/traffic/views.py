"""Views of vehicle passages. Timestamps are wall-clock times in the roads' local time zone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_trunc,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from freshet.functions.time import HOUR, MINUTE, to_local_time
from freshet.operators.joins import drop_nulls
from freshet.operators.ranking import latest_per_key
from freshet.operators.windows import temporal_filter

PASSAGE_COLUMNS = ("road_id", "feed", "event_time", "vehicle_speed_kph")
ROAD_MINUTE_KEY = ("road_id", "window_start")
DEFAULT_ZONE = "Asia/Shanghai"
DEFAULT_SPLIT = datetime(2024, 3, 12, 17, 30)

SEQUENCE_LENGTH = 5
CONGESTION_THRESHOLD = 40
HISTORY_WINDOW = 3 * HOUR


def minute_totals(passages: DataFrame) -> DataFrame:
    """Aggregate sensor counts and camera speeds per road and minute in one scan, without a join."""
    minute = date_trunc("minute", "event_time").cast("timestamp_ntz")
    speed = when(col("feed") == "camera", col("vehicle_speed_kph"))
    return (
        drop_nulls(passages, "road_id", "event_time")
        .groupBy("road_id", minute.alias("window_start"))
        .agg(
            count_if(col("feed") == "sensor").alias("vehicle_count"),
            F.sum(speed).alias("speed_sum"),
            count(speed).alias("speeds"),
        )
    )


def minute_features(totals: DataFrame) -> DataFrame:
    """Return flow and mean speed for each road and minute with at least one sensor detection."""
    avg_speed = try_divide("speed_sum", "speeds").alias("avg_speed_kph")
    return totals.filter("vehicle_count > 0").select(
        *ROAD_MINUTE_KEY, "vehicle_count", avg_speed
    )


def with_train_test_split(features: DataFrame, split_time: datetime) -> DataFrame:
    """Add `split_name`: `train` for rows before the wall-clock `split_time`, otherwise `test`."""
    is_training = col("window_start") < to_local_time(split_time, "UTC")
    return features.withColumn(
        "split_name", when(is_training, "train").otherwise("test")
    )


def build_training_sequences(split_features: DataFrame) -> DataFrame:
    """Collect the preceding `SEQUENCE_LENGTH` rows of the same road and split into `steps`.

    Rows without a complete sequence are dropped.
    """
    window = Window.partitionBy("road_id", "split_name").orderBy("window_start")
    steps = _collect_complete_sequence(window.rowsBetween(-SEQUENCE_LENGTH, -1))
    return drop_nulls(split_features.withColumn("steps", steps), "steps")


def recent_features(features: DataFrame, as_of: datetime, zone: str) -> DataFrame:
    """Return the rows whose window starts one to six minutes (inclusive) before `as_of`."""
    local_as_of = to_local_time(as_of, zone)
    return temporal_filter(
        features, "window_start", local_as_of, -(SEQUENCE_LENGTH + 1) * MINUTE, -MINUTE
    )


def latest_sequences(features: DataFrame) -> DataFrame:
    """Return each road's latest row, with its last `SEQUENCE_LENGTH` rows in `steps`.

    `steps` is null if the sequence is incomplete.
    """
    trailing_window = (
        Window.partitionBy("road_id")
        .orderBy("window_start")
        .rowsBetween(1 - SEQUENCE_LENGTH, 0)
    )
    sequences = features.withColumn(
        "steps", _collect_complete_sequence(trailing_window)
    )
    return latest_per_key(sequences, ["road_id"], "window_start")


def congestion_outlook(sequences: DataFrame, forecast: Column) -> DataFrame:
    """Return each road's latest and predicted flow, each with a congestion warning flag.

    If the model had no training data, roads with a complete sequence fall back to the latest flow.
    """
    flow = col("vehicle_count")
    forecast = when(col("steps").isNotNull(), coalesce(forecast, flow))
    return sequences.select(
        *ROAD_MINUTE_KEY,
        flow.alias("traffic_flow"),
        "avg_speed_kph",
        forecast.isNotNull().alias("has_prediction"),
        forecast.alias("predicted_flow_next_minute"),
        (flow > CONGESTION_THRESHOLD).alias("flow_warning"),
        (forecast > CONGESTION_THRESHOLD).eqNullSafe(True).alias("predicted_warning"),
    )


def road_histories(features: DataFrame, as_of: datetime, zone: str) -> DataFrame:
    """Collect each road's features since three hours before `as_of` into an array, newest first."""
    entry = struct(
        "window_start", col("vehicle_count").alias("traffic_flow"), "avg_speed_kph"
    )
    return (
        temporal_filter(
            features, "window_start", to_local_time(as_of, zone), lower=-HISTORY_WINDOW
        )
        .groupBy("road_id")
        .agg(sort_array(collect_list(entry), asc=False).alias("history"))
        .select("road_id", size("history").alias("entry_count"), "history")
    )


def _collect_complete_sequence(window: WindowSpec) -> Column:
    """Collect flow and speed over `window`, oldest first.

    The result is null unless the frame has `SEQUENCE_LENGTH` rows with a non-null speed.
    """
    speed = col("avg_speed_kph")
    step = struct(col("vehicle_count").alias("flow"), speed.alias("speed"))
    steps = collect_list(when(speed.isNotNull(), step)).over(window)
    return when(size(steps) == SEQUENCE_LENGTH, steps)
