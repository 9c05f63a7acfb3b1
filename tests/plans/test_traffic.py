"""Tests for the traffic flow forecaster: held-out accuracy, data leakage and live forecasts."""

from datetime import datetime

import numpy as np
import pytest

from freshet.functions.time import MINUTE
from freshet.plans import DEFAULT_AS_OF
from freshet.plans.traffic import jobs, queries
from freshet.plans.traffic.forecaster import Forecaster
from tests.support import assert_rows_equal

EVENING = datetime(2024, 3, 12, 18)


def passages(
    road_id: str, start_minute: int, flows: list[int], speed: float | None = 50
) -> list[dict]:
    """Build a road's sensor and camera rows for consecutive minutes, offset from 18:00 local time."""
    rows = []
    for minute, flow in enumerate(flows, start_minute):
        base_row = {"road_id": road_id, "event_time": EVENING + minute * MINUTE}
        rows += [base_row | {"feed": "sensor"}] * flow
        rows.append(base_row | {"feed": "camera", "vehicle_speed_kph": speed})
    return rows


def test_held_out_forecasts_beat_persistence_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    metrics = queries.held_out_errors(spark, data_dir).first()
    assert metrics.test_examples >= 500
    assert metrics.rmse < metrics.baseline_rmse and metrics.mae < metrics.baseline_mae

    predictions_pdf = queries.held_out_forecasts(spark, data_dir).toPandas()
    errors = predictions_pdf["predicted_flow"] - predictions_pdf["actual_flow"]
    assert len(predictions_pdf) == metrics.test_examples
    assert np.sqrt((errors**2).mean()) == pytest.approx(metrics.rmse)


@pytest.mark.parametrize("oddity", ["a burst of copies", "one very busy road"])
def test_forecaster_beats_baseline_on_skewed_traffic(spark, site, oddity):
    rng = np.random.default_rng(10)
    seasonality = 2 + np.sin(np.arange(120) / 4)
    for road in range(6):
        site.add(
            "road_passages",
            passages(f"road {road}", -120, rng.poisson(8 * seasonality)),
        )
    if oddity == "a burst of copies":
        site.add("road_passages", passages("road 0", -70, [50_000]))
    else:
        site.add(
            "road_passages", passages("motorway", -120, rng.poisson(400 * seasonality))
        )
    metrics = queries.held_out_errors(spark, site.input).first()
    assert metrics.rmse < metrics.baseline_rmse


def test_forecasts_match_least_squares_with_gaps_and_invalid_rows(spark, site):
    rng = np.random.default_rng(9)
    flows = rng.integers(1, 30, size=90)
    speeds = rng.uniform(20, 80, size=90)
    minutes = [*range(-200, -50, 2), *range(-15, 0)]
    rows = passages("dark", -20, [2] * 9, None)
    rows += [
        {"feed": "sensor", "event_time": EVENING},
        {"feed": "sensor", "road_id": "a"},
    ]
    for minute, flow, speed in zip(minutes, flows, speeds):
        rows += passages("a", minute, [flow], speed)
    site.add("road_passages", rows)

    features = np.array(
        [[1, *flows[end - 5 : end], *speeds[end - 5 : end]] for end in range(5, 91)]
    )
    expected = features @ np.linalg.lstsq(features[:70], flows[5:75])[0]
    predictions_pdf = (
        queries.held_out_forecasts(spark, site.input).orderBy("window_start").toPandas()
    )
    assert list(predictions_pdf["predicted_flow"]) == pytest.approx(
        expected[75:85], abs=0.05
    )
    (outlook,) = queries.congestion_outlook(spark, site.input).collect()
    assert outlook.predicted_flow_next_minute == pytest.approx(expected[85], abs=0.05)


def test_held_out_data_does_not_leak_into_training(spark, site):
    site.add("road_passages", passages("a", -80, [3, 9, 5, 20, 7, 1, 12] * 6))
    models = []
    for name in ("before", "after"):
        jobs.train_forecaster(site.source, site.path(name))
        models.append(Forecaster.load(spark, site.path(f"{name}/model")))
        site.add("road_passages", passages("a", -30, [500] * 10, speed=200))
    assert models[0].scaling == models[1].scaling
    assert models[0].weights == pytest.approx(models[1].weights)


def test_forecasts_are_null_without_training_examples(site):
    site.add("road_passages", passages("a", -30, [1] * 6))
    predictions_df = jobs.train_forecaster(site.source, site.path("trained"))
    assert_rows_equal(
        predictions_df.select("actual_flow", "predicted_flow"), [(1, None)]
    )


def test_live_forecasts_require_five_speed_readings_and_are_published_once(site):
    site.add("road_passages", passages("rising", -80, list(range(1, 41))))
    jobs.train_forecaster(site.source, site.path("trained"))
    site.add("road_passages", passages("rising", -5, [36, 37, 38, 39, 40, 41]))
    site.add(
        "road_passages",
        passages("short", -4, [41] * 4) + passages("dark", -5, [1] * 5, None),
    )

    def run_job(as_of: datetime) -> jobs.TrafficPredictionJob:
        model_path = site.path("trained/model")
        return site.job(jobs.TrafficPredictionJob, as_of=as_of, model=model_path).run()

    outlook_df = run_job(DEFAULT_AS_OF).read("outlook")
    assert_rows_equal(
        outlook_df.selectExpr(
            "road_id", "round(predicted_flow_next_minute)", *outlook_df.columns[-2:]
        ),
        [
            ("rising", 41.0, False, True),
            ("short", None, True, False),
            ("dark", None, False, False),
        ],
    )
    assert run_job(DEFAULT_AS_OF).read("forecasts").count() == 3
    next_run = run_job(DEFAULT_AS_OF + MINUTE)
    assert (
        next_run.read("forecasts").count() == next_run.recent_forecasts().count() == 4
    )
