"""Tests for the fleet, flights and road traffic plans."""

from datetime import datetime
from decimal import Decimal

import pytest

from freshet.plans.fleet import queries as fleet
from freshet.plans.fleet.jobs import FleetOverviewJob
from freshet.plans.flights import queries as flights
from freshet.plans.traffic import queries as traffic
from tests.support import assert_rows_equal, at, messages, make_records


def test_fleet_overview_updates_on_late_messages(site):
    initial_batch = {
        "trucks": make_records(
            "truck_id truck_model capacity_tons",
            (1, "A", 3),
            (1, "A", 3),
            (2, None, 0),
            (None, "C", 1),
        ),
        "shipments": make_records(
            "truck_id shipment_weight", (1, 1000), (1, None), (2, 5)
        ),
        "fuel": make_records("truck_id liters_filled", (1, 10), (2, 10)),
        "routes": make_records(
            "route_id truck_id driver_id", ("r", 1, 7), ("s", 2, 8), ("t", None, 7)
        ),
        "drivers": make_records("driver_id driver_name", (7, "Kim")),
    }
    late_batch = {
        "maintenance": make_records("truck_id cost_usd", (1, 100), (1, 100), (1, None)),
        "drivers": make_records("driver_id driver_name", (8, "Lee"), (None, "Nobody")),
    }

    def process_batch(topics: dict, first_id: int):
        for n, (topic, payloads) in enumerate(topics.items()):
            site.add(
                "topic_messages", messages(topic, [*payloads, "{"], first_id + 10 * n)
            )
        return site.job(FleetOverviewJob).run().read("overview")

    load = (1, "A", 2000, 3000, Decimal("66.67"))
    route = ("r", None, None, None, "Kim", None)
    assert_rows_equal(
        process_batch(initial_batch, 0),
        [(*load, Decimal("24.00"), None, None, *route)] * 2,
    )
    expected = [
        *[(*load, Decimal("72.00"), 400, Decimal("472.00"), *route)] * 2,
        (
            2,
            None,
            5,
            0,
            None,
            Decimal("12.00"),
            None,
            None,
            "s",
            None,
            None,
            None,
            "Lee",
            None,
        ),
    ]
    assert_rows_equal(process_batch(late_batch, 100), expected)
    assert_rows_equal(site.ask(fleet.fleet_overview), expected)


def test_hourly_flights(site):
    def make_flight(airline, origin, destination, arrival_time) -> dict:
        timezones = {"AMS": "CET", "BER": "CET", "LHR": "GMT"}
        departure, arrival = (
            {"airport": code, "timezone": timezones.get(code)}
            for code in (origin, destination)
        )
        arrival["scheduled"], departure["scheduled"] = arrival_time, at(hours=-5)
        return {
            "airline": {"name": airline},
            "departure": departure,
            "arrival": arrival,
        }

    flight_records = [
        *[make_flight("Up", "AMS", "BER", at(0))] * 2,
        make_flight("Up", "BER", "LHR", at(3599)),
        make_flight(None, None, "AMS", at(1)),
        make_flight("Up", "LHR", "AMS", at(3600)),
        make_flight("Up", "LHR", "LHR", None),
        None,
    ]
    site.add(
        "topic_messages",
        messages("flight_responses", [{"data": flight_records}, {}, "[]"]),
    )
    first_window = (at(), at(hours=1))
    second_window = (at(hours=1), at(hours=2))
    expected_airports = [("AMS", *first_window, 1, 2), ("BER", *first_window, 2, 1)]
    expected_airlines = [
        ("Up", *first_window, 3),
        (None, *first_window, 0),
        ("Up", *second_window, 1),
    ]
    assert_rows_equal(site.ask(flights.airport_hourly_flights), expected_airports)
    assert_rows_equal(site.ask(flights.airline_hourly_flights), expected_airlines)
    assert_rows_equal(
        site.ask(flights.timezone_hourly_flights), [("CET", *first_window, 3, 3)]
    )


def local(hour: int, minute: int, second: int = 0) -> datetime:
    """Return a timestamp in the roads' local time, in which the default as-of time is 18:00."""
    return datetime(2024, 3, 12, hour, minute, second)


@pytest.fixture
def road(site):
    sensor_times = [
        (14, 59, 59),
        (15, 0),
        (17, 53, 59),
        (17, 54),
        (17, 54),
        (17, 59, 30),
        (18, 0),
    ]
    sensor_rows = [("R", "sensor", local(*time), 99.0) for time in sensor_times]
    other_rows = [
        *[("R", "camera", local(17, 54, 59), 30.0)] * 2,
        ("R", "camera", local(17, 54), 60.0),
        ("R", "camera", local(17, 54), None),
        ("R", "camera", local(17, 55), 10.0),
        (None, "sensor", local(17, 54), 1.0),
        ("R", "sensor", None, 1.0),
    ]
    site.add(
        "road_passages",
        make_records(
            "road_id feed event_time vehicle_speed_kph", *sensor_rows, *other_rows
        ),
    )
    return site


ROAD_MINUTES = [
    (local(18, 0), 1, None),
    (local(17, 59), 1, None),
    (local(17, 54), 2, 40.0),
    (local(17, 53), 1, None),
    (local(15, 0), 1, None),
    (local(14, 59), 1, None),
]


def test_road_features(road):
    expected = [("R", *row) for row in ROAD_MINUTES]
    assert_rows_equal(road.ask(traffic.road_minute_features), expected)
    assert_rows_equal(road.ask(traffic.recent_road_features), expected[1:3])


def test_road_histories(road):
    assert_rows_equal(road.ask(traffic.road_histories), [("R", 5, ROAD_MINUTES[:5])])


def passages(
    road_id: str, event_time: datetime, flow: int, speed: float | None
) -> list[dict]:
    rows = [("sensor", None)] * flow + [("camera", speed)]
    return make_records(
        "feed vehicle_speed_kph", *rows, road_id=road_id, event_time=event_time
    )


def test_training_sequences(site):
    readings_by_minute = {
        10: (1, 10.0),
        20: (2, 20.0),
        21: (3, 30.0),
        22: (4, 40.0),
        23: (5, 50.0),
    }
    readings_by_minute |= {28: (3, None), 29: (1, 10.0)} | dict.fromkeys(
        range(30, 36), (9, 10.0)
    )
    for minute, (flow, speed) in readings_by_minute.items():
        site.add("road_passages", passages("R", local(17, minute), flow, speed))
    scaled_features = [[0.0, 0.0], [0.25, 0.25], [0.5, 0.5], [0.75, 0.75], [1.0, 1.0]]
    assert_rows_equal(
        site.ask(traffic.training_sequences),
        [
            ("R", local(17, 28), "train", scaled_features, 0.5),
            ("R", local(17, 35), "test", [[2.0, 0.0]] * 5, 2.0),
        ],
    )


def test_outlook_falls_back_to_current_flow_without_training_examples(site):
    for minute in range(55, 60):
        site.add("road_passages", passages("R", local(17, minute), minute - 18, 50.0))
    expected = ("R", local(17, 59), 41, 50.0, True, 41.0, True, True)
    assert_rows_equal(site.ask(traffic.congestion_outlook), [expected])
