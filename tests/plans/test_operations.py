"""Test airline, fleet, telemetry, wiki and risk jobs against hand-computed results."""

from freshet.functions.time import HOUR
from freshet.plans.airline import jobs as airline
from freshet.plans.fleet.jobs import FleetJoinJob
from freshet.plans.flights import queries as flights
from freshet.plans.risk.jobs import HighestRiskJob
from freshet.plans.telemetry import jobs as telemetry_jobs
from freshet.plans.telemetry import queries as telemetry
from freshet.plans.wiki import queries as wiki
from tests.support import assert_rows_equal, at, messages


def test_each_passenger_is_notified_once_when_eligible(site):
    def run_notifications(hours_later: int):
        offsets = {"departs_after": 48 * HOUR, "departs_by": 72 * HOUR}
        job = site.job(
            airline.CheckinNotificationJob, as_of=at(hours=hours_later), **offsets
        )
        return job.run().published().select("message_id", "contact_info")

    # The contact address is synthetic.
    passengers = [
        {
            "departure_time": at(hours=hours),
            "opted_in": opted_in,
            "contact_info": "zoë@example.org",
        }
        for hours, opted_in in [
            (48, True),
            (72, True),
            (73, True),
            (60, False),
            (60, "true"),
        ]
    ]
    site.add("topic_messages", messages("passengers", passengers))
    assert_rows_equal(run_notifications(0), [(2, "zoë@example.org")])
    for _ in range(2):
        assert_rows_equal(
            run_notifications(1), [(2, "zoë@example.org"), (3, "zoë@example.org")]
        )


def test_only_new_and_changed_meal_shortages_are_published(site):
    def make_payload(cabin_class: str, **values: object) -> dict:
        return {
            "flight_id": "F1",
            "class": cabin_class,
            "passenger_ref_number": "P",
            **values,
        }

    site.add(
        "topic_messages",
        messages("checkins", [make_payload("Y")] * 20 + [make_payload("J")] * 2),
    )
    meals = [
        make_payload("Y", available_meals=19),
        make_payload("J", available_meals=1),
    ]
    site.add("topic_messages", messages("meals", meals, 100))
    site.job(airline.MealShortageJob).run()

    site.add("topic_messages", messages("checkins", [make_payload("Y")], 200))
    site.add(
        "topic_messages", messages("meals", [make_payload("J", available_meals=9)], 300)
    )
    alerts_df = site.job(airline.MealShortageJob).run().published()
    assert_rows_equal(
        alerts_df.select("cabin_class", "checked_in_passengers"), [("J", 2), ("Y", 21)]
    )


def test_fleet_join_appends_rows_once_all_inputs_arrive(site):
    def ingest_and_count(**payloads: list[dict]) -> int:
        for topic, rows in payloads.items():
            site.add("topic_messages", messages(topic, rows))
        return site.job(FleetJoinJob).run().read("combinations").count()

    truck = [{"truck_id": 1}]
    # An unknown truck's 20,000 fuel and 20,000 maintenance messages must not be cross joined.
    logs = truck + [{"truck_id": 2}] * 20_000
    drivers = [{"assigned_truck_id": 1}]
    shipments = [{"truck_id": 1, "destination": "Port"}]
    other_topics = {
        "trucks": truck,
        "routes": truck * 2,
        "fuel": logs,
        "maintenance": logs,
    }
    assert ingest_and_count(drivers=drivers, shipments=shipments, **other_topics) == 0
    assert ingest_and_count(warehouses=[{"location": "Port"}]) == 2
    assert ingest_and_count(fuel=truck, routes=truck) == 6


def test_flattened_flights_keep_array_index_and_render_missing_fields_as_none(
    spark, site
):
    flight = {
        "arrival": {"iata": "AAA", "delay": "late"},
        "flight": {"iata": "X1", "number": "1"},
    }
    site.add(
        "topic_messages", messages("flight_responses", [{"data": [None, flight]}, {}])
    )
    flights_df = flights.flattened_flights(spark, site.input)
    expected_info = (
        "None flight X1 is currently in the air, flying from None (None) to None (AAA)"
    )
    assert_rows_equal(
        flights_df.select(
            "flight_index", "flight_number", "arrival_delay", "flight_info"
        ),
        [(1, "X1", None, expected_info)],
    )


def readings(seconds: float, *temperatures: int) -> list[dict]:
    return [
        {"machine_id": "m", "ts": at(seconds), "winding_temperature": t}
        for t in temperatures
    ]


def test_late_readings_raise_and_retract_anomaly_alerts(site):
    def run_monitoring(rows: list[dict]):
        site.add("machine_readings", rows)
        job = site.job(telemetry_jobs.MachineMonitoringJob, as_of=at()).run()
        return job.read("anomaly_alerts").select("window_start", "anomaly_alert")

    # A single outlier has a z-score of exactly 3 among ten readings, and above 3 among eleven.
    initial_df = run_monitoring(readings(0, 70, *[60] * 9) + readings(300, 65))
    assert_rows_equal(initial_df, [(at(300), "Rising Winding Temperature")])
    updated_df = run_monitoring(readings(0, 60) + readings(120, 50, 80))
    assert_rows_equal(updated_df, [(at(0), "Anomalous Winding Temperature")])


def test_baseline_can_end_mid_minute(spark, site):
    site.add("machine_readings", readings(10, 60) + readings(30, 70) + readings(60, 66))
    alerts_df = telemetry.maintenance_alerts(spark, site.input, as_of=at(330))
    result_df = alerts_df.select("window_start", "maintenance_alert")
    assert_rows_equal(result_df, [(at(60), "Potential Overheating")])


def test_readings_are_deduplicated_across_restarts(site):
    for _ in range(2):
        site.add("machine_readings", [*readings(0, 60, 60, 61), {}, {}])
        job = site.job(telemetry_jobs.TelemetryLandingJob).run()
    assert_rows_equal(
        job.read("readings").select("winding_temperature"), [(60,), (61,), (None,)]
    )


def test_edit_counts_must_be_integers_and_registration_cutoff_is_exclusive(spark, site):
    counts = [" +1000 ", "999", 5, "", "1.0", "1e3", "2147483648", "١٢", None]
    genders = ["unknown", "", *[None] * 7]
    edit = {"timestamp": at(), "registration": "2020-01-01T02:00:00+01:00"}
    edits = [
        edit | {"edit_count": n, "gender": gender} for n, gender in zip(counts, genders)
    ]
    site.add("topic_messages", messages("wiki_edits", edits))
    assert_rows_equal(
        wiki.contribution_counts(spark, site.input),
        [(at(), at(60), 3, 1, 1, 0, 0, 2, 1)],
    )


def test_new_max_risk_replaces_previous_results(site):
    batches = [([None], []), ([3, 2], [10]), ([3], [10, 20]), ([4], [30])]
    for batch_index, (risks, expected) in enumerate(batches):
        site.add(
            "topic_messages",
            messages("user_risk", [{"risk": r} for r in risks], 10 * batch_index),
        )
        result_df = site.job(HighestRiskJob).run().read("highest_risks")
        assert_rows_equal(
            result_df.select("message_id"), [(message_id,) for message_id in expected]
        )
