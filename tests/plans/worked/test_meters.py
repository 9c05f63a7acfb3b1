"""Tests for the energy metering and machine telemetry plans."""

from datetime import datetime

import pytest

from freshet.plans.energy import queries as energy
from freshet.plans.energy.jobs import BillEstimateJob
from freshet.plans.telemetry import queries as telemetry
from tests.support import (
    assert_rows_equal,
    at,
    change_row,
    messages,
    minute,
    make_records,
)

FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)
YEAR = datetime(2024, 1, 1)


def march_timestamp(day: int, hour: int = 0, minutes: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minutes)


def paired_meter_readings(
    meter_id: int | None,
    event_time: datetime | None,
    consumed: float,
    produced: float | None,
) -> list:
    readings = ("consumed", consumed), ("produced", produced)
    return make_records(
        "feed energy", *readings, meter_id=meter_id, event_time=event_time
    )


@pytest.fixture
def meters(site):
    site.add(
        "meter_readings",
        [
            *paired_meter_readings(1, datetime(2024, 2, 29, 23, 54), 5.0, None),
            *paired_meter_readings(1, datetime(2024, 2, 29, 23, 55), 3.0, 1.0) * 2,
            *paired_meter_readings(1, march_timestamp(2, 15, 55), 10.0, 4.0),
            *paired_meter_readings(1, march_timestamp(9), 7.0, 0.0)[:1],
            *paired_meter_readings(2, march_timestamp(3), 1.0, 4.0),
            *paired_meter_readings(None, march_timestamp(9), 1.0, 1.0),
            *paired_meter_readings(1, None, 1.0, 1.0),
        ],
    )
    price_plans = [(1, "time of use"), (2, "tier"), (1, "Tier")]
    customers = make_records("meter_id price_plan", *price_plans)
    site.add(
        "db_changes",
        [change_row("customers", n, n, **row) for n, row in enumerate(customers)],
    )
    return site


def test_net_energy(meters):
    assert_rows_equal(
        meters.ask(energy.net_energy_per_window),
        [
            (1, datetime(2024, 2, 29, 23, 55), 5.0, None, None),
            (1, march_timestamp(1), 6.0, 2.0, 4.0),
            (1, march_timestamp(2, 16), 10.0, 4.0, 6.0),
            (2, march_timestamp(3, 0, 5), 1.0, 4.0, -3.0),
        ],
    )
    expected_monthly = [
        (1, FEBRUARY, YEAR, None),
        (1, MARCH, YEAR, 10.0),
        (2, MARCH, YEAR, -3.0),
    ]
    assert_rows_equal(meters.ask(energy.net_energy_per_month), expected_monthly)


def test_energy_by_price_plan(meters):
    assert_rows_equal(
        meters.ask(energy.energy_by_price_plan),
        [
            (0, "time of use", 1, datetime(2024, 2, 29, 23, 55), None),
            (0, "time of use", 1, march_timestamp(1), 4.0),
            (0, "time of use", 1, march_timestamp(2, 16), 6.0),
            (1, "tier", 2, march_timestamp(3, 0, 5), -3.0),
        ],
    )


def test_bill_estimates_update_on_day_close_and_plan_change(meters):
    def run_estimate_job():
        return meters.job(BillEstimateJob).run().read("estimates")

    # Net usage is 10 units over two days, 6 of them billed at the peak rate.
    assert_rows_equal(
        meters.ask(energy.estimated_time_of_use_bill),
        [(1, MARCH, 155.0, 49.6), (1, FEBRUARY, None, None)],
    )
    time_of_use_bills = [
        (1, "time of use", FEBRUARY, None, None),
        (1, "time of use", MARCH, 155.0, 49.6),
    ]
    assert_rows_equal(run_estimate_job(), time_of_use_bills)

    meters.add("meter_readings", paired_meter_readings(3, march_timestamp(4), 1.0, 1.0))
    net_producer_bill = (2, "tier", MARCH, -31.0, -6.2)
    assert_rows_equal(run_estimate_job(), [*time_of_use_bills, net_producer_bill])

    meters.add(
        "meter_readings", paired_meter_readings(1, march_timestamp(1, 9), 10.0, 0.0)
    )
    meters.add(
        "db_changes", [change_row("customers", 9, 0, meter_id=1, price_plan="tier")]
    )
    tiered_bills = [(1, "tier", FEBRUARY, None, None), (1, "tier", MARCH, 310.0, 84.0)]
    assert_rows_equal(run_estimate_job(), [*tiered_bills, net_producer_bill])


def test_machine_minute_means(site):
    readings = make_records(
        "machine_id ts winding_temperature efficiency",
        *[("m", at(0), 1, None)] * 2,
        ("m", at(59), 2, 0.5),
        ("m", at(60), None, None),
        (None, at(0), 9, 9.0),
        ("m", None, 9, 9.0),
    )
    site.add("machine_readings", readings)
    assert_rows_equal(
        site.ask(telemetry.minute_means),
        [("m", *minute(0), 4 / 3, *[None] * 6, 0.5), ("m", *minute(1), *[None] * 8)],
    )


def test_latest_sensor_readings_use_last_write_wins(site):
    payloads = make_records(
        "sensor_id temperature reading_ts",
        *[(101, 25.5, at(0))] * 2,
        (102, 70.2, at(60)),
        (102, None, at(0)),
        (None, 1.0, at(0)),
    )
    site.add(
        "topic_messages", messages("machine_sensors", [*payloads, '{"sensor_id": 101'])
    )
    expected = [(101, 25.5, at(0), 2), (102, None, at(0), 4)]
    assert_rows_equal(site.ask(telemetry.latest_sensor_readings), expected)
