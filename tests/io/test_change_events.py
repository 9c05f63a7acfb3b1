"""Tests for reading CDC events as a change log. All events, valid or malformed, are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from freshet import Source
from freshet.plans.users.jobs import UserMirrorJob
from tests.support import assert_rows_equal, messages


def event(op: str, position: int, table: str = "users", **row: object) -> dict:
    images = (
        {"before": row, "after": None} if op == "d" else {"before": None, "after": row}
    )
    return {
        "op": op,
        "source": {"table": table, "lsn": position, "ts_ms": 1500},
    } | images


def make_cdc_source(site, events: list) -> Source:
    site.add("topic_messages", messages("shop", events))
    return Source(site.spark, site.input, change_topics=["shop"])


def test_casts_values_to_schema_and_skips_other_tables(site):
    sale = {
        "total_price": "12.50",
        "quantity": 2,
        "sale_timestamp": "2024-03-12T10:00:00+01:00",
    }
    events = [
        event("c", 7, "sales", sale_id=2**40, user_id=5, **sale),
        event("t", 8, "audit"),
    ]
    committed_at = datetime(1970, 1, 1, 0, 0, 1, 500_000)
    assert_rows_equal(
        make_cdc_source(site, events).changes("sales"),
        [
            (
                2**40,
                5,
                None,
                datetime(2024, 3, 12, 9),
                2,
                Decimal("12.50"),
                7,
                committed_at,
                "insert",
            )
        ],
    )


def test_mirrors_snapshot_and_subsequent_changes(site):
    snapshot = [event("r", 1, id=user_id, city="Old") for user_id in (1, 2, 3)]
    update = event(
        "u", 3, id=1, city="Łódź", age=None, registration_date=31, last_login=5
    )
    source = make_cdc_source(site, [update, event("d", 2, id=2), None, *snapshot])
    job = UserMirrorJob(source, site.path("output"), site.path("checkpoint")).run()
    assert_rows_equal(
        job.read("users").select("user_id", "city", "registration_date", "last_login"),
        [
            (1, "Łódź", date(1970, 2, 1), datetime(1970, 1, 1, 0, 0, 0, 5)),
            (3, "Old", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("payload", "unreadable"),
    [('{"op": "c", "aft', "table_name"), (event("c", 1, id=1, age="old"), "age")],
)
def test_malformed_event_error_identifies_message_and_field(site, payload, unreadable):
    with pytest.raises(
        Exception, match=f"Message 1 of topic shop has no readable {unreadable}"
    ):
        make_cdc_source(site, [payload]).changes("users").collect()
