"""Tests for marketing campaign event aggregations."""

from decimal import Decimal

import pytest

from freshet.plans.marketing import queries as marketing
from freshet.plans.marketing.jobs import MarketingJob
from tests.support import assert_rows_equal, at, make_records

FIRST, SECOND, NEXT_HOUR = ((at(start), at(start + 300)) for start in (0, 300, 3600))
ZERO_AMOUNT = Decimal("0.00")


@pytest.fixture
def feed(site):
    events = make_records(
        "event_time event_id event_type amount user_id channel_type campaign_id variant_id",
        (at(0), "i", "impression", Decimal(99), 1, "mail", "test", "v1"),
        (at(1), "c1", "click", None, 1, "mail", "test", "v1"),
        (at(2), "c2", "click", None, None, "mail", "test", "v2"),
        *[(at(299), "b", "conversion", Decimal(10), 2, "mail", "test", "v1")] * 2,
        (at(300), "c3", "click", None, 3, "mail", "test", "v1"),
        (at(300), "r", "conversion", Decimal(-4), 3, "mail", "test", "v1"),
        (at(3600), None, "conversion", None, None, None, "test", "v1"),
        (at(3), "c1", "click", None, 4, "mail", "plain", "v1"),
        (None, "x", "click", None, 5, "mail", "test", "v1"),
        feed="event",
    )
    campaigns = make_records(
        "campaign_id campaign_name campaign_type",
        *[("test", "Spring", "ab_test")] * 2,
        ("plain", "Autumn", "regular"),
        feed="campaign",
    )
    variants = make_records(
        "variant_id", ("v1",), ("v2",), (None,), feed="variant", variant_name="A"
    )
    site.add("marketing_feed", events + campaigns + variants)
    return site


def test_variant_results(feed):
    variant = ("test", "Spring", "A", None)
    assert_rows_equal(
        feed.ask(marketing.ab_test_results),
        [
            (*FIRST, *variant, 1, 2, 1, Decimal("40.00"), 0.5),
            (*SECOND, *variant, 0, 1, 1, Decimal("-8.00"), 1.0),
            (*NEXT_HOUR, *variant, 0, 0, 0, None, None),
        ],
    )
    expected_hourly = [(at(0), "A", 0.75), (at(3600), "A", None)]
    assert_rows_equal(feed.ask(marketing.variant_hourly_conversion), expected_hourly)


def test_channel_attribution_and_hourly_revenue(feed):
    expected_attribution = [
        (*FIRST, "mail", None, None, 3, 1, Decimal("20.00"), 20.0),
        (*SECOND, "mail", None, None, 1, 1, Decimal("-4.00"), -4.0),
        (*NEXT_HOUR, None, None, None, 0, 0, None, None),
    ]
    assert_rows_equal(feed.ask(marketing.channel_attribution), expected_attribution)
    assert_rows_equal(
        feed.job(MarketingJob).run().read("channel_attribution"), expected_attribution
    )
    expected_hourly = [(at(0), "mail", Decimal("16.00")), (at(3600), None, None)]
    assert_rows_equal(feed.ask(marketing.channel_hourly_revenue), expected_hourly)


def test_events_per_minute(feed):
    assert_rows_equal(
        feed.ask(marketing.events_per_minute),
        [
            (at(0), "impression", 1),
            (at(0), "click", 3),
            (at(240), "conversion", 2),
            (at(300), "click", 1),
            (at(300), "conversion", 1),
            (at(3600), "conversion", 0),
        ],
    )
