"""Tests for tick, trade and order book queries."""

from decimal import Decimal

import pytest

from freshet.plans.markets import queries as markets
from freshet.plans.order_book import queries as order_book
from tests.support import assert_rows_equal, at, make_records

PRICE_SCALE = 10**9


@pytest.fixture
def ticks(site):
    tick_rows = make_records(
        "asset_id event_time price bid_price ask_price",
        (1, at(0), Decimal(10), Decimal(9), Decimal(11)),
        (1, at(3), Decimal(14), None, Decimal(15)),
        (1, at(7), Decimal(20), Decimal(19), Decimal(20)),
        (2, at(0), None, None, None),
        (None, at(0), Decimal(1), None, None),
        (1, None, Decimal(1), None, None),
        feed="tick",
    )
    enrichment_rows = make_records(
        "asset_id event_time sector_performance sentiment_score",
        (1, at(0), 0.5, None),
        *[(2, at(3), 0.1, 0.2)] * 2,
        feed="enrichment",
    )
    site.add("market_feed", tick_rows + enrichment_rows)
    return site


def test_enriched_ticks(ticks):
    first_avg, second_avg, spread, volatility = map(
        Decimal, ("10.00", "12.00", "2.00", "2.83")
    )
    assert_rows_equal(
        ticks.ask(markets.enriched_ticks),
        [
            (1, at(0), first_avg, 0.0, spread, None, 0.5, None),
            (1, at(0), first_avg, 0.0, spread, volatility, 0.5, None),
            (1, at(0), second_avg, -100 / 6, spread, None, 0.5, None),
            (1, at(0), second_avg, -100 / 6, spread, volatility, 0.5, None),
            (1, at(3), first_avg, 40.0, spread, None, 0.5, None),
            (1, at(3), first_avg, 40.0, spread, volatility, 0.5, None),
            (1, at(3), second_avg, 100 / 6, spread, None, 0.5, None),
            (1, at(3), second_avg, 100 / 6, spread, volatility, 0.5, None),
            *[(2, at(0), None, None, None, None, 0.1, 0.2)] * 2,
        ],
    )


def test_price_series(ticks):
    assert_rows_equal(
        ticks.ask(markets.price_series_per_second), [(at(0), 6, 11.0), (at(3), 4, 11.0)]
    )


def test_trades_at_prevailing_quote(site):
    low, mid, high = map(Decimal, ("1.00", "2.00", "3.00"))
    quotes = make_records(
        "asset_id event_time bid_price ask_price",
        *[(1, at(0), mid, mid)] * 2,
        (1, at(0), mid, low),
        (1, at(0), None, high),
        (1, at(10), None, None),
        (None, at(0), low, low),
        feed="quote",
    )
    trades = make_records(
        "trade_id asset_id event_time",
        (1, 1, at(-1)),
        *[(2, 1, at(0))] * 2,
        (None, 1, at(days=9)),
        (4, None, at(5)),
        (5, 1, None),
        feed="trade",
        volume=7,
    )
    site.add("market_feed", quotes + trades)
    assert_rows_equal(
        site.ask(markets.trades_at_prevailing_quote),
        [
            *[(2, 1, at(0), None, 7, at(0), mid, mid)] * 2,
            (None, 1, at(days=9), None, 7, at(10), None, None),
        ],
    )


@pytest.fixture
def book(site):
    orders = make_records(
        "ts_event order_action side price order_id",
        *[(at(1), "A", "B", 3 * PRICE_SCALE // 2, 7)] * 2,
        (at(2.000001), "C", None, None, None),
        (None, "C", "b", PRICE_SCALE, -1),
        (at(1), "T", "A", 0, 8),
        (at(1), "a", "B", PRICE_SCALE, 9),
        (at(1), None, "B", PRICE_SCALE, 9),
        feed="order",
        order_size=5,
    )
    second_level = {"bid_px": 9, "ask_px": 9}
    quotes = make_records(
        "ts_event levels",
        (at(0), [{"bid_px": PRICE_SCALE, "ask_px": None}, second_level]),
        (at(1), [None, second_level]),
        (at(2), []),
        (at(2), None),
        *[(None, [{"bid_px": PRICE_SCALE, "ask_px": 2 * PRICE_SCALE}])] * 2,
        feed="quote",
    )
    site.add(
        "book_records", [row | {"symbol": "S", "venue": "V"} for row in orders + quotes]
    )
    return site


def test_normalized_orders(book):
    assert_rows_equal(
        book.ask(order_book.normalized_orders),
        [
            *[(at(1), "S", "V", "bid", 1.5, 5, "add", "7")] * 2,
            (at(2.000001), "S", "V", "ask", None, 5, "cancel", None),
            (None, "S", "V", "ask", 1.0, 5, "cancel", "-1"),
            (at(1), "S", "V", "ask", 0.0, 5, "trade", "8"),
        ],
    )


def test_normalized_quotes(book):
    assert_rows_equal(
        book.ask(order_book.normalized_quotes),
        [
            (at(0), "S", "V", 1.0, None),
            (at(1), "S", "V", None, None),
            *[(None, "S", "V", 1.0, 2.0)] * 2,
        ],
    )


def test_orders_with_recent_quotes(book):
    added_order = (at(1), "S", "V", "bid", 1.5, 5, "add")
    matched_rows = [
        (*added_order, at(0), 1.0, None),
        (*added_order, at(1), None, None),
    ] * 2
    unmatched_rows = [
        (at(2.000001), "S", "V", "ask", None, 5, "cancel", None, None, None),
        (None, "S", "V", "ask", 1.0, 5, "cancel", None, None, None),
    ]
    assert_rows_equal(
        book.ask(order_book.orders_with_recent_quotes), matched_rows + unmatched_rows
    )
    assert_rows_equal(book.ask(order_book.quoted_orders), matched_rows)
