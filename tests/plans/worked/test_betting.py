"""Tests for betting queries over positions, prices and bets."""

import pytest

from freshet.plans.betting import queries as betting
from tests.support import assert_rows_equal, at, make_records

NOW, WEEK_AGO = at(hours=1), at(hours=1, days=-7)


@pytest.fixture
def feed(site):
    positions = make_records(
        "position_id user_id league stake_amount fair_value",
        *[(1, 7, "A", 10.0, 1.0)] * 2,
        (2, 7, "A", 5.0, 1.0),
        (3, None, None, None, 1.0),
        (4, 8, "A", 1.0, 1.0),
        (None, 8, "A", 2.0, 1.0),
        feed="position",
    )
    prices = make_records(
        "position_id bookmaker event_time market_price",
        *[(1, "x", WEEK_AGO, 2.0)] * 2,
        (1, "x", WEEK_AGO, None),
        (1, "x", None, 9.0),
        (2, "x", WEEK_AGO, 9.0),
        (3, None, at(0), 5.0),
        (3, None, at(61), None),
        (4, "X", NOW, 3.0),
        (None, "x", NOW, 1.0),
        feed="price",
    )
    bets = make_records(
        "user_id bet_result profit_loss",
        *[(7, "Win", 4.0)] * 2,
        (7, "Loss", -2.0),
        (7, "win", None),
        (None, None, None),
        feed="bet",
    )
    site.add("betting_feed", positions + prices + bets)
    return site


def test_betting_patterns(feed):
    expected = [(7, 4, 2, 1, 2.0, 6.0), (None, 1, 0, 0, None, None)]
    assert_rows_equal(feed.ask(betting.betting_patterns), expected)


def test_user_exposure(feed):
    assert_rows_equal(
        feed.ask(betting.user_exposure), [(7, 25.0, 3), (8, 3.0, 2), (None, None, 1)]
    )


def test_bookmaker_latest_and_mean_prices(feed):
    assert_rows_equal(
        feed.ask(betting.bookmaker_latest_prices),
        [
            *[(1, None, "A", "x", 2.0, WEEK_AGO)] * 2,
            (2, None, "A", "x", 9.0, WEEK_AGO),
            (3, None, None, None, None, at(61)),
            (4, None, "A", "X", 3.0, NOW),
        ],
    )
    expected_means = [("x", 3, 13 / 3), (None, 1, None), ("X", 1, 3.0)]
    assert_rows_equal(feed.ask(betting.bookmaker_mean_price), expected_means)


def test_last_week_window_includes_start_and_excludes_end(feed):
    expected = [("A", WEEK_AGO, 20.0), (None, at(60), None)]
    assert_rows_equal(feed.ask(betting.league_profit_last_week), expected)
