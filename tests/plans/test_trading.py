"""Threshold boundary tests for the markets, order book and betting plans."""

from decimal import Decimal

from freshet.plans.betting import jobs as betting
from freshet.plans.markets import queries as markets
from freshet.plans.order_book import jobs as order_book
from freshet.sinks.folders import VersionedTable
from freshet.sinks.outbox import decode_outbox_messages
from tests.support import assert_rows_equal, at


def market_row(feed: str, seconds: float, asset_id: int = 1, **fields: object) -> dict:
    prices = {
        name: Decimal(value) for name, value in fields.items() if name.endswith("price")
    }
    return (
        {"feed": feed, "asset_id": asset_id, "event_time": at(seconds)}
        | fields
        | prices
    )


def order_book_row(feed: str, seconds: float, **fields: object) -> dict:
    return {"feed": feed, "symbol": "S", "venue": "V", "ts_event": at(seconds)} | fields


def test_tick_statistics_round_half_away_from_zero(spark, site):
    ticks = [(0, "1.00"), (3, "1.01"), (6.000001, "-2.00")]
    site.add(
        "market_feed",
        [market_row("tick", seconds, price=price) for seconds, price in ticks],
    )
    stats_df = markets.tick_rolling_stats(spark, site.input)
    assert_rows_equal(
        stats_df.select("average_price", "rolling_volatility"),
        [
            (Decimal("1.00"), None),
            (Decimal("1.01"), Decimal("0.01")),
            (Decimal("-2.00"), None),
        ],
    )


def test_flags_require_values_strictly_above_thresholds(spark, site):
    volumes = {1: (1, 3), 2: (10, 31), 3: (1, None)}
    prices = {1: ("1.00", "1.05"), 2: ("1.00", "1.06"), 3: ("0.00", "9.00")}
    for asset_id in volumes:
        trades = [
            market_row("trade", 600 * n, asset_id, volume=v)
            for n, v in enumerate(volumes[asset_id])
        ]
        quotes = [
            market_row("quote", 300 * n, asset_id, price=p)
            for n, p in enumerate(prices[asset_id])
        ]
        site.add("market_feed", trades + quotes)
    unusual_df = markets.unusual_trade_volume(spark, site.input).filter(
        "unusual_volume"
    )
    assert_rows_equal(unusual_df.select("asset_id", "volume"), [(2, 31)])
    latest_df = markets.quote_flags(spark, site.input).filter(
        f"event_time = '{at(300)}'"
    )
    assert_rows_equal(
        latest_df.drop("event_time"),
        [(1, 0.05, False, False), (2, 0.06, True, False), (3, None, False, False)],
    )


def test_spoofing_requires_tight_spread_and_volume_strictly_below_threshold(
    spark, site
):
    # The second volume is just below 0.8 of the mean for assets 1 and 3, and equal to it for asset 2.
    cases = {1: (5, 8, "1.19"), 2: (2, 3, "1.19"), 3: (5, 8, "0.80")}
    for asset_id, (volume, previous_volume, ask) in cases.items():
        quote = market_row(
            "quote", 1, asset_id, rolling_volume=volume, bid_price="1.00", ask_price=ask
        )
        site.add(
            "market_feed",
            [market_row("quote", 0, asset_id, rolling_volume=previous_volume), quote],
        )
    flagged_df = markets.quote_flags(spark, site.input).filter("potential_spoofing")
    assert_rows_equal(flagged_df.select("asset_id"), [(1,)])


def test_late_quotes_trigger_then_update_spoofing_alert(site):
    def make_cancel(price: int, size: int) -> dict:
        return order_book_row(
            "order", 5, order_action="C", side="B", price=price, order_size=size
        )

    def make_quote(seconds: float) -> dict:
        return order_book_row(
            "quote", seconds, levels=[{"bid_px": 1000, "ask_px": 5000}]
        )

    batches = [
        [
            make_cancel(1009, 1001),
            make_cancel(1010, 1001),
            make_cancel(1000, 1000),
            make_quote(5),
            make_quote(3.999999),
        ],
        [make_quote(4)],
        [make_quote(7)],
        [make_quote(4)],
    ]
    for records in batches:
        site.add("book_records", records)
        job = site.job(order_book.SpoofingAlertJob).run()
    alerts_df = job.read("alerts")
    assert_rows_equal(alerts_df, [(at(5), "S", "V", 3)])
    feed_df = decode_outbox_messages(job.read("alert_feed"), alerts_df.schema)
    assert_rows_equal(feed_df, [(at(5), "S", "V", 2), (at(5), "S", "V", 3)])


def test_skipped_book_records_are_reported(spark, site):
    orders = [
        order_book_row("order", 0, order_action=action) for action in ("A", "a", None)
    ]
    quotes = [
        order_book_row("quote", 0, levels=levels) for levels in ([None], [], None)
    ]
    site.add("book_records", orders + quotes)
    assert order_book.normalize_orders(site.source, site.path("out")).count() == 1
    assert order_book.normalize_quotes(site.source, site.path("out")).count() == 1
    for report in ("skipped_orders", "skipped_quotes"):
        assert VersionedTable(spark, site.path(f"out/{report}")).read().count() == 2


def test_only_newer_price_revalues_position(site):
    def process_price(seconds: float, price: float | None):
        row = {
            "feed": "price",
            "position_id": 1,
            "event_time": at(seconds),
            "market_price": price,
        }
        site.add("betting_feed", [row])
        return site.job(betting.PositionRiskJob).run().read("risk_level_summary")

    position = {"position_id": 1, "stake_amount": 10, "fair_value": 1, "max_risk": 20}
    site.add("betting_feed", [{"feed": "position", **position}] * 2)
    assert_rows_equal(process_price(10, 3), [("Medium", 2, 40.0)])
    assert_rows_equal(process_price(9, 100), [("Medium", 2, 40.0)])
    assert_rows_equal(process_price(11, None), [("Low", 2, None)])


def test_backdated_win_removes_bettor_from_high_risk_users(site):
    def ingest_and_count_high_risk(*rows: dict) -> int:
        site.add("betting_feed", [{"user_id": 1, **row} for row in rows])
        return (
            site.job(betting.BettingBehaviorJob).run().read("high_risk_users").count()
        )

    profile = {"feed": "profile", "avg_bet_size": 2}
    position = {"feed": "position", "stake_amount": 11}
    assert (
        ingest_and_count_high_risk(
            profile, position, {"feed": "bet", "profit_loss": -1, "event_time": at()}
        )
        == 1
    )
    assert (
        ingest_and_count_high_risk(
            {"feed": "bet", "profit_loss": 1, "event_time": at(days=-10)}
        )
        == 0
    )
