"""Test pricing, inventory, billing, marketing and purchases against hand-computed results."""

from datetime import datetime
from decimal import Decimal

from freshet.functions.time import DAY
from freshet.plans.energy import jobs as energy_jobs
from freshet.plans.energy import queries as energy
from freshet.plans.marketing.jobs import MarketingJob
from freshet.plans.pricing.jobs import DynamicPricingJob
from freshet.plans.purchases import queries as purchases
from freshet.plans.shop.jobs import TopSpendersJob
from freshet.plans.warehouse.jobs import WarehouseInventoryJob
from tests.support import assert_rows_equal, at, change_row, messages


def test_late_purchase_reprices_later_windows_for_jdbc_products(spark, site, database):
    spark.createDataFrame(
        [(1, "lamp", Decimal("0.05"), 52, 5), (2, "unsold", Decimal("10"), 19, 5)],
        """product_id bigint, product_name string, base_price decimal(18,2), stock_level int,
        reorder_threshold int""",
    ).write.jdbc(database.url, "products")

    def run_pricing(*sales: tuple[int, int]):
        sale = {"feed": "purchase", "product_id": 1}
        rows = [
            sale | {"event_time": at(minutes=n), "quantity": units}
            for n, units in sales
        ]
        site.add("stock_feed", rows)
        prices_df = site.job(DynamicPricingJob, database=database).run().read("prices")
        return prices_df.selectExpr(
            "current_inventory", "stock_level_category", "string(new_price)"
        )

    unsold = (19, "Low", "12.00")
    assert_rows_equal(
        run_pricing((1, 1), (2, 31)),
        [(51, "High", "0.05"), (20, "Medium", "0.05"), unsold],
    )
    assert_rows_equal(
        run_pricing((0, 1)),
        [(51, "High", "0.05"), (50, "Medium", "0.05"), (19, "Low", "0.06"), unsold],
    )


def test_sales_lookback_window_follows_as_of_time(site):
    def make_item(product_id: int, **values: object) -> dict:
        return {"warehouse_id": 1, "product_id": product_id, **values}

    inventory = [
        make_item(product_id, feed="inventory", stock_level=7)
        for product_id in (1, 2, 3)
    ]
    sales = [make_item(1, feed="sale", quantity=2, event_time=at())]
    site.add(
        "stock_feed",
        [*inventory, *sales, make_item(2, feed="sale", quantity=0, event_time=at(1))],
    )

    def run_forecast(as_of: datetime):
        forecast_df = (
            site.job(WarehouseInventoryJob, as_of=as_of).run().read("stock_forecast")
        )
        return forecast_df.select("product_id", "stock_days_remaining")

    assert_rows_equal(run_forecast(at() + DAY), [(1, 3), (2, 0), (3, None)])
    assert_rows_equal(run_forecast(at() + 7 * DAY), [(1, None), (2, 0), (3, None)])
    assert_rows_equal(run_forecast(at() + DAY), [(1, 3), (2, 0), (3, None)])


def readings(event_time: datetime, consumed: float, produced: float = 0) -> list[dict]:
    energy_by_feed = {"consumed": consumed, "produced": produced}
    return [
        {"meter_id": 1, "event_time": event_time, "feed": f, "energy": e}
        for f, e in energy_by_feed.items()
    ]


def test_price_plan_change_recomputes_bills(site):
    def run_billing(seq: int, plan: str):
        site.add(
            "db_changes", [change_row("customers", seq, 1, meter_id=1, price_plan=plan)]
        )
        return (
            site.job(energy_jobs.EnergyBillingJob).run().read("bills").drop("meter_id")
        )

    # Windows are billed by end time: the first falls in peak hours, and the second in March.
    site.add("meter_readings", readings(datetime(2024, 2, 29, 15, 55), 250))
    site.add("meter_readings", readings(datetime(2024, 2, 29, 23, 55), 5, produced=15))
    february = datetime(2024, 2, 1)
    march = datetime(2024, 3, 1)
    assert_rows_equal(
        run_billing(1, "tier"),
        [("tier", february, 250.0, 60.0), ("tier", march, -10.0, -2.0)],
    )
    tou_plan = "time of use"
    assert_rows_equal(
        run_billing(2, tou_plan),
        [(tou_plan, february, 250.0, 100.0), (tou_plan, march, -10.0, -2.0)],
    )


def test_bill_estimate_excludes_partial_day_and_handles_leap_years(spark, site):
    site.add(
        "db_changes", [change_row("customers", 1, 1, meter_id=1, price_plan="tier")]
    )
    site.add("meter_readings", readings(datetime(2024, 2, 10), 100))
    assert energy.estimated_tier_bill(spark, site.input).isEmpty()
    site.add("meter_readings", readings(datetime(2024, 2, 11), 999))
    estimate_df = energy.estimated_tier_bill(spark, site.input)
    assert_rows_equal(estimate_df, [(1, datetime(2024, 2, 1), 290.0, 76.0)])


def test_late_campaign_deduplicates_event_counts_but_not_revenue(site):
    event = {
        "feed": "event",
        "event_time": at(),
        "event_id": "e",
        "event_type": "conversion",
    }
    site.add("marketing_feed", [event | {"campaign_id": "c", "amount": Decimal(5)}] * 2)
    assert site.job(MarketingJob).run().read("campaign_performance").isEmpty()

    site.add(
        "marketing_feed",
        [{"feed": "campaign", "campaign_id": "c", "campaign_name": "May"}],
    )
    job = site.job(MarketingJob).run()
    performance_df = job.read("campaign_performance").select(
        "conversions", "ctr", "conversion_rate"
    )
    assert_rows_equal(performance_df, [(1, None, None)])
    assert_rows_equal(job.campaign_revenue(), [(at(), "May", Decimal("10.00"))])


def test_deleting_top_spender_promotes_next_user_into_top_ten(site):
    users = [change_row("users", n, n, last_login=at()) for n in range(1, 12)]
    sales = [
        change_row("sales", 20 + n, n, user_id=n, total_price=Decimal(n))
        for n in range(1, 12)
    ]
    site.add("db_changes", users + sales)
    site.job(TopSpendersJob).run()
    site.add("db_changes", [change_row("users", 99, 11, "delete")])
    top_df = site.job(TopSpendersJob).run().read("top_spenders")
    assert_rows_equal(
        top_df.select("spend_rank", "user_id"),
        [(rank, 11 - rank) for rank in range(1, 11)],
    )


def test_purchase_balances_sum_over_all_joined_pairs(spark, site):
    inbound = [{"customer_id": "01", "quant_in": n, "tot_amnt_in": 1.5} for n in (1, 2)]
    outbound = [{"customer_id": "01", "quant_out": n} for n in (1, 1, None)]
    site.add(
        "topic_messages",
        messages("purchase_constant", [*inbound, {"customer_id": "1"}]),
    )
    site.add("topic_messages", messages("purchase_varying", outbound, 10))
    assert_rows_equal(
        purchases.purchase_balances(spark, site.input), [("01", 3 * 3 - 2 * 2, None)]
    )
