"""Tests for inventory, dynamic pricing and purchase queries and jobs."""

from decimal import Decimal

import pytest

from freshet.plans.pricing import queries as pricing
from freshet.plans.pricing.jobs import PricingSalesJob
from freshet.plans.purchases import queries as purchases
from tests.support import (
    assert_rows_equal,
    at,
    change_row,
    messages,
    minute,
    make_records,
)

BASE, LOW_STOCK_PRICE, HIGH_STOCK_PRICE = map(Decimal, ("10.05", "12.06", "9.05"))

PRODUCTS = [
    change_row(
        "products", 1, 1, product_name="old", base_price=Decimal(1), stock_level=0
    ),
    change_row(
        "products", 2, 2, product_name="idle", stock_level=30, reorder_threshold=20
    ),
    change_row("products", 3, 3, product_name="gone", base_price=BASE, stock_level=5),
    change_row(
        "products",
        4,
        1,
        product_name="tea",
        base_price=BASE,
        stock_level=52,
        reorder_threshold=9,
    ),
    change_row("products", 5, 3, "delete"),
]
# The end-of-minute stock levels for tea are 50, 20, 19 and 51.
STOCK_MOVEMENTS = make_records(
    "product_id feed event_time quantity",
    *[(1, "purchase", at(0), 1)] * 2,
    (1, "purchase", at(60), 30),
    (1, "purchase", at(299), 1),
    (1, "purchase", at(hours=3), None),
    (1, "restock", at(59, hours=3), 32),
    (1, "purchase", None, 9),
    (3, "purchase", at(0), 4),
    (None, "purchase", at(0), None),
)
EXPECTED_REVENUE = [
    (1, "tea", 33, Decimal("333.66")),
    (3, None, 4, None),
    (None, None, None, None),
]
EXPECTED_EXCESS_STOCK = [
    (1, "tea", at(0), 89, 9, "Excess"),
    (1, "tea", at(hours=3), 51, 9, "Excess"),
    (2, "idle", None, 30, 20, "Normal"),
]
EXPECTED_ELASTICITY = [
    (1, "tea", BASE, 32, 128, Decimal("1286.40")),
    (1, "tea", LOW_STOCK_PRICE, 1, 4, Decimal("48.24")),
    (1, "tea", HIGH_STOCK_PRICE, None, None, None),
]


@pytest.fixture
def shop(site):
    site.add("db_changes", PRODUCTS)
    site.add("stock_feed", STOCK_MOVEMENTS)
    return site


def test_current_price_and_stock(shop):
    assert_rows_equal(
        shop.ask(pricing.current_price_and_stock),
        [
            (1, "tea", at(hours=3), 51, "High", BASE, HIGH_STOCK_PRICE),
            (2, "idle", None, 30, "Medium", None, None),
        ],
    )


def test_priced_purchases(shop):
    assert_rows_equal(
        shop.ask(pricing.priced_purchases).drop("customer_id"),
        [
            *[(1, at(0), 1, at(0), BASE)] * 2,
            (1, at(60), 30, at(60), BASE),
            (1, at(299), 1, at(240), LOW_STOCK_PRICE),
            (1, at(hours=3), None, at(hours=3), HIGH_STOCK_PRICE),
            (1, None, 9, None, None),
            (3, at(0), 4, None, None),
            (None, at(0), None, None, None),
        ],
    )


def test_revenue_excess_and_elasticity(shop):
    expected_ranked = [
        (*row, *ranks) for row, ranks in zip(EXPECTED_REVENUE, [(1, 2), (2, 1), (3, 3)])
    ]
    assert_rows_equal(shop.ask(pricing.revenue_at_dynamic_price), expected_ranked)
    assert_rows_equal(shop.ask(pricing.excess_inventory), EXPECTED_EXCESS_STOCK)
    assert_rows_equal(shop.ask(pricing.demand_elasticity), EXPECTED_ELASTICITY)


def test_late_movements_and_product_changes_reprice_stored_sales(site):
    batches = [
        (PRODUCTS[:3], STOCK_MOVEMENTS[3:4] + STOCK_MOVEMENTS[6:]),
        (PRODUCTS[3:], STOCK_MOVEMENTS[:2]),
        # The previous minute with a stock movement is hours earlier than these events.
        ([], STOCK_MOVEMENTS[4:6]),
        ([], STOCK_MOVEMENTS[2:3]),
    ]
    for products, movements in batches:
        site.add("db_changes", products)
        site.add("stock_feed", movements)
        job = site.job(PricingSalesJob).run()
    assert_rows_equal(job.read("takings"), EXPECTED_REVENUE)
    assert_rows_equal(job.read("excess_inventory"), EXPECTED_EXCESS_STOCK)
    assert_rows_equal(job.read("demand_elasticity"), EXPECTED_ELASTICITY)


def test_product_flows(site):
    inbound = [("a", at(0), 2), ("a", at(0), 2), ("a", at(60), None), (None, at(0), 1)]
    outbound = [("a", at(59), 3), ("b", at(0), 1), ("b", None, 1)]
    site.add(
        "topic_messages",
        messages("purchase_constant", make_records("prod ts quant_in", *inbound)),
    )
    outbound = make_records("prod ts quant_out", *outbound)
    site.add("topic_messages", messages("purchase_varying", outbound, 10))
    assert_rows_equal(
        site.ask(purchases.product_flows_per_minute),
        [
            ("a", *minute(0), 4, 3),
            ("a", *minute(1), None, None),
            ("b", *minute(0), None, 1),
        ],
    )
