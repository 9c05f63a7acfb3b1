"""Views of a shop's purchases, restocks and products.

Events are pre-aggregated to one row per product and minute, so best-selling products do not skew
the running totals and joins.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    create_map,
    isnotnull,
    lit,
    nvl2,
    when,
    zeroifnull,
)

from freshet.functions.numbers import MONEY_TYPE, PRICE_TYPE
from freshet.functions.time import MINUTE, window_start
from freshet.operators.asof import asof_join
from freshet.operators.joins import drop_nulls
from freshet.operators.ranking import add_global_rank
from freshet.operators.windows import running_total

PRODUCT_KEYS = ("product_id",)
PRODUCT_MINUTE_KEYS = ("product_id", "inventory_window")
PRODUCT_PRICE_KEYS = ("product_id", "product_name", "_listed", "new_price")
MOVEMENT_FEEDS = ("purchase", "restock")

# Stock is low below LOW_STOCK, medium up to and including MEDIUM_STOCK, and high otherwise.
LOW_STOCK, MEDIUM_STOCK = 20, 50
PRICE_FACTORS = {
    "Low": Decimal("1.20"),
    "Medium": Decimal("1.00"),
    "High": Decimal("0.90"),
}

PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "base_price",
    "stock_level",
    "reorder_threshold",
)
PRICE_COLUMNS = (
    "product_id",
    "product_name",
    "inventory_window",
    "current_inventory",
    "stock_level_category",
    "base_price",
    "new_price",
)


def minute_movements(events: DataFrame) -> DataFrame:
    """Aggregate `MOVEMENT_FEEDS` events per product and minute.

    Returns the purchase count, units purchased and units restocked.
    """
    is_purchase = col("feed") == "purchase"
    quantity = col("quantity")
    return (
        drop_nulls(events, "event_time")
        .groupBy(
            *PRODUCT_KEYS, window_start("event_time", MINUTE).alias("inventory_window")
        )
        .agg(
            count_if(is_purchase).alias("purchases"),
            F.sum(when(is_purchase, quantity)).alias("purchased"),
            F.sum(when(~is_purchase, quantity)).alias("restocked"),
        )
    )


def stock_status(
    movements: DataFrame, products: DataFrame, how: str = "right"
) -> DataFrame:
    """Return each product's closing stock and stock category for every minute with a movement.

    `how` is the join type from movements to products. With the default right join, a product with
    no movements gets one row with a null window, and movements of unknown products are dropped.
    """
    net_movements = movements.withColumn(
        "moved", running_total(_net_units(), PRODUCT_KEYS, "inventory_window")
    )
    return _with_stock(net_movements, products, how)


def carry_forward_opening_stock(products: DataFrame, status: DataFrame) -> DataFrame:
    """Set each product's opening stock from its row in `status` (at most one), if present."""
    closing_stock = status.select(
        *PRODUCT_KEYS, "inventory_window", "current_inventory"
    )
    opening_stock = nvl2("inventory_window", "current_inventory", "stock_level")
    return products.join(closing_stock, "product_id", "left").withColumn(
        "stock_level", opening_stock
    )


def with_period(status: DataFrame) -> DataFrame:
    """Add `window_start` for the five-minute window used to aggregate stock."""
    return status.withColumn(
        "window_start", window_start("inventory_window", 5 * MINUTE)
    )


def with_dynamic_price(status: DataFrame) -> DataFrame:
    """Add `new_price`: the base price adjusted by the stock category, rounded to cents."""
    factor_map = create_map(
        *(lit(value) for entry in PRICE_FACTORS.items() for value in entry)
    )
    price = F.round(col("base_price") * factor_map[col("stock_level_category")], 2)
    return status.withColumn("new_price", price.cast(PRICE_TYPE))


def dynamic_prices(status: DataFrame) -> DataFrame:
    """Build the price list by adding the dynamic price to each `stock_status` row."""
    return with_dynamic_price(status).select(*PRICE_COLUMNS)


def current_prices(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Return the latest `dynamic_prices` row per product, using only its total net movement."""
    totals = movements.groupBy(*PRODUCT_KEYS).agg(
        F.max("inventory_window").alias("inventory_window"),
        F.sum(_net_units()).alias("moved"),
    )
    return dynamic_prices(_with_stock(totals, products, "right"))


def priced_purchases(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each purchase to the latest price set at or before its event time, if any."""
    effective_prices = prices.select(*PRODUCT_KEYS, "inventory_window", "new_price")
    return asof_join(
        purchases, effective_prices, PRODUCT_KEYS, "event_time", "inventory_window"
    )


def price_totals(priced_status: DataFrame) -> DataFrame:
    """Compute additive totals of active minutes, purchases and units per product and price.

    Every minute with a purchase has its own price, so no per-purchase price lookup is needed.
    Rows with a `weight` of -1 are retractions.
    """
    weight = col("weight") if "weight" in priced_status.columns else lit(1)
    return (
        drop_nulls(priced_status, "inventory_window")
        .groupBy(*PRODUCT_PRICE_KEYS)
        .agg(
            F.sum(weight).alias("minutes"),
            F.sum(col("purchases") * weight).alias("purchases"),
            F.sum(zeroifnull("purchased") * weight).alias("units"),
            F.sum(isnotnull("purchased").cast("int") * weight).alias(
                "minutes_with_units"
            ),
        )
    )


def takings(totals: DataFrame) -> DataFrame:
    """Sum units and revenue per purchased product; unknown products have null name and revenue."""
    return (
        totals.filter(col("purchases") > 0)
        .groupBy(*PRODUCT_KEYS, "product_name")
        .agg(
            F.sum(_units_sold()).alias("total_purchased"),
            F.sum(_units_sold() * col("new_price"))
            .cast(MONEY_TYPE)
            .alias("total_profit"),
        )
    )


def with_ranks(totals: DataFrame) -> DataFrame:
    """Add ascending ranks by revenue and by units sold to the output of `takings`."""
    sort_orders = {
        rank_column: [asc_nulls_last(measure), asc_nulls_last("product_id")]
        for rank_column, measure in (
            ("profit_rank", "total_profit"),
            ("units_rank", "total_purchased"),
        )
    }
    for rank_column, order_by in sort_orders.items():
        totals = add_global_rank(totals, order_by, rank_column)
    return totals


def excess_inventory(status: DataFrame, factor: Decimal = Decimal("1.5")) -> DataFrame:
    """Sum per-minute stock levels by product and five-minute window, and flag excess inventory.

    A window is flagged when its sum exceeds `factor` times the product's reorder threshold.
    """
    is_excess = col("current_inventory") > col("reorder_level") * lit(factor)
    return (
        with_period(status.filter("_listed"))
        .groupBy(*PRODUCT_KEYS, "product_name", "window_start")
        .agg(
            F.sum("current_inventory").alias("current_inventory"),
            F.max("reorder_threshold").alias("reorder_level"),
        )
        .withColumn("inventory_status", when(is_excess, "Excess").otherwise("Normal"))
    )


def demand_elasticity(totals: DataFrame) -> DataFrame:
    """Return units sold per known product and price, from `price_totals`.

    `total_quantity` and `total_revenue` weight each purchase by the number of minutes in which
    its product had a stock movement.
    """
    active_minutes = F.sum("minutes").over(Window.partitionBy(*PRODUCT_KEYS))
    return (
        totals.filter("_listed")
        .withColumn("total_quantity", _units_sold() * active_minutes)
        .filter(col("purchases") > 0)
        .select(
            *PRODUCT_KEYS,
            "product_name",
            col("new_price").alias("price_range"),
            _units_sold().alias("units_sold"),
            "total_quantity",
            (col("total_quantity") * col("new_price"))
            .cast(MONEY_TYPE)
            .alias("total_revenue"),
        )
    )


def _units_sold() -> Column:
    return when(col("minutes_with_units") > 0, col("units"))


def _net_units() -> Column:
    return zeroifnull("restocked") - zeroifnull("purchased")


def _with_stock(net_movements: DataFrame, products: DataFrame, how: str) -> DataFrame:
    """Compute current stock and its category from opening stock plus cumulative net movement."""
    product_details = products.select(*PRODUCT_COLUMNS, lit(True).alias("_listed"))
    stock = col("stock_level") + zeroifnull("moved")
    category = (
        when(stock < LOW_STOCK, "Low")
        .when(stock <= MEDIUM_STOCK, "Medium")
        .otherwise("High")
    )
    return (
        net_movements.join(product_details, "product_id", how)
        .withColumns({"current_inventory": stock, "stock_level_category": category})
        .drop("moved", "stock_level")
    )
