"""Queries over a shop's stock movements and products."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.pricing import jobs, views
from freshet.session import materialize
from freshet.sources.source import Source


def dynamic_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream purchases and restocks to compute stock and price per product and minute."""
    return jobs.DynamicPricingJob.backfill(spark, folder).read("prices")


def current_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream movements and product changes to compute units sold and revenue per product."""
    return jobs.PricingSalesJob.backfill(spark, folder).read("takings")


def current_price_and_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's latest stock level, stock category and price."""
    return views.current_prices(*_load_movements_and_products(Source(spark, folder)))


def priced_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase with the dynamic price in effect at its event time."""
    source = Source(spark, folder)
    prices = materialize(
        views.dynamic_prices(views.stock_status(*_load_movements_and_products(source)))
    )
    return views.priced_purchases(source.feed("stock_feed", "purchase"), prices)


def revenue_at_dynamic_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold and revenue at dynamic prices per product, with a rank for each metric."""
    return views.with_ranks(views.takings(_price_totals(Source(spark, folder))))


def excess_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Sum stock per product and five-minute window, flagging sums over 1.5x the reorder threshold."""
    return views.excess_inventory(
        views.stock_status(*_load_movements_and_products(Source(spark, folder)))
    )


def demand_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold per product and dynamic price."""
    return views.demand_elasticity(_price_totals(Source(spark, folder)))


def _price_totals(source: Source) -> DataFrame:
    return views.price_totals(
        views.with_dynamic_price(
            views.stock_status(*_load_movements_and_products(source), "left")
        )
    )


def _load_movements_and_products(source: Source) -> tuple[DataFrame, DataFrame]:
    """Load per-minute stock movements and the current products."""
    events = source.feed("stock_feed", *views.MOVEMENT_FEEDS)
    return views.minute_movements(events), source.current("products")
