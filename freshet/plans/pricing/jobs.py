"""Streaming jobs that compute a shop's dynamic prices and sales revenue."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from freshet.operators.joins import without
from freshet.plans.pricing import views
from freshet.session import materialize
from freshet.sources.database import Database
from freshet.sources.inputs import changes, feed
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job
from freshet.streaming.revision import RecomputeRange
from freshet.streaming.scope import EVERYTHING, Scope

PRODUCT_PERIOD_KEYS = ("product_id", "window_start")


@dataclass(kw_only=True)
class DynamicPricingJob(Job):
    """Track each product's stock per minute, and set its price from the stock level.

    Products are snapshotted once, in the first batch: from `product_query` if `database` is set,
    otherwise from the change log in the input folder. A stock movement triggers a recompute of its
    product from that minute onward, starting from the preceding stored minute.
    """

    database: Database | None = None
    product_query: str = "SELECT * FROM products"

    inputs = {"events": feed("stock_feed", *views.MOVEMENT_FEEDS)}
    append_tables = ("products",)
    keyed_tables = dict.fromkeys(
        ("movements", "stock_status", "prices"), views.PRODUCT_MINUTE_KEYS
    )
    sorted_by = {
        "products": views.PRODUCT_KEYS,
        "stock_status": views.PRODUCT_MINUTE_KEYS,
    }

    def update(self, batch: Batch) -> None:
        if batch.is_first:
            batch.append("products", self._products().select(*views.PRODUCT_COLUMNS))
        batch.accumulate("movements", views.minute_movements(batch["events"]))
        stale_scope, status = _recompute_stock_status(
            batch, batch.read("products").limit(0), "right"
        )
        batch.replace("stock_status", stale_scope, status)
        batch.replace("prices", stale_scope, views.dynamic_prices(status))

    def _products(self) -> DataFrame:
        if self.database:
            return self.database.snapshot(self.spark, self.product_query, "product_id")
        return self.source.current("products")


class PricingSalesJob(Job):
    """Incrementally maintain revenue at dynamic prices, excess inventory and demand per price.

    A late movement reprices its product from that minute onward; a product change reprices its
    full history. Totals are updated by retracting the old rows and adding the recomputed ones.
    """

    inputs = {
        "events": feed("stock_feed", *views.MOVEMENT_FEEDS),
        "products": changes("products"),
    }
    mirrors = ("products",)
    keyed_tables = {
        "movements": views.PRODUCT_MINUTE_KEYS,
        "stock_status": views.PRODUCT_MINUTE_KEYS,
        "price_totals": views.PRODUCT_PRICE_KEYS,
        "takings": views.PRODUCT_KEYS,
        "demand_elasticity": views.PRODUCT_KEYS,
        "excess_inventory": PRODUCT_PERIOD_KEYS,
    }
    sorted_by = {"stock_status": views.PRODUCT_MINUTE_KEYS}

    def update(self, batch: Batch) -> None:
        batch.mirror("products")
        batch.accumulate("movements", views.minute_movements(batch["events"]))
        stale_scope, status = _recompute_stock_status(
            batch, batch.delta("products"), "full"
        )
        batch.replace(
            "stock_status",
            stale_scope,
            views.with_period(views.with_dynamic_price(status)),
        )

        totals_delta = views.price_totals(batch.delta("stock_status"))
        batch.accumulate(
            "price_totals", totals_delta, finish=lambda df: df.filter("minutes > 0")
        )
        batch.refresh("excess_inventory", views.excess_inventory, "stock_status")
        batch.refresh("takings", views.takings, "price_totals")
        batch.refresh("demand_elasticity", views.demand_elasticity, "price_totals")


def _recompute_stock_status(
    batch: Batch, changed_products: DataFrame, how: str
) -> tuple[Scope, DataFrame]:
    """Return the product-minute scope invalidated by the batch and its new `stock_status` rows."""
    if batch.is_first:
        return EVERYTHING, views.stock_status(
            batch.read("movements"), batch.read("products"), how
        )
    rebuild_scope = batch.scope(views.PRODUCT_KEYS, changed_products)
    incremental_movements = without(batch.written("movements"), rebuild_scope.keys)
    recompute_range = RecomputeRange(
        batch, incremental_movements, views.PRODUCT_KEYS, "inventory_window"
    )
    movements = recompute_range.onward("movements").unionByName(
        batch.read("movements", rebuild_scope)
    )
    movements = materialize(movements)

    affected_scope = batch.scope(views.PRODUCT_KEYS, movements, rebuild_scope.keys)
    previous_status = recompute_range.preceding("stock_status")
    products = views.carry_forward_opening_stock(
        batch.read("products", affected_scope), previous_status
    )
    # Also invalidate the null-window row stored for products that previously had no movements.
    stale_keys = movements.unionByName(affected_scope.keys, allowMissingColumns=True)
    status = materialize(views.stock_status(movements, products, how))
    return batch.scope(views.PRODUCT_MINUTE_KEYS, stale_keys), status
