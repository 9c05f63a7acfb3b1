"""Streaming jobs over warehouse stock counts and sales."""

from freshet.operators.windows import temporal_filter
from freshet.plans.warehouse import views
from freshet.sources.inputs import feed_inputs
from freshet.streaming.batch import Batch
from freshet.streaming.job import ClockedJob

# `product_id` has far higher cardinality than `warehouse_id`, so it is more selective in lookups.
PRODUCT_FIRST_KEY = ("product_id", "warehouse_id")


class RecentSalesJob(ClockedJob):
    """Maintain rolling seven-day sales per warehouse and product as sales arrive and expire."""

    inputs = feed_inputs("stock_feed", "sale")
    append_tables = ("sales",)
    keyed_tables = {"recent_sales": views.ITEM_KEY}
    sorted_by = dict.fromkeys(
        ("sales", "recent_sales", "inventory_status"), PRODUCT_FIRST_KEY
    )

    def update(self, batch: Batch) -> None:
        batch.append("sales", batch["sale"])
        previous_as_of, as_of = self.clock(batch)
        # Only sales between the old and new cutoffs expire, or re-enter if the clock moves back.
        boundary_sales = temporal_filter(
            batch.previous("sales"),
            "event_time",
            min(previous_as_of, as_of),
            lower=-views.SALES_PERIOD,
            upper=abs(as_of - previous_as_of) - views.SALES_PERIOD,
            closed="right",
        )
        boundary_sales = (
            boundary_sales.limit(0) if as_of == previous_as_of else boundary_sales
        )
        affected_keys = batch.scope(
            views.ITEM_KEY, batch.written("sales"), boundary_sales
        )
        batch.replace(
            "recent_sales",
            affected_keys,
            views.recent_sales(batch.read("sales", affected_keys), as_of),
        )


class WarehouseInventoryJob(RecentSalesJob):
    """Flag stock counts that need a reorder and estimate their stock coverage."""

    inputs = feed_inputs("stock_feed", "sale", "inventory")
    append_tables = ("sales", "stock_counts", "inventory_status")
    keyed_tables = {"recent_sales": views.ITEM_KEY, "stock_forecast": views.ITEM_KEY}

    def update(self, batch: Batch) -> None:
        batch.append("stock_counts", batch["inventory"])
        super().update(batch)
        batch.append(
            "inventory_status", views.inventory_status(batch.written("stock_counts"))
        )
        batch.enrich(
            "stock_forecast", views.stock_forecast, "inventory_status", "recent_sales"
        )
