"""Streaming jobs over a shop database's change log."""

from freshet.operators.windows import WINDOW
from freshet.plans.shop import views
from freshet.sources.inputs import changes
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job

USER, PRODUCT = ("user_id",), ("product_id",)
PRODUCT_MINUTE_KEYS = (*PRODUCT, *WINDOW)


class TopSpendersJob(Job):
    """Incrementally maintain the top ten spenders as sales and users are upserted or deleted."""

    mirrors = ("users", "sales")
    inputs = {
        "users": changes("users", "username", "email", "last_login"),
        "sales": changes("sales", "user_id", "total_price"),
    }
    keyed_tables = {
        "spending_totals": USER,
        "spenders": USER,
        "top_spenders": ("spend_rank",),
    }
    sorted_by = {"spenders": USER}

    def update(self, batch: Batch) -> None:
        batch.mirror(*self.mirrors)
        _rank_spenders(batch)


class ShopJob(Job):
    """Mirror users, products and sales from one change stream and maintain their aggregates."""

    mirrors = ("users", "products", "sales")
    inputs = {name: changes(name) for name in mirrors}
    append_tables = ("product_sales",)
    keyed_tables = {
        **TopSpendersJob.keyed_tables,
        "sales_summary": ("sale_id",),
        "active_users": WINDOW,
        "quantity_totals": PRODUCT_MINUTE_KEYS,
        "named_quantities": PRODUCT_MINUTE_KEYS,
        "units_sold": (*views.PRODUCT_NAME_KEYS, *WINDOW),
        "top_products": ("sales_rank",),
    }
    sorted_by = {**TopSpendersJob.sorted_by, "named_quantities": PRODUCT_MINUTE_KEYS}

    def update(self, batch: Batch) -> None:
        batch.mirror(*self.mirrors)
        quantity_deltas = views.quantity_totals(batch.delta("sales"))
        batch.accumulate(
            "quantity_totals", quantity_deltas, finish=views.with_known_values
        )
        login_deltas = views.login_totals(batch.delta("users"))
        batch.accumulate("active_users", login_deltas, finish=views.active_users)
        _rank_spenders(batch)
        _summarise_sales(batch)
        _rank_products(batch)


def _summarise_sales(batch: Batch) -> None:
    """Recompute `sales_summary` only for changed sales and sales of inserted or deleted products."""
    batch.append_new(
        "product_sales", batch.written("sales").select(*PRODUCT, "sale_id")
    )
    net_weights = batch.delta("products").groupBy(*PRODUCT).sum("weight")
    product_scope = batch.scope(PRODUCT, net_weights.filter("`sum(weight)` <> 0"))
    affected_sales = batch.previous("product_sales", product_scope)
    stale_scope = batch.scope(["sale_id"], batch.delta("sales"), affected_sales)
    sales = batch.read("sales", stale_scope)
    products = batch.read("products", batch.scope(PRODUCT, sales))
    batch.replace("sales_summary", stale_scope, views.sales_summary(sales, products))


def _rank_spenders(batch: Batch) -> None:
    spending_deltas = views.spending_totals(batch.delta("sales"))
    batch.accumulate("spending_totals", spending_deltas, finish=views.with_known_values)
    batch.refresh("spenders", views.spenders, "spending_totals", "users")
    batch.rank(
        "top_spenders", "spenders", views.top_spenders_order(), views.TOP_SPENDERS
    )


def _rank_products(batch: Batch) -> None:
    affected_totals = batch.previous(
        "quantity_totals", batch.touched(PRODUCT, "products")
    )
    stale_scope = batch.scope(
        PRODUCT_MINUTE_KEYS, batch.delta("quantity_totals"), affected_totals
    )
    totals = batch.read("quantity_totals", stale_scope)
    products = batch.read("products", batch.scope(PRODUCT, totals))
    batch.replace(
        "named_quantities", stale_scope, views.named_quantities(totals, products)
    )
    units_sold_deltas = views.units_sold(batch.delta("named_quantities"))
    batch.accumulate(
        "units_sold", units_sold_deltas, finish=lambda df: df.filter("_products > 0")
    )
    batch.rank(
        "top_products", "units_sold", views.top_products_order(), views.TOP_PRODUCTS
    )
