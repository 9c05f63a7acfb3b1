"""Views of a shop's current users, products and sales.

The aggregations expect a `weight` column: 1 for a current row and -1 for a row retracted by an
update or delete. This lets a job update totals incrementally without rescanning a hot key's history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc, lit, when

from freshet.functions.numbers import MONEY_TYPE
from freshet.functions.time import MINUTE
from freshet.operators.joins import skew_join
from freshet.operators.ranking import SortOrder, top_k_overall, top_k_per_group
from freshet.operators.windows import WINDOW, group_by_window, add_tumbling_window

PRODUCT_NAME_KEYS = ("category", "product_name")
TOP_PRODUCTS, TOP_SPENDERS = 5, 10


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Add a `weight` of 1 so current rows can be passed to the weighted aggregations."""
    return df.withColumn("weight", lit(1))


def sales_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return total and mean price per sale, product and minute; a sale is one row, so both are its price."""
    matched_sales = skew_join(
        sales, products.select("product_id"), ["product_id"], "left_semi"
    )
    return add_tumbling_window(matched_sales, "sale_timestamp", MINUTE).selectExpr(
        "sale_id",
        "product_id",
        "total_price AS total_sales",
        "total_price AS average_revenue_per_sale",
        *WINDOW,
    )


def product_revenue(summary: DataFrame) -> DataFrame:
    """Aggregate `sales_summary` by product and minute."""
    return summary.groupBy("product_id", *WINDOW).agg(
        F.sum("total_sales").cast(MONEY_TYPE).alias("total_sales"),
        avg(col("total_sales").cast("double")).alias("average_revenue_per_sale"),
    )


def login_totals(users: DataFrame) -> DataFrame:
    """Count users by the minute of their last login."""
    return group_by_window(users, [], "last_login", MINUTE).agg(
        F.sum("weight").alias("total_active_users")
    )


def active_users(totals: DataFrame) -> DataFrame:
    """Filter `login_totals` to minutes with at least one user."""
    return totals.filter(col("total_active_users") > 0)


def quantity_totals(sales: DataFrame) -> DataFrame:
    """Sum the units sold per product and minute."""
    return group_by_window(sales, ["product_id"], "sale_timestamp", MINUTE).agg(
        *_weighted_total(col("quantity").cast("bigint"), "bigint")
    )


def spending_totals(sales: DataFrame) -> DataFrame:
    """Return total spending per user."""
    return sales.groupBy("user_id").agg(
        *_weighted_total(col("total_price"), MONEY_TYPE)
    )


def with_known_values(totals: DataFrame) -> DataFrame:
    """Filter quantity or spending totals to those with at least one remaining non-null input."""
    return totals.filter(col("known_values") > 0)


def named_quantities(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Join `quantity_totals` to current products to add their category and name."""
    product_names = products.select("product_id", *PRODUCT_NAME_KEYS)
    return skew_join(with_known_values(totals), product_names, ["product_id"])


def units_sold(quantities: DataFrame) -> DataFrame:
    """Sum weighted `named_quantities` by category, product name and minute."""
    return quantities.groupBy(*PRODUCT_NAME_KEYS, *WINDOW).agg(
        F.sum(col("total") * col("weight")).alias("total_quantity_sold"),
        F.sum("weight").alias("_products"),
    )


def spenders(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Join `spending_totals` to current users, with the one-minute window of their last login."""
    return (
        add_tumbling_window(users, "last_login", MINUTE)
        .join(with_known_values(totals), "user_id")
        .select(
            "user_id", "username", "email", col("total").alias("total_spent"), *WINDOW
        )
    )


def top_products_order() -> SortOrder:
    return [
        desc("total_quantity_sold"),
        "window_start",
        *map(asc_nulls_last, PRODUCT_NAME_KEYS),
    ]


def top_spenders_order() -> SortOrder:
    return [desc("total_spent"), "user_id"]


def top_products(
    totals: DataFrame,
    products: DataFrame,
    k: int = TOP_PRODUCTS,
    per_minute: bool = False,
) -> DataFrame:
    """Return the top `k` (category, name, minute) groups by units sold, overall or per minute."""
    product_totals = units_sold(
        with_unit_weight(named_quantities(totals, products))
    ).drop("_products")
    return _select_top_k(
        product_totals, top_products_order(), k, "sales_rank", per_minute
    )


def top_spenders(
    totals: DataFrame, users: DataFrame, k: int = TOP_SPENDERS, per_minute: bool = False
) -> DataFrame:
    """Return the top `k` users by total spending, overall or per minute of their last login."""
    return _select_top_k(
        spenders(totals, users), top_spenders_order(), k, "spend_rank", per_minute
    )


def _weighted_total(value: Column, total_type: str) -> list[Column]:
    weight = col("weight")
    return [
        F.sum(value * weight).cast(total_type).alias("total"),
        F.sum(when(value.isNotNull(), weight).otherwise(0)).alias("known_values"),
    ]


def _select_top_k(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str, per_minute: bool
) -> DataFrame:
    if per_minute:
        return top_k_per_group(df, ["window_start"], order_by, k, rank_col).select(
            rank_col, *df.columns
        )
    return top_k_overall(df, order_by, k, rank_col)
