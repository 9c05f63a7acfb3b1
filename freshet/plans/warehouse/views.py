"""Views of warehouse stock counts and sales."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from freshet.functions.numbers import truncated_quotient
from freshet.functions.time import DAY
from freshet.operators.joins import skew_join
from freshet.operators.windows import temporal_filter

ITEM_KEY = ("warehouse_id", "product_id")
SALES_PERIOD = 7 * DAY


def inventory_status(stock_counts: DataFrame) -> DataFrame:
    """Return all stock counts, flagging those at or below their reorder point."""
    needs_reorder = col("stock_level") <= col("reorder_point")
    return stock_counts.select(
        *ITEM_KEY,
        col("event_time").alias("last_update"),
        "stock_level",
        "reorder_point",
        when(needs_reorder, "Reorder Needed")
        .otherwise("Stock Sufficient")
        .alias("reorder_status"),
    )


def recent_sales(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return units sold and the last sale time per warehouse and product.

    Only sales after `as_of - SALES_PERIOD` are included.
    """
    return (
        temporal_filter(
            sales, "event_time", as_of, lower=-SALES_PERIOD, closed="neither"
        )
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.max("event_time").alias("last_sale"),
        )
    )


def stock_forecast(status: DataFrame, recent: DataFrame) -> DataFrame:
    """Estimate stock coverage as stock level divided by weekly sales, truncated to an integer.

    The result is 0 if weekly sales are 0, and null if the item has no recent sales.
    """
    units_sold = col("weekly_sales")
    weekly_sales = recent.select(
        *ITEM_KEY, col("total_quantity_sold").alias("weekly_sales")
    )
    coverage = when(units_sold == 0, 0).otherwise(
        truncated_quotient(col("stock_level"), units_sold)
    )
    return skew_join(status, weekly_sales, ITEM_KEY, "left").withColumn(
        "stock_days_remaining", coverage
    )
