"""DuckDB reference SQL for the shop queries."""

from freshet.plans.sql import current, tumble

_SALES_WITH_PRODUCTS = f"""{tumble(current("sales"), "sale_timestamp", "1 minute")} s
JOIN {current("products")} p ON s.product_id = p.row_id"""
_LOGINS = tumble(current("users"), "last_login", "1 minute")

SALES_SUMMARY = f"""
SELECT s.row_id AS sale_id, s.product_id, sum(s.total_price)::DECIMAL(18, 2) AS total_sales,
    avg(s.total_price)::DECIMAL(18, 2) AS average_revenue_per_sale, window_start, window_end
FROM {_SALES_WITH_PRODUCTS} GROUP BY ALL"""

PRODUCT_REVENUE_PER_MINUTE = f"""
SELECT s.product_id, window_start, window_end, sum(s.total_price) AS total_sales,
    avg(s.total_price) AS average_revenue_per_sale
FROM {_SALES_WITH_PRODUCTS} GROUP BY ALL"""

ACTIVE_USERS_PER_MINUTE = f"""
SELECT window_start, window_end, count(DISTINCT row_id) AS total_active_users
FROM {_LOGINS} GROUP BY ALL"""


def _top_products_sql(partition_clause: str) -> str:
    return f"""
    SELECT row_number() OVER ({partition_clause} ORDER BY total_quantity_sold DESC, window_start,
        category NULLS LAST, product_name NULLS LAST)::INTEGER AS sales_rank, *
    FROM (
        SELECT p.category, p.product_name, window_start, window_end,
            sum(s.quantity)::BIGINT AS total_quantity_sold
        FROM {_SALES_WITH_PRODUCTS} WHERE s.quantity IS NOT NULL GROUP BY ALL)
    QUALIFY sales_rank <= 5"""


TOP_PRODUCTS_SOLD = _top_products_sql("")

TOP_PRODUCTS_OF_EACH_MINUTE = _top_products_sql("PARTITION BY window_start")


def _top_spenders_sql(partition_clause: str) -> str:
    return f"""
    SELECT row_number() OVER ({partition_clause} ORDER BY total_spent DESC, user_id)::INTEGER
        AS spend_rank, *
    FROM (
        SELECT s.user_id, u.username, u.email, sum(s.total_price) AS total_spent, window_start,
            window_end
        FROM {_LOGINS} u JOIN {current("sales")} s ON s.user_id = u.row_id
        WHERE s.total_price IS NOT NULL GROUP BY ALL)
    QUALIFY spend_rank <= 10"""


TOP_SPENDERS = _top_spenders_sql("")

TOP_SPENDERS_OF_EACH_MINUTE = _top_spenders_sql("PARTITION BY window_start")
