"""The pricing queries as DuckDB SQL."""

from freshet.plans.sql import current, feed

_PURCHASES = feed("stock_feed", "purchase")

_PRICED_STOCK = f"""(
WITH minutes AS (
    SELECT product_id, date_trunc('minute', event_time) AS inventory_window,
        sum(if(feed = 'restock', 1, -1) * quantity::BIGINT) AS net
    FROM stock_feed WHERE feed IN ('purchase', 'restock') AND event_time IS NOT NULL GROUP BY ALL),
stock AS (
    SELECT p.row_id AS product_id, product_name, inventory_window, base_price, reorder_threshold,
        (stock_level + coalesce(sum(net) OVER (PARTITION BY p.row_id ORDER BY inventory_window), 0))
            ::BIGINT AS current_inventory
    FROM {current("products")} p LEFT JOIN minutes m ON m.product_id = p.row_id),
banded AS (
    SELECT *, if(current_inventory < 20, 1, if(current_inventory <= 50, 2, 3)) AS band FROM stock)
SELECT *, ['Low', 'Medium', 'High'][band] AS stock_level_category,
    round(base_price::DECIMAL(30, 2) * [1.2, 1.0, 0.9][band], 2)::DECIMAL(18, 2) AS new_price
FROM banded)"""

DYNAMIC_PRICES = f"""
SELECT product_id, product_name, inventory_window, current_inventory, stock_level_category,
    base_price, new_price
FROM {_PRICED_STOCK}"""

CURRENT_PRICE_AND_STOCK = f"""
{DYNAMIC_PRICES}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY inventory_window DESC) = 1"""

_PURCHASES_WITH_EFFECTIVE_PRICE = f"""(
SELECT b.product_id, b.event_time, b.quantity, b.customer_id, s.inventory_window, s.new_price,
    s.product_name
FROM {_PURCHASES} b ASOF LEFT JOIN {_PRICED_STOCK} s
    ON b.product_id = s.product_id AND b.event_time >= s.inventory_window)"""

PRICED_PURCHASES = (
    f"SELECT * EXCLUDE (product_name) FROM {_PURCHASES_WITH_EFFECTIVE_PRICE}"
)

CURRENT_TAKINGS = f"""
SELECT product_id, product_name, sum(quantity)::BIGINT AS total_purchased,
    sum(quantity * new_price::DECIMAL(38, 2)) AS total_profit
FROM {_PURCHASES_WITH_EFFECTIVE_PRICE} WHERE event_time IS NOT NULL GROUP BY ALL"""

REVENUE_AT_DYNAMIC_PRICE = f"""
SELECT *,
    row_number() OVER (ORDER BY total_profit NULLS LAST, product_id NULLS LAST) AS profit_rank,
    row_number() OVER (ORDER BY total_purchased NULLS LAST, product_id NULLS LAST) AS units_rank
FROM ({CURRENT_TAKINGS})"""

EXCESS_INVENTORY = f"""
SELECT *, if(current_inventory > 1.5 * reorder_level, 'Excess', 'Normal') AS inventory_status
FROM (
    SELECT product_id, product_name,
        time_bucket(INTERVAL '5 minutes', inventory_window) AS window_start,
        sum(current_inventory)::BIGINT AS current_inventory, reorder_threshold AS reorder_level
    FROM {_PRICED_STOCK} GROUP BY ALL)"""

DEMAND_ELASTICITY = f"""
SELECT product_id, b.product_name, b.new_price AS price_range,
    sum(quantity) FILTER (b.inventory_window = s.inventory_window)::BIGINT AS units_sold,
    sum(quantity)::BIGINT AS total_quantity,
    sum(quantity * b.new_price::DECIMAL(38, 2)) AS total_revenue
FROM {_PURCHASES_WITH_EFFECTIVE_PRICE} b JOIN {_PRICED_STOCK} s USING (product_id)
WHERE event_time IS NOT NULL GROUP BY ALL"""
