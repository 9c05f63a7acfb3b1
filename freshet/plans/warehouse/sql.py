"""DuckDB SQL equivalents of the warehouse queries."""

from freshet.plans.sql import AS_OF, feed

EXPIRING_SALES = f"""
SELECT as_of, warehouse_id, product_id, sum(quantity)::BIGINT AS total_quantity_sold,
    max(event_time) AS last_sale
FROM {feed("stock_feed", "sale")}
JOIN (VALUES ({AS_OF}), ({AS_OF} + INTERVAL '3 days')) clocks(as_of)
    ON event_time > as_of - INTERVAL '7 days'
GROUP BY ALL"""

STOCK_FORECAST = f"""
SELECT warehouse_id, product_id, event_time AS last_update, stock_level, reorder_point,
    if(stock_level <= reorder_point, 'Reorder Needed', 'Stock Sufficient') AS reorder_status,
    total_quantity_sold AS weekly_sales,
    CASE weekly_sales WHEN 0 THEN 0 ELSE trunc(stock_level / weekly_sales)::BIGINT END
        AS stock_days_remaining
FROM {feed("stock_feed", "inventory")}
LEFT JOIN (SELECT * FROM ({EXPIRING_SALES}) WHERE as_of = {AS_OF})
    USING (warehouse_id, product_id)"""
