"""The order book queries as DuckDB SQL."""

from freshet.plans.sql import feed, tumble

_RECENT_QUOTE_CONDITION = """q.symbol = o.symbol AND q.venue = o.venue
    AND q.ts_event BETWEEN o.ts_event - INTERVAL '1 second' AND o.ts_event"""

NORMALIZED_ORDERS = f"""
SELECT ts_event, symbol, venue, if(side = 'B', 'bid', 'ask') AS side, price / 1e9 AS price,
    order_size,
    CASE order_action WHEN 'A' THEN 'add' WHEN 'M' THEN 'modify' WHEN 'C' THEN 'cancel'
        WHEN 'R' THEN 'clear' WHEN 'T' THEN 'trade' WHEN 'F' THEN 'fill' WHEN 'N' THEN 'none'
    END AS event_type,
    order_id::VARCHAR AS order_id
FROM {feed("book_records", "order")} WHERE event_type IS NOT NULL"""

NORMALIZED_QUOTES = f"""
SELECT ts_event, symbol, venue, levels[1].bid_px / 1e9 AS bid_px_00,
    levels[1].ask_px / 1e9 AS ask_px_00
FROM {feed("book_records", "quote")} WHERE len(levels) > 0"""

ORDERS_WITH_RECENT_QUOTES = f"""
SELECT o.* EXCLUDE (order_id), q.ts_event AS quote_time, q.bid_px_00, q.ask_px_00
FROM ({NORMALIZED_ORDERS}) o LEFT JOIN ({NORMALIZED_QUOTES}) q ON {_RECENT_QUOTE_CONDITION}
WHERE o.event_type IN ('add', 'cancel')"""

QUOTED_ORDERS = (
    f"SELECT * FROM ({ORDERS_WITH_RECENT_QUOTES}) WHERE quote_time IS NOT NULL"
)

SPOOFING_ALERTS = f"""
SELECT window_start, symbol, venue, count(*) AS num_cancellations
FROM (
    SELECT o.*, if(o.side = 'B', q.levels[1].bid_px, q.levels[1].ask_px)::HUGEINT AS best
    FROM {tumble(feed("book_records", "order"), "ts_event", "5 seconds")} o
    JOIN {feed("book_records", "quote")} q ON {_RECENT_QUOTE_CONDITION})
WHERE order_action = 'C' AND order_size > 1000 AND 100 * abs(price - best) < best
GROUP BY ALL HAVING count(*) > 1"""
