"""The market queries as DuckDB SQL."""


def _valid_feed_sql(feed_name: str) -> str:
    return f"""(
        SELECT * FROM market_feed
        WHERE feed = '{feed_name}' AND asset_id IS NOT NULL AND event_time IS NOT NULL)"""


def _trailing_window_sql(duration: str) -> str:
    return f"""(PARTITION BY asset_id ORDER BY event_time
        RANGE BETWEEN INTERVAL '{duration}' PRECEDING AND CURRENT ROW)"""


def _range_join_condition(alias: str) -> str:
    return f"""{alias}.asset_id = r.asset_id AND {alias}.event_time
        BETWEEN r.event_time - INTERVAL '3 seconds' AND r.event_time + INTERVAL '3 seconds'"""


TICK_ROLLING_STATS = f"""
WITH framed AS (
    SELECT asset_id, event_time, price, count(cents) OVER w AS n, sum(cents) OVER w AS total,
        sum(cents * cents) OVER w AS squares, sum(gap) OVER w / count(gap) OVER w AS mean_gap
    FROM (
        SELECT *, (price * 100)::HUGEINT AS cents, ((ask_price - bid_price) * 100)::HUGEINT AS gap
        FROM {_valid_feed_sql("tick")})
    WINDOW w AS {_trailing_window_sql("3 seconds")})
SELECT asset_id, event_time, price,
    (round(total / n) / 100)::DECIMAL(18, 2) AS average_price,
    (round(mean_gap) / 100)::DECIMAL(18, 2) AS bid_ask_spread,
    (round(sqrt((n * squares - total * total) / nullif(n * (n - 1), 0))) / 100)::DECIMAL(18, 2)
        AS rolling_volatility
FROM framed"""

ENRICHED_TICKS = f"""
WITH stats AS ({TICK_ROLLING_STATS})
SELECT r.asset_id, r.event_time, a.average_price,
    100 * (r.price - a.average_price) / nullif(a.average_price, 0) AS price_change,
    a.bid_ask_spread, v.rolling_volatility, e.sector_performance, e.sentiment_score
FROM stats r JOIN stats a ON {_range_join_condition("a")} JOIN stats v ON {_range_join_condition("v")}
JOIN {_valid_feed_sql("enrichment")} e ON {_range_join_condition("e")}"""

PRICE_SERIES_PER_SECOND = f"""
SELECT date_trunc('second', event_time) AS second_start, count(*) AS enriched_rows,
    avg(average_price) AS mean_price
FROM ({ENRICHED_TICKS}) GROUP BY ALL"""

UNUSUAL_TRADE_VOLUME = f"""
SELECT trade_id, asset_id, event_time, volume,
    coalesce(volume * count(volume) OVER w > 1.5 * sum(volume) OVER w, false) AS unusual_volume
FROM {_valid_feed_sql("trade")} WINDOW w AS {_trailing_window_sql("10 minutes")}"""

QUOTE_FLAGS = f"""
SELECT asset_id, event_time, (high - low) / nullif(low, 0) AS percent_change,
    coalesce(low > 0 AND high - low > 0.05 * low, false) AS if_price_spike,
    coalesce(abs(bid_price - ask_price) < 0.2 AND 5 * n * rolling_volume < 4 * total, false)
        AS potential_spoofing
FROM (
    SELECT *, min(price) OVER brief AS low, max(price) OVER brief AS high,
        count(rolling_volume) OVER long AS n, sum(rolling_volume) OVER long AS total
    FROM {_valid_feed_sql("quote")}
    WINDOW brief AS {_trailing_window_sql("5 minutes")}, long AS {_trailing_window_sql("10 minutes")})"""

TRADES_AT_PREVAILING_QUOTE = f"""
WITH quotes AS (
    FROM {_valid_feed_sql("quote")}
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, event_time
        ORDER BY bid_price DESC NULLS LAST, ask_price DESC NULLS LAST) = 1)
SELECT t.trade_id, t.asset_id, t.event_time AS trade_time, t.price, t.volume,
    q.event_time AS quote_time, q.bid_price, q.ask_price
FROM {_valid_feed_sql("trade")} t ASOF JOIN quotes q
    ON t.asset_id = q.asset_id AND t.event_time >= q.event_time"""
