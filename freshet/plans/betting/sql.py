"""DuckDB SQL equivalents of the betting queries."""

from freshet.plans.sql import AS_OF, feed

_POSITIONS = feed("betting_feed", "position")


def _latest_prices_sql(keys: str) -> str:
    return f"""(
        SELECT * FROM betting_feed WHERE feed = 'price' AND event_time IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY event_time DESC, market_price DESC NULLS LAST) = 1)"""


POSITION_OVERVIEW = f"""
SELECT * EXCLUDE (last_update),
    CASE WHEN profit_loss > max_risk THEN 'High'
        WHEN profit_loss BETWEEN max_risk / 2 AND max_risk THEN 'Medium' ELSE 'Low'
    END AS risk_level,
    last_update
FROM (
    SELECT position_id, p.position_name, p.league, p.stake_amount, p.max_risk, p.fair_value,
        m.market_price, (m.market_price - p.fair_value) * p.stake_amount AS profit_loss,
        m.event_time AS last_update
    FROM {_POSITIONS} p JOIN {_latest_prices_sql("position_id")} m USING (position_id))"""

RISK_LEVEL_SUMMARY = f"""
SELECT risk_level, count(*) AS position_count, sum(profit_loss) AS sum_profit_loss
FROM ({POSITION_OVERVIEW}) GROUP BY ALL"""

LEAGUE_PROFIT_LAST_WEEK = f"""
SELECT league, date_trunc('minute', last_update) AS minute_start,
    avg(profit_loss) AS avg_profit_loss
FROM ({POSITION_OVERVIEW})
WHERE last_update >= {AS_OF} - INTERVAL '7 days' AND last_update < {AS_OF} GROUP BY ALL"""

BOOKMAKER_LATEST_PRICES = f"""
SELECT position_id, p.position_name, p.league, m.bookmaker, m.market_price,
    m.event_time AS last_update
FROM {_POSITIONS} p JOIN {_latest_prices_sql("position_id, bookmaker")} m USING (position_id)"""

BOOKMAKER_MEAN_PRICE = f"""
SELECT bookmaker, count(*) AS position_rows, avg(market_price) AS avg_market_price
FROM ({BOOKMAKER_LATEST_PRICES}) GROUP BY ALL"""

BETTING_PATTERNS = f"""
SELECT user_id, count(*) AS total_bets, count(*) FILTER (bet_result = 'Win') AS wins,
    count(*) FILTER (bet_result = 'Loss') AS losses, avg(profit_loss) AS avg_profit_loss,
    sum(profit_loss) AS total_profit_loss
FROM {feed("betting_feed", "bet")} GROUP BY ALL"""

USER_EXPOSURE = f"""
SELECT user_id, sum(stake_amount) AS total_exposure, count(*) AS active_positions
FROM {_POSITIONS} GROUP BY ALL"""

HIGH_RISK_USERS = f"""
SELECT user_id, username, risk_tolerance, total_exposure, active_positions, total_bets,
    avg_profit_loss, total_profit_loss
FROM {feed("betting_feed", "profile")}
JOIN ({USER_EXPOSURE}) USING (user_id) JOIN ({BETTING_PATTERNS}) USING (user_id)
WHERE total_exposure > 5 * avg_bet_size AND avg_profit_loss < 0"""
