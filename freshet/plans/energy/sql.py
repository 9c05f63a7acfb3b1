"""DuckDB SQL equivalents of the energy queries."""

from freshet.plans.sql import current, feed, tumble


def _windowed_energy_sql(feed_name: str) -> str:
    return f"""(
        SELECT meter_id, window_end, sum(energy) AS energy_{feed_name}
        FROM {tumble(feed("meter_readings", feed_name), "event_time", "5 minutes")} GROUP BY ALL)"""


def _tiered_cost_sql(units: str) -> str:
    return f"0.2 * {units} + 0.2 * greatest({units} - 200, 0)"


NET_ENERGY_PER_WINDOW = f"""
SELECT *, energy_consumed - energy_produced AS total_energy
FROM {_windowed_energy_sql("consumed")} JOIN {_windowed_energy_sql("produced")} USING (meter_id, window_end)"""

NET_ENERGY_PER_MONTH = f"""
SELECT meter_id, date_trunc('month', window_end) AS month_start,
    date_trunc('year', window_end) AS year_start, sum(total_energy) AS total_energy
FROM ({NET_ENERGY_PER_WINDOW}) GROUP BY ALL"""

ENERGY_BY_PRICE_PLAN = f"""
SELECT row_id AS customer_id, price_plan, meter_id, window_end, total_energy
FROM ({NET_ENERGY_PER_WINDOW}) JOIN {current("customers")} USING (meter_id)
WHERE price_plan IN ('tier', 'time of use')"""


def _billed_usage_sql(condition: str) -> str:
    return f"""(
        SELECT meter_id, price_plan, date_trunc('month', window_end) AS month_start,
            sum(total_energy) AS units,
            sum(total_energy * if(hour(window_end) BETWEEN 16 AND 20, 0.4, 0.2)) AS cost,
            day(last_day(max(window_end))) / day(max(window_end)) AS stretch
        FROM ({NET_ENERGY_PER_WINDOW}) JOIN {current("customers")} USING (meter_id)
        WHERE {condition} GROUP BY ALL)"""


_COMPLETE_DAYS_FILTER = (
    f"window_end::DATE < (SELECT max(window_end)::DATE FROM ({NET_ENERGY_PER_WINDOW}))"
)

CURRENT_BILLS = f"""
SELECT meter_id, price_plan, month_start, units AS total_energy,
    if(price_plan = 'tier', {_tiered_cost_sql("units")}, cost) AS current_bill
FROM {_billed_usage_sql("price_plan IN ('tier', 'time of use')")}"""

ESTIMATED_TIER_BILL = f"""
SELECT meter_id, month_start, units * stretch AS estimated_total_energy,
    {_tiered_cost_sql("units * stretch")} AS estimated_total_bill
FROM {_billed_usage_sql(_COMPLETE_DAYS_FILTER)} WHERE price_plan = 'tier'"""

ESTIMATED_TIME_OF_USE_BILL = f"""
SELECT meter_id, month_start, units * stretch AS estimated_total_energy,
    cost * stretch AS estimated_monthly_bill
FROM {_billed_usage_sql(_COMPLETE_DAYS_FILTER)} WHERE price_plan = 'time of use'"""

CURRENT_ESTIMATES = f"""
SELECT meter_id, price_plan, month_start, units * stretch AS estimated_total_energy,
    if(price_plan = 'tier', {_tiered_cost_sql("units * stretch")}, cost * stretch) AS estimated_bill
FROM {_billed_usage_sql(_COMPLETE_DAYS_FILTER)} WHERE price_plan IN ('tier', 'time of use')"""
