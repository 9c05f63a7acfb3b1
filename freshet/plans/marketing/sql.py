"""The marketing queries as DuckDB SQL."""

from freshet.plans.sql import feed, tumble

_EVENTS = tumble(feed("marketing_feed", "event"), "event_time", "5 minutes")
_CAMPAIGNS = feed("marketing_feed", "campaign")
_REVENUE = "sum(if(e.event_type = 'conversion', e.amount, 0)) AS revenue"
_FUNNEL_AGGREGATES = f"""
    count(DISTINCT e.event_id) FILTER (e.event_type = 'impression') AS impressions,
    count(DISTINCT e.event_id) FILTER (e.event_type = 'click') AS clicks,
    count(DISTINCT e.event_id) FILTER (e.event_type = 'conversion') AS conversions, {_REVENUE}"""

CAMPAIGN_PERFORMANCE = f"""
SELECT *, clicks / nullif(impressions, 0) AS ctr, conversions / nullif(clicks, 0) AS conversion_rate
FROM (
    SELECT window_start, window_end, c.campaign_id, c.campaign_name, c.campaign_type, {_FUNNEL_AGGREGATES}
    FROM {_EVENTS} e JOIN {_CAMPAIGNS} c ON e.campaign_id = c.campaign_id GROUP BY ALL)"""

CAMPAIGN_REVENUE = f"""
SELECT window_start, campaign_name, sum(revenue) AS revenue
FROM ({CAMPAIGN_PERFORMANCE}) GROUP BY ALL"""

CHANNEL_ATTRIBUTION = f"""
SELECT *, revenue / nullif(conversions, 0) AS avg_order_value
FROM (
    SELECT window_start, window_end, channel_type, utm_source, utm_medium,
        count(DISTINCT user_id) AS unique_users,
        count(DISTINCT event_id) FILTER (event_type = 'conversion') AS conversions, {_REVENUE}
    FROM {_EVENTS} e GROUP BY ALL)"""

AB_TEST_RESULTS = f"""
SELECT *, conversions / nullif(clicks, 0) AS conversion_rate
FROM (
    SELECT window_start, window_end, c.campaign_id, c.campaign_name, v.variant_name,
        v.variant_type, {_FUNNEL_AGGREGATES}
    FROM {_EVENTS} e JOIN {_CAMPAIGNS} c ON e.campaign_id = c.campaign_id
    JOIN {feed("marketing_feed", "variant")} v ON e.variant_id = v.variant_id
    WHERE c.campaign_type = 'ab_test' GROUP BY ALL)"""

EVENTS_PER_MINUTE = f"""
SELECT date_trunc('minute', event_time) AS minute_start, event_type,
    count(event_id) AS total_events
FROM {_EVENTS} GROUP BY ALL"""

CHANNEL_HOURLY_REVENUE = f"""
SELECT date_trunc('hour', window_start) AS hour_start, channel_type, sum(revenue) AS revenue
FROM ({CHANNEL_ATTRIBUTION}) GROUP BY ALL"""

VARIANT_HOURLY_CONVERSION = f"""
SELECT date_trunc('hour', window_start) AS hour_start, variant_name,
    avg(conversion_rate) AS avg_conversion_rate
FROM ({AB_TEST_RESULTS}) GROUP BY ALL"""
