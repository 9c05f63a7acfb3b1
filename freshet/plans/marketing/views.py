"""Views of marketing events.

Counts use distinct event IDs, while revenue sums every row, so duplicate events, campaigns or
variants increase revenue without affecting counts. Dimension rows are deduplicated before joining,
and revenue is multiplied by their original row count, `copies`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, try_divide, when

from freshet.functions.numbers import MONEY_TYPE
from freshet.functions.time import HOUR, MINUTE, window_start
from freshet.operators.joins import skew_join, deduplicate_with_count
from freshet.operators.windows import WINDOW, add_tumbling_window

REPORT_WINDOW = 5 * MINUTE

CHANNEL_KEYS = ("channel_type", "utm_source", "utm_medium")
CHANNEL_WINDOW_KEYS = (*WINDOW, *CHANNEL_KEYS)
VARIANT_KEYS = ("variant_name", "variant_type")

# Maps each funnel stage's output column to the event type it counts.
FUNNEL_EVENT_TYPES = {
    "impressions": "impression",
    "clicks": "click",
    "conversions": "conversion",
}

_MEMBER_COLUMNS = ("visitor", "conversion")


def with_report_window(events: DataFrame) -> DataFrame:
    """Add the reporting window the other views require, dropping events with a null timestamp."""
    return add_tumbling_window(events, "event_time", REPORT_WINDOW)


def campaign_performance(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute funnel counts, revenue, CTR and conversion rate per campaign and window."""
    campaign_cols = ("campaign_id", "campaign_name", "campaign_type")
    funnel = _aggregate_funnel(events, ["campaign_id"], _revenue())
    return _join_campaigns(funnel, campaigns.select(*campaign_cols)).select(
        *WINDOW,
        *campaign_cols,
        *FUNNEL_EVENT_TYPES,
        "revenue",
        try_divide("clicks", "impressions").alias("ctr"),
        _conversion_rate(),
    )


def ab_test_results(
    events: DataFrame, campaigns: DataFrame, variants: DataFrame
) -> DataFrame:
    """Compute funnel counts, revenue and conversion rate per A/B test, variant and window."""
    campaign_cols = ("campaign_id", "campaign_name")
    ab_campaigns = campaigns.filter(col("campaign_type") == "ab_test").select(
        *campaign_cols
    )
    # Multiple IDs can map to the same variant, so join before aggregating.
    variant_events = skew_join(
        events,
        deduplicate_with_count(variants.select("variant_id", *VARIANT_KEYS)),
        ["variant_id"],
    )
    funnel = _aggregate_funnel(
        variant_events, ["campaign_id", *VARIANT_KEYS], _revenue() * col("copies")
    )
    return _join_campaigns(funnel, ab_campaigns).select(
        *WINDOW,
        *campaign_cols,
        *VARIANT_KEYS,
        *FUNNEL_EVENT_TYPES,
        "revenue",
        _conversion_rate(),
    )


def channel_attribution(events: DataFrame) -> DataFrame:
    """Compute unique users, conversions and revenue per channel, source, medium and window.

    Two distinct aggregates would make Spark expand every event into three rows. Here only
    conversions are expanded, into two rows: one for the user ID and one for the event ID.
    """
    grouped = _with_members(events).groupBy(*CHANNEL_WINDOW_KEYS, *_MEMBER_COLUMNS)
    return with_order_value(
        channel_totals(grouped.agg(F.sum("revenue").alias("revenue")))
    )


def channel_members(events: DataFrame) -> DataFrame:
    """Return user IDs and conversion event IDs as separate rows, with their channel and window."""
    return _with_members(events).select(*CHANNEL_WINDOW_KEYS, *_MEMBER_COLUMNS)


def channel_increments(events: DataFrame, new_members: DataFrame) -> DataFrame:
    """Compute `channel_totals` deltas from events and their previously unseen `channel_members`."""
    event_revenue = events.select(*CHANNEL_WINDOW_KEYS, _revenue().alias("revenue"))
    return channel_totals(
        event_revenue.unionByName(new_members, allowMissingColumns=True)
    )


def channel_totals(members: DataFrame) -> DataFrame:
    """Count users and conversions and sum `revenue` over already deduplicated `channel_members`."""
    return members.groupBy(*CHANNEL_WINDOW_KEYS).agg(
        count("visitor").alias("unique_users"),
        count("conversion").alias("conversions"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
    )


def with_order_value(totals: DataFrame) -> DataFrame:
    """Add average order value (revenue per conversion) to `channel_totals`."""
    order_value = try_divide(col("revenue").cast("double"), "conversions")
    return totals.withColumn("avg_order_value", order_value)


def events_per_minute(events: DataFrame) -> DataFrame:
    """Count events with a non-null ID per minute and event type."""
    minute = window_start("event_time", MINUTE).alias("minute_start")
    return events.groupBy(minute, "event_type").agg(
        count("event_id").alias("total_events")
    )


def channel_hourly_revenue(events: DataFrame) -> DataFrame:
    """Sum revenue per channel and hour, avoiding `channel_attribution`'s costly distinct counts."""
    return events.groupBy(_hour_start(), "channel_type").agg(
        F.sum(_revenue()).cast(MONEY_TYPE).alias("revenue")
    )


def campaign_revenue(performance: DataFrame) -> DataFrame:
    """Sum `campaign_performance` revenue per window and campaign name."""
    return performance.groupBy("window_start", "campaign_name").agg(
        F.sum("revenue").alias("revenue")
    )


def variant_hourly_conversion(test_results: DataFrame) -> DataFrame:
    """Compute the unweighted mean `ab_test_results` conversion rate per variant name and hour."""
    return test_results.groupBy(_hour_start(), "variant_name").agg(
        avg("conversion_rate").alias("avg_conversion_rate")
    )


def _aggregate_funnel(
    events: DataFrame, keys: Sequence[str], revenue: Column
) -> DataFrame:
    """Compute distinct funnel counts and revenue, pre-aggregating by event ID to avoid Expand."""
    counts = (
        count(when(col("event_type") == event_type, col("event_id"))).alias(name)
        for name, event_type in FUNNEL_EVENT_TYPES.items()
    )
    return (
        events.groupBy(*WINDOW, *keys, "event_type", "event_id")
        .agg(F.sum(revenue).alias("revenue"))
        .groupBy(*WINDOW, *keys)
        .agg(*counts, F.sum("revenue").alias("revenue"))
    )


def _with_members(events: DataFrame) -> DataFrame:
    user_row_flags = when(_is_conversion(), lit([True, False])).otherwise(lit([True]))
    is_user_row = col("as_user")
    return events.withColumn("as_user", explode(user_row_flags)).withColumns(
        {
            "visitor": when(is_user_row, col("user_id")),
            "conversion": when(~is_user_row, col("event_id")),
            "revenue": when(is_user_row, _revenue()),
        }
    )


def _join_campaigns(funnel: DataFrame, campaigns: DataFrame) -> DataFrame:
    joined = skew_join(funnel, deduplicate_with_count(campaigns), ["campaign_id"])
    return joined.withColumn(
        "revenue", (col("revenue") * col("copies")).cast(MONEY_TYPE)
    )


def _is_conversion() -> Column:
    return col("event_type") == "conversion"


def _revenue() -> Column:
    return when(_is_conversion(), col("amount")).otherwise(0)


def _conversion_rate() -> Column:
    return try_divide("conversions", "clicks").alias("conversion_rate")


def _hour_start() -> Column:
    return window_start("window_start", HOUR).alias("hour_start")
