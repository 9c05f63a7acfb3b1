"""Views of meter readings and energy customers.

Windows are assigned to an hour, day and month by their end timestamp, so the last five minutes of
a month are billed in the following month.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_trunc,
    dayofmonth,
    hour,
    lit,
    to_date,
    when,
)

from freshet.functions.time import MINUTE, days_in_month, window_end
from freshet.operators.joins import skew_join, drop_nulls

METER_WINDOW_KEYS = ("meter_id", "window_end")
METER_MONTH_KEYS = ("meter_id", "month_start")
METER_DAY_KEYS = (*METER_MONTH_KEYS, "_day")
METER_PLAN_KEYS = ("meter_id", "price_plan")
USAGE_COLUMNS = ("total_energy", "timed_cost")
READING_WINDOW = 5 * MINUTE

TIER, TIME_OF_USE = "tier", "time of use"

# The high rate applies above the first tier (tiered plan) or during peak hours (time-of-use plan).
BASE_RATE, HIGH_RATE = 0.2, 0.4
FIRST_TIER_UNITS = 200
PEAK_HOURS = (16, 20)


def window_totals(readings: DataFrame) -> DataFrame:
    """Count readings and sum energy per meter and window for both feeds, in one scan with no join."""
    aggregations = []
    for feed_name in ("consumed", "produced"):
        matches_feed = col("feed") == feed_name
        aggregations.append(count_if(matches_feed).alias(f"readings_{feed_name}"))
        aggregations.append(
            F.sum(when(matches_feed, col("energy"))).alias(f"energy_{feed_name}")
        )
    return (
        drop_nulls(readings, "meter_id", "event_time")
        .groupBy(
            "meter_id", window_end("event_time", READING_WINDOW).alias("window_end")
        )
        .agg(*aggregations)
    )


def net_energy(totals: DataFrame) -> DataFrame:
    """Compute consumed minus produced energy for windows with readings from both feeds."""
    net = col("energy_consumed") - col("energy_produced")
    return totals.filter("readings_consumed > 0 AND readings_produced > 0").select(
        *METER_WINDOW_KEYS,
        "energy_consumed",
        "energy_produced",
        net.alias("total_energy"),
    )


def windows_by_plan(windows: DataFrame, customers: DataFrame) -> DataFrame:
    """Join windowed net energy to each meter's billable customers to produce bill line items."""
    billable_customers = customers.filter(col("price_plan").isin(TIER, TIME_OF_USE))
    return skew_join(billable_customers, windows, ["meter_id"]).select(
        "customer_id", "price_plan", *METER_WINDOW_KEYS, "total_energy"
    )


def with_month_and_day(windows: DataFrame) -> DataFrame:
    """Add each window's billing month (`month_start`) and date (`_day`)."""
    month_start = date_trunc("month", "window_end")
    return windows.withColumns(
        {"month_start": month_start, "_day": to_date("window_end")}
    )


def monthly_usage(windows: DataFrame) -> DataFrame:
    """Aggregate net energy and time-of-use cost per meter and month."""
    return _aggregate_usage(with_month_and_day(windows).groupBy(*METER_MONTH_KEYS))


def daily_usage(windows: DataFrame) -> DataFrame:
    """Aggregate net energy and time-of-use cost per meter and day."""
    return _aggregate_usage(with_month_and_day(windows).groupBy(*METER_DAY_KEYS))


def usage_for_complete_days(daily_totals: DataFrame, all_days: DataFrame) -> DataFrame:
    """Roll up daily usage per meter and month, excluding the latest day in `all_days`.

    That day is incomplete and would bias estimates downward. The `last_day` column holds the last
    day of the month included in each total.
    """
    aggregations = (F.sum(name).alias(name) for name in USAGE_COLUMNS)
    return (
        daily_totals.filter(col("_day") < all_days.agg(F.max("_day")).scalar())
        .groupBy(*METER_MONTH_KEYS)
        .agg(*aggregations, dayofmonth(F.max("_day")).alias("last_day"))
    )


def count_customers_per_plan(
    customers: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Count billable customers per meter and price plan; a `weight` of -1 retracts a customer."""
    billable_customers = customers.filter(col("price_plan").isin(TIER, TIME_OF_USE))
    weight = lit(1) if weight is None else weight
    return billable_customers.groupBy(*METER_PLAN_KEYS).agg(
        F.sum(weight).alias("customers")
    )


def net_energy_per_month(windows: DataFrame) -> DataFrame:
    """Compute net energy per meter and calendar month, including meters with no customer."""
    year_start = date_trunc("year", "month_start").alias("year_start")
    return monthly_usage(windows).select(*METER_MONTH_KEYS, year_start, "total_energy")


def current_bills(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute the month-to-date bill per meter, month and plan (negative for net producers)."""
    bill = _bill_amount(*map(col, USAGE_COLUMNS)).alias("current_bill")
    return _usage_per_plan(usage, plans).select(
        *METER_PLAN_KEYS, "month_start", "total_energy", bill
    )


def estimated_bills(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Estimate energy and bill per meter, plan and month by extrapolating `usage_for_complete_days`."""
    energy, cost = map(_project_to_month_end, USAGE_COLUMNS)
    return _usage_per_plan(usage, plans).select(
        *METER_PLAN_KEYS,
        "month_start",
        energy.alias("estimated_total_energy"),
        _bill_amount(energy, cost).alias("estimated_bill"),
    )


def _aggregate_usage(windows: GroupedData) -> DataFrame:
    rate = when(hour("window_end").between(*PEAK_HOURS), HIGH_RATE).otherwise(BASE_RATE)
    energy = col("total_energy")
    cost = F.sum(energy * rate).alias("timed_cost")
    return windows.agg(F.sum(energy).alias("total_energy"), cost)


def _usage_per_plan(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Join `usage` to each meter's price plans and multiply it by the plan's customer count."""
    weighted_columns = {name: col(name) * col("customers") for name in USAGE_COLUMNS}
    return usage.join(plans, "meter_id").withColumns(weighted_columns)


def _bill_amount(energy: Column, time_of_use_cost: Column) -> Column:
    return when(col("price_plan") == TIER, _tiered_cost(energy)).otherwise(
        time_of_use_cost
    )


def _tiered_cost(energy: Column) -> Column:
    two_tier_cost = (
        FIRST_TIER_UNITS * BASE_RATE + (energy - FIRST_TIER_UNITS) * HIGH_RATE
    )
    return when(energy <= FIRST_TIER_UNITS, energy * BASE_RATE).otherwise(two_tier_cost)


def _project_to_month_end(total: str) -> Column:
    """Extrapolate the `total` column to month end using its daily average through `last_day`."""
    return col(total) / col("last_day") * days_in_month("month_start")
