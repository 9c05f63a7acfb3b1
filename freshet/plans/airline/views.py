"""Views of passengers, check-ins and meal inventory."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from freshet.operators.joins import skew_join, deduplicate_with_count
from freshet.operators.windows import temporal_filter

CABIN_KEYS = ("flight_id", "cabin_class")
SHORTAGE_STATUS = "Meal Shortage"


def filter_due_passengers(
    passengers: DataFrame,
    as_of: datetime,
    departs_after: timedelta,
    departs_by: timedelta,
) -> DataFrame:
    """Return opted-in passengers departing in `(as_of + departs_after, as_of + departs_by]`."""
    opted_in = passengers.filter("opted_in")
    due_passengers = temporal_filter(
        opted_in, "departure_time", as_of, departs_after, departs_by, "right"
    )
    return due_passengers.select(
        "message_id",
        "flight_id",
        "passenger_ref_number",
        "flight_number",
        "carrier_code",
        "departure_time",
        "contact_info",
    )


def checkin_counts(checkins: DataFrame) -> DataFrame:
    """Count check-ins with a non-null passenger reference, per flight and cabin."""
    return checkins.groupBy(
        "flight_id", "flight_number", col("class").alias("cabin_class")
    ).agg(count("passenger_ref_number").alias("passengers"))


def meal_reports(meals: DataFrame) -> DataFrame:
    """Count reports per flight, cabin and meal count; newer reports do not replace older ones."""
    reports = meals.select(
        "flight_id", col("class").alias("cabin_class"), "available_meals"
    )
    return deduplicate_with_count(reports, "reports")


def meal_status(
    counts: DataFrame, reports: DataFrame, share_eating: Decimal = Decimal("0.95")
) -> DataFrame:
    """Compare checked-in passengers with each reported meal count, per flight and cabin.

    Passengers are counted once per report of that meal count. A cabin with no reports is never
    flagged as having a shortage.
    """
    passenger_count = col("passengers") * coalesce("reports", lit(1))
    has_shortage = passenger_count * lit(share_eating) > col("available_meals")
    return skew_join(counts, reports, CABIN_KEYS, "left").select(
        "flight_id",
        "flight_number",
        "cabin_class",
        "available_meals",
        passenger_count.alias("checked_in_passengers"),
        when(has_shortage, SHORTAGE_STATUS)
        .otherwise("Sufficient Meals")
        .alias("meal_status"),
    )


def filter_meal_shortages(status_df: DataFrame) -> DataFrame:
    """Keep the `meal_status` rows flagged as a shortage."""
    return status_df.filter(col("meal_status") == SHORTAGE_STATUS)
