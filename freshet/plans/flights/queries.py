"""Queries over flight API responses."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.flights import jobs, views
from freshet.sources.source import Source


def airport_hourly_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `FlightTrackingJob` and return hourly airport arrivals and departures, busiest first."""
    return jobs.FlightTrackingJob.backfill(spark, folder).busiest_airports()


def flattened_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the responses into one typed row per flight, including a text description."""
    return views.flatten_flights(Source(spark, folder).topic("flight_responses"))


def airline_hourly_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights per airline and scheduled arrival hour."""
    return views.airline_hourly_flights(flattened_flights(spark, folder))


def timezone_hourly_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Count arrivals and departures per time zone and hour, keeping only rows that have both."""
    return views.in_both_directions(
        views.zone_movements(flattened_flights(spark, folder))
    )
