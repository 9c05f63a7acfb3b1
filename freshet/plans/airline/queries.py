"""Queries over an airline's operational topics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freshet.plans import DEFAULT_AS_OF
from freshet.plans.airline import jobs, views
from freshet.sources.source import Source


def checkin_notifications(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill the check-in notification job and decode the JSON messages it published."""
    return jobs.CheckinNotificationJob.backfill(spark, folder, as_of=as_of).published()


def meal_status(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the meal shortage job and return the meal status per flight and cabin."""
    return jobs.MealShortageJob.backfill(spark, folder).read("meal_status")


def meal_shortages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flights and cabins with a meal shortage."""
    source = Source(spark, folder)
    counts = views.checkin_counts(source.topic("checkins"))
    return views.filter_meal_shortages(
        views.meal_status(counts, views.meal_reports(source.topic("meals")))
    )
