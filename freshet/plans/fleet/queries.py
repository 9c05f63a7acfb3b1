"""Queries over the fleet topics."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.fleet import jobs, views
from freshet.sources.source import Source


def fleet_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `FleetJoinJob` and return one joined row per combination of a truck's messages."""
    return jobs.FleetJoinJob.backfill(spark, folder).read("combinations")


def fleet_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each truck's load, fuel and maintenance costs, routes and drivers."""
    topic_names = (*views.SUM_COLUMN_BY_TOPIC, *views.DETAIL_COLUMNS_BY_TOPIC)
    topic_dfs = dict(zip(topic_names, Source(spark, folder).topics(*topic_names)))
    return views.fleet_overview(
        views.truck_totals(topic_dfs),
        *map(topic_dfs.get, views.DETAIL_COLUMNS_BY_TOPIC)
    )


def current_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `FleetOverviewJob` and return each truck's load, costs, routes and drivers."""
    return jobs.FleetOverviewJob.backfill(spark, folder).read("overview")
