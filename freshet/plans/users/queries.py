"""Queries over the change log of the user table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshet.functions.time import DAY
from freshet.plans import DEFAULT_AS_OF
from freshet.plans.users import jobs, views
from freshet.session import new_scratch_folder, unique_name
from freshet.sources.source import Source


def mirrored_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change log into a mirror of the user table."""
    return views.user_table(jobs.UserMirrorJob.backfill(spark, folder).read("users"))


def city_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change log and return the cities with a mean user age of at least 21."""
    return jobs.CityAgeJob.backfill(spark, folder).read("city_ages")


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every version of every user into a catalog table, and read it back by name."""
    job = jobs.UserHistoryJob.backfill(
        spark, folder, table_name=unique_name("user_history")
    )
    return job.history.read()


def user_changes_since(
    spark: SparkSession, folder: str, since: datetime = DEFAULT_AS_OF - DAY
) -> DataFrame:
    """Return the net inserts, updates and deletes applied to the user table after `since`."""
    return views.net_changes(Source(spark, folder).changes("users"), since)


def city_age_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily change feed (inserts, updates and deletes) of mean age per city."""
    return jobs.publish_city_change_feed(
        Source(spark, folder), new_scratch_folder(spark, "city_changes")
    )


def young_cities(
    spark: SparkSession, folder: str, below_age: float = 25.0
) -> DataFrame:
    """Write the cities clustered by mean age and return those with a mean below `below_age`."""
    clustered_cities = jobs.write_cities_clustered_by_age(
        Source(spark, folder), new_scratch_folder(spark, "cities_by_age")
    )
    return clustered_cities.filter(col("avg_age") < below_age)
