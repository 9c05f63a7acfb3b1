"""Queries over topics and database tables that have no built-in schema."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from freshet.plans.onboarding import jobs
from freshet.session import new_scratch_folder
from freshet.sources.source import Source

PURCHASE_FIELDS = """order_id string, customer_id string, prod string, quant_in int,
    tot_amnt_in double, ts timestamp, retry boolean, lag double"""
ACCOUNT_TABLES = (
    "users(username string, email string, city string) key(username)",
    "customers(meter_id bigint, row_id bigint, price_plan string) key(meter_id, row_id)",
)


def topic_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Load a typed table for every topic, and return the inferred fields and types."""
    return jobs.onboard_topics(
        Source(spark, folder), new_scratch_folder(spark, "onboarding")
    )


def landed_topic(
    spark: SparkSession,
    folder: str,
    topic: str = "purchase_constant",
    fields: str = PURCHASE_FIELDS,
) -> DataFrame:
    """Backfill and return a typed table from a topic using the declared schema."""
    return jobs.TopicLandingJob.backfill(
        spark, folder, topic=topic, fields=fields
    ).read("rows")


def mirrored_tables(
    spark: SparkSession, folder: str, declarations: Sequence[str] = ACCOUNT_TABLES
) -> DataFrame:
    """Backfill a mirror of each declared table from the change log, and return their union."""
    job = jobs.TableMirrorJob.backfill(spark, folder, declarations=declarations)
    mirrors = (
        job.read(t.name).withColumn("table_name", lit(t.name)) for t in job.declared
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), mirrors)
    data_cols = combined.drop("table_name", "seq").columns
    return combined.select("table_name", *data_cols, col("seq").alias("last_seq"))
