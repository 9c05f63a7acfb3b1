"""Queries over machine telemetry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freshet.plans import DEFAULT_AS_OF
from freshet.plans.telemetry import jobs, views
from freshet.session import unique_name
from freshet.sources.source import Source


def anomaly_alerts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill the monitoring job and return spike and rising-trend alerts per machine and minute."""
    return jobs.MachineMonitoringJob.backfill(spark, folder, as_of=as_of).read(
        "anomaly_alerts"
    )


def deduplicated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the landing table and return the deduplicated readings."""
    return jobs.TelemetryLandingJob.backfill(spark, folder).read("readings")


def latest_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a catalog table and return each sensor's latest reading by message ID."""
    job = jobs.SensorTableJob.backfill(spark, folder, table_name=unique_name("sensors"))
    return job.sensors.read()


def minute_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the means of all eight metrics per machine and minute."""
    return views.minute_means(Source(spark, folder).table("machine_readings"))


def maintenance_alerts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return alerts for the minutes in which a machine deviates from its baseline."""
    readings = Source(spark, folder).table("machine_readings")
    return views.maintenance_alerts(views.minute_means_with_baselines(readings, as_of))
