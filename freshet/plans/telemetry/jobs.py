"""Streaming jobs over machine telemetry."""

from dataclasses import dataclass

from pyspark.sql.functions import col

from freshet.functions.time import MINUTE, timestamp_literal, window_start
from freshet.plans.telemetry import views
from freshet.sinks.catalog import CatalogTable
from freshet.sources.inputs import table
from freshet.streaming.batch import Batch
from freshet.streaming.job import ClockedJob, Job, TopicJob
from freshet.streaming.revision import RecomputeRange
from freshet.streaming.scope import EVERYTHING

MACHINE_KEYS = ("machine_id",)
MACHINE_MINUTE_KEYS = ("machine_id", "window_start")


class MachineMonitoringJob(ClockedJob):
    """Raise anomaly and maintenance alerts per machine and minute, recomputing them on late data."""

    inputs = {"readings": table("machine_readings")}
    append_tables = ("readings",)
    keyed_tables = {
        "minute_stats": MACHINE_MINUTE_KEYS,
        "baselines": MACHINE_KEYS,
        "anomaly_alerts": MACHINE_MINUTE_KEYS,
        "maintenance_alerts": MACHINE_MINUTE_KEYS,
    }
    sorted_by = {
        "readings": MACHINE_MINUTE_KEYS,
        "minute_stats": MACHINE_MINUTE_KEYS,
        "baselines": MACHINE_KEYS,
    }

    def update(self, batch: Batch) -> None:
        minute_start = window_start("ts", MINUTE)
        batch.append(
            "readings", batch["readings"].withColumn("window_start", minute_start)
        )
        batch.refresh("minute_stats", views.minute_stats, "readings")
        self._revise_anomalies(batch)
        self._revise_maintenance(batch)

    @staticmethod
    def _revise_anomalies(batch: Batch) -> None:
        """Recompute anomaly alerts from each machine's earliest changed window onward.

        Each window is compared with the previous one, so earlier windows are unaffected.
        """
        if batch.is_first:
            stale_scope = EVERYTHING
            stats = batch.read("minute_stats")
        else:
            recompute_range = RecomputeRange(
                batch, batch.written("minute_stats"), MACHINE_KEYS, "window_start"
            )
            affected_stats = recompute_range.onward("minute_stats")
            stale_scope = batch.scope(MACHINE_MINUTE_KEYS, affected_stats)
            stats = affected_stats.unionByName(
                recompute_range.preceding("minute_stats")
            )
        batch.replace(
            "anomaly_alerts",
            stale_scope,
            stale_scope.restrict(views.anomaly_alerts(stats)),
        )

    def _revise_maintenance(self, batch: Batch) -> None:
        """Recompute maintenance alerts, skipping unchanged windows unless their baseline is stale."""
        previous_as_of, as_of = self.clock(batch)
        # Changing the as-of time invalidates every machine's baseline.
        baseline_scope = stale_scope = EVERYTHING
        if as_of == previous_as_of:
            changed_stats = batch.written("minute_stats")
            cutoff = timestamp_literal(as_of - views.BASELINE_AGE)
            baseline_scope = batch.scope(
                MACHINE_KEYS, changed_stats.filter(col("window_start") < cutoff)
            )
            stale_scope = batch.scope(
                MACHINE_MINUTE_KEYS,
                changed_stats,
                batch.read("minute_stats", baseline_scope),
            )
        history = (
            batch.read(name, baseline_scope) for name in ("minute_stats", "readings")
        )
        batch.replace("baselines", baseline_scope, views.baselines(*history, as_of))
        stats = batch.read("minute_stats", stale_scope)
        stats_with_baselines = stats.join(
            batch.read("baselines", batch.scope(MACHINE_KEYS, stats)), "machine_id"
        )
        batch.replace(
            "maintenance_alerts",
            stale_scope,
            views.maintenance_alerts(stats_with_baselines),
        )


class TelemetryLandingJob(Job):
    """Deduplicate at-least-once telemetry into a landing table, however late duplicates arrive.

    The landing table doubles as the deduplication state. Each batch checks only the part of the
    table that overlaps its own time range.
    """

    inputs = {"readings": table("machine_readings")}
    append_tables = ("readings",)
    sorted_by = {"readings": ("ts", "machine_id")}

    def update(self, batch: Batch) -> None:
        batch.append_new("readings", batch["readings"])


@dataclass(kw_only=True)
class SensorTableJob(TopicJob):
    """Upsert each sensor's latest reading, by message ID, into a named lakehouse table."""

    table_name: str
    table_format: str = "parquet"

    topics = ("machine_sensors",)
    required_fields = ("sensor_id",)
    append_tables = ("quarantine",)

    @property
    def sensors(self) -> CatalogTable:
        location = f"{self.output}/sensors"
        return CatalogTable(self.spark, self.table_name, self.table_format, location)

    def update(self, batch: Batch) -> None:
        batch.append("quarantine", batch["rejected"])
        readings = batch["machine_sensors"].select(
            "sensor_id", "temperature", "reading_ts", "message_id"
        )
        self.sensors.upsert(batch.number, readings, ["sensor_id"], "message_id")
