"""Streaming jobs over an airline's operational topics."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from freshet.functions.time import HOUR
from freshet.plans.airline import views
from freshet.sinks.outbox import decode_outbox_messages
from freshet.streaming.batch import Batch
from freshet.streaming.job import ClockedJob, TopicJob


@dataclass(kw_only=True)
class CheckinNotificationJob(TopicJob, ClockedJob):
    """Publish one notification for each opted-in passenger who becomes due for check-in.

    The departure offsets are relative to `as_of`, and the defaults select past departures. For
    flights departing in two to three days, pass 48 and 72 hours.
    """

    departs_after: timedelta = -72 * HOUR
    departs_by: timedelta = -48 * HOUR

    topics = ("passengers",)
    append_tables = ("passengers", "notified", "quarantine")
    outboxes = ("notifications",)

    def update(self, batch: Batch) -> None:
        batch.append("passengers", batch["passengers"])
        batch.append("quarantine", batch["rejected"])
        previous_as_of, as_of = self.clock(batch)
        candidates = (
            batch.written("passengers")
            if as_of == previous_as_of
            else batch.read("passengers")
        )
        due_passengers = views.filter_due_passengers(
            candidates, as_of, self.departs_after, self.departs_by
        )
        batch.append_new("notified", due_passengers)
        batch.append("notifications", batch.written("notified"))

    def published(self) -> DataFrame:
        """Read and decode the notifications in the outbox."""
        return decode_outbox_messages(
            self.read("notifications"), self.read("notified").schema
        )


class MealShortageJob(TopicJob):
    """Compare check-in counts with available meals, and publish new and changed shortages."""

    topics = ("checkins", "meals")
    append_tables = ("quarantine",)
    keyed_tables = {
        "checkin_counts": (*views.CABIN_KEYS, "flight_number"),
        "meal_reports": (*views.CABIN_KEYS, "available_meals"),
        "meal_status": views.CABIN_KEYS,
    }
    sorted_by = {"meal_status": views.CABIN_KEYS}
    outboxes = ("shortage_alerts",)

    def update(self, batch: Batch) -> None:
        batch.accumulate("checkin_counts", views.checkin_counts(batch["checkins"]))
        batch.accumulate("meal_reports", views.meal_reports(batch["meals"]))
        batch.append("quarantine", batch["rejected"])
        batch.refresh(
            "meal_status", views.meal_status, "checkin_counts", "meal_reports"
        )
        batch.append(
            "shortage_alerts", views.filter_meal_shortages(batch.revised("meal_status"))
        )

    def published(self) -> DataFrame:
        """Read and decode the alerts in the outbox."""
        return decode_outbox_messages(
            self.read("shortage_alerts"), self.read("meal_status").schema
        )
