"""Streaming job over flight API responses."""

from pyspark.sql import DataFrame

from freshet.operators.windows import WINDOW
from freshet.plans.flights import views
from freshet.streaming.batch import Batch
from freshet.streaming.job import TopicJob


class FlightTrackingJob(TopicJob):
    """Flatten flight responses and maintain hourly counts per airport, airline and time zone."""

    topics = ("flight_responses",)
    append_tables = ("flights", "quarantine")
    keyed_tables = {
        "airline_summary": ("airline_name", *WINDOW),
        "airport_movements": ("airport", *WINDOW),
        "airport_summary": ("airport", *WINDOW),
        "zone_movements": ("zone_name", *WINDOW),
        "zone_summary": ("zone_name", *WINDOW),
    }

    def update(self, batch: Batch) -> None:
        batch.append("flights", views.flatten_flights(batch["flight_responses"]))
        batch.append("quarantine", batch["rejected"])
        flights = batch.written("flights")
        batch.accumulate("airport_movements", views.airport_movements(flights))
        batch.accumulate("zone_movements", views.zone_movements(flights))
        batch.accumulate("airline_summary", views.airline_hourly_flights(flights))
        batch.refresh("airport_summary", views.in_both_directions, "airport_movements")
        batch.refresh("zone_summary", views.in_both_directions, "zone_movements")

    def busiest_airports(self) -> DataFrame:
        """Return the airport summary sorted by arrivals, then departures, in descending order."""
        return views.sort_by_flight_count(self.read("airport_summary"))
