"""Jobs over the change log of the user table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freshet.operators.changes import to_append_only
from freshet.plans.users import views
from freshet.sinks.catalog import CatalogTable
from freshet.sinks.database import DatabaseTable
from freshet.sinks.folders import VersionedTable
from freshet.sources.inputs import changes
from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job


class UserMirrorJob(Job):
    """Mirror the user table from its change log, handling out-of-order changes."""

    inputs = {"users": changes("users")}
    mirrors = ("users",)

    def update(self, batch: Batch) -> None:
        batch.mirror("users")


@dataclass(kw_only=True)
class CityAgeJob(Job):
    """Incrementally maintain the mean age per city, offloading the operational database.

    Results are stored in `city_ages` and synced to `target` if set. A changed user is retracted
    from their old city's totals and added to the new city's, so no city is fully recomputed.
    """

    target: DatabaseTable | None = None

    inputs = {"users": changes("users", "city", "age")}
    mirrors = ("users",)
    keyed_tables = {"age_totals": ("city",), "city_ages": ("city",)}

    def update(self, batch: Batch) -> None:
        batch.mirror("users")
        deltas = views.age_totals(batch.delta("users"), col("weight"))
        batch.accumulate("age_totals", deltas, finish=views.with_known_ages)
        batch.refresh("city_ages", views.city_ages, "age_totals")
        if self.target:
            changed_cities = deltas.select("city")
            self.target.replace(changed_cities, batch.written("city_ages"))


@dataclass(kw_only=True)
class UserHistoryJob(Job):
    """Append each inserted or updated user row to a named lakehouse table, skipping duplicates."""

    table_name: str
    table_format: str = "parquet"

    inputs = {"users": changes("users")}

    @property
    def history(self) -> CatalogTable:
        location = f"{self.output}/user_history"
        return CatalogTable(self.spark, self.table_name, self.table_format, location)

    def update(self, batch: Batch) -> None:
        # Initial snapshot rows share one log position, so deduplicate on `user_id` as well.
        self.history.append_new(views.after_images(batch["users"]), ["seq", "user_id"])


def publish_city_change_feed(source: Source, output: str) -> DataFrame:
    """Write the daily change feed of mean age per city, in both full and append-only form."""
    changes = views.daily_city_changes(source.changes("users"))
    feed = VersionedTable(source.spark, f"{output}/feed").write(changes)
    VersionedTable(source.spark, f"{output}/append_only_feed").write(
        to_append_only(feed)
    )
    return feed


def write_cities_clustered_by_age(source: Source, output: str) -> DataFrame:
    """Write the mean age per city, clustered by `avg_age` so that range queries can skip files."""
    cities = views.city_ages(views.age_totals(source.current("users")))
    return VersionedTable(source.spark, output).write_clustered(cities, "avg_age")
