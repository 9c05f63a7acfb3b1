"""Streaming jobs over page visits."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freshet.functions.time import MINUTE
from freshet.plans.visits import views
from freshet.sinks.database import DatabaseTable
from freshet.sources.inputs import changes, table
from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job, TopicJob
from freshet.streaming.native import AggregateJob

ACTION_KEY = ("user_id", "page_id", "window_end")


class VisitLandingJob(TopicJob):
    """Decode JSON page visits into a typed table and quarantine malformed messages."""

    topics = ("website_visits",)
    append_tables = ("visits", "quarantine")

    def update(self, batch: Batch) -> None:
        batch.append("visits", views.typed_visits(batch["website_visits"]))
        batch.append("quarantine", batch["rejected"])


class PageStatsJob(Job):
    """Maintain the visit count, exact distinct visitor count and last visit time per page.

    Visitors are stored as individual rows in `visitors` rather than one set per page, so the state
    for a hot page is distributed across the cluster.
    """

    inputs = {"visits": table("site_visits", "page_id", "user_id", "action_time")}
    append_tables = ("visitors",)
    keyed_tables = {"page_stats": ("page_id",)}

    def update(self, batch: Batch) -> None:
        batch.append_new("visitors", views.visitors(batch["visits"]))
        deltas = views.page_stats_deltas(batch["visits"], batch.written("visitors"))
        batch.accumulate("page_stats", deltas, maxima=["last_visit_time"])


class ApproximateAudienceJob(AggregateJob):
    """Maintain approximate distinct visitor counts using fixed-size state per page."""

    keyed_tables = {"audiences": ("page_id",)}

    def result(self, streams: Source) -> DataFrame:
        return views.approximate_audiences(streams.table("site_visits"))


class VisitEnrichmentJob(Job):
    """Keep every visit enriched with its user's current name and age.

    User updates and deletes propagate to all of that user's enriched visits. Late-arriving users
    are joined to their earlier visits.
    """

    inputs = {"visits": table("site_visits"), "users": changes("users")}
    append_tables = ("visits",)
    mirrors = ("users",)
    keyed_tables = {"enriched_visits": ("user_id",)}
    sorted_by = {"visits": ("user_id",)}

    def update(self, batch: Batch) -> None:
        batch.append("visits", batch["visits"])
        batch.mirror("users")
        batch.enrich("enriched_visits", views.visits_with_users, "visits", "users")


@dataclass(kw_only=True)
class TopPagesJob(Job):
    """Maintain the top `pages` pages by distinct visitors younger than `below_age`.

    Users who reach that age or are deleted are retracted from the count of every page they
    visited. Late-arriving users are counted for their earlier visits.
    """

    below_age: int = views.YOUNG_BELOW
    pages: int = views.TOP_PAGES

    inputs = {
        "visits": table("site_visits", "page_id", "user_id"),
        "users": changes("users", "age"),
    }
    append_tables = ("visitors",)
    mirrors = ("users",)
    keyed_tables = {
        "young_visitors": ("user_id",),
        "audiences": ("page_id",),
        "top_pages": ("page_rank",),
    }
    sorted_by = {"visitors": ("user_id", "page_id"), "young_visitors": ("user_id",)}

    def update(self, batch: Batch) -> None:
        batch.append_new("visitors", views.visitors(batch["visits"]))
        batch.mirror("users")
        filter_by_age = partial(views.young_visitors, below_age=self.below_age)
        batch.enrich("young_visitors", filter_by_age, "visitors", "users")
        deltas = views.audiences(batch.delta("young_visitors"), col("weight"))
        batch.accumulate(
            "audiences", deltas, finish=lambda totals: totals.filter("total_visits > 0")
        )
        batch.rank("top_pages", "audiences", views._page_rank_order(), self.pages)


@dataclass(kw_only=True)
class VisitActionsJob(Job):
    """Count actions per user, page and window, and emit new and changed rows.

    Rows are appended to `deliveries`, and to `target` if set. Both record the batch ID in the
    `batch` column; for each key, the row with the highest batch ID is the current version.
    """

    target: DatabaseTable | None = None

    inputs = {
        "visits": table("site_visits"),
        "users": changes("users", *views.USER_DETAILS),
    }
    append_tables = ("deliveries",)
    mirrors = ("users",)
    keyed_tables = {"action_counts": ACTION_KEY, "user_actions": ACTION_KEY}
    sorted_by = {"user_actions": ACTION_KEY}

    def update(self, batch: Batch) -> None:
        batch.accumulate("action_counts", views.action_counts(batch["visits"]))
        batch.mirror("users")

        changed_user_actions = batch.read(
            "action_counts", batch.touched(["user_id"], "users")
        )
        affected_keys = batch.scope(
            ACTION_KEY, batch.written("action_counts"), changed_user_actions
        )
        users = batch.read(
            "users", batch.touched(["user_id"], "users", "action_counts")
        )
        enriched_actions = views.enrich_actions_with_users(
            batch.read("action_counts", affected_keys), users
        )
        batch.replace("user_actions", affected_keys, enriched_actions)

        batch.append("deliveries", batch.revised("user_actions"))
        if self.target:
            self.target.append(batch.number, batch.written("deliveries"))


@dataclass(kw_only=True)
class OnTimeVisitsJob(Job):
    """Count visits per page and window, routing rows that exceed `lateness` to `set_aside`.

    Lateness is based on each row's event time and ingestion time rather than a watermark, so
    counts do not depend on arrival order. No streaming state is carried between batches: each
    batch reads back only the stored windows it affects.
    """

    lateness: timedelta = 10 * MINUTE

    inputs = {"visits": table("site_visits")}
    append_tables = ("set_aside",)
    keyed_tables = {"visit_counts": ("page_id", "window_start", "window_end")}

    def update(self, batch: Batch) -> None:
        is_on_time = views.is_on_time(self.lateness)
        batch.append("set_aside", batch["visits"].filter(~is_on_time))
        batch.accumulate(
            "visit_counts", views.visits_per_window(batch["visits"].filter(is_on_time))
        )
