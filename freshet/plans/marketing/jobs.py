"""Streaming job for the marketing feed."""

from pyspark.sql import DataFrame

from freshet.plans.marketing import views
from freshet.sources.inputs import feed_inputs
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job

CAMPAIGN = ("campaign_id",)
VARIANT = ("variant_id",)
CAMPAIGN_WINDOW_KEYS = (*CAMPAIGN, "window_start")


class MarketingJob(Job):
    """Incrementally update campaign performance, channel attribution and A/B test results.

    Campaigns and variants may arrive after their events; the affected windows are then recomputed.
    """

    inputs = feed_inputs("marketing_feed", "event", "campaign", "variant")
    append_tables = (
        "events",
        "campaigns",
        "variants",
        "channel_members",
        "variant_windows",
    )
    keyed_tables = {
        "campaign_performance": CAMPAIGN_WINDOW_KEYS,
        "ab_test_results": CAMPAIGN_WINDOW_KEYS,
        "channel_attribution": views.CHANNEL_WINDOW_KEYS,
    }
    sorted_by = {
        "events": CAMPAIGN_WINDOW_KEYS,
        "campaigns": CAMPAIGN,
        "variants": VARIANT,
    }

    def update(self, batch: Batch) -> None:
        new_events = views.with_report_window(batch["event"])
        batch.append("events", new_events)
        batch.append("campaigns", batch["campaign"])
        batch.append("variants", batch["variant"])
        batch.append_new(
            "variant_windows", new_events.select(*VARIANT, *CAMPAIGN_WINDOW_KEYS)
        )
        batch.append_new("channel_members", views.channel_members(new_events))
        increments = views.channel_increments(
            new_events, batch.written("channel_members")
        )
        batch.accumulate(
            "channel_attribution", increments, finish=views.with_order_value
        )

        stale_scope = batch.scope(
            CAMPAIGN_WINDOW_KEYS,
            batch.written("events"),
            batch.previous("events", batch.touched(CAMPAIGN, "campaigns")),
            batch.previous("variant_windows", batch.touched(VARIANT, "variants")),
        )
        events = batch.read("events", stale_scope)
        campaigns = batch.read("campaigns", batch.scope(CAMPAIGN, events))
        variants = batch.read("variants", batch.scope(VARIANT, events))
        batch.replace(
            "campaign_performance",
            stale_scope,
            views.campaign_performance(events, campaigns),
        )
        batch.replace(
            "ab_test_results",
            stale_scope,
            views.ab_test_results(events, campaigns, variants),
        )

    def campaign_revenue(self) -> DataFrame:
        """Return revenue per window and campaign from the stored `campaign_performance` table."""
        return views.campaign_revenue(self.read("campaign_performance"))
