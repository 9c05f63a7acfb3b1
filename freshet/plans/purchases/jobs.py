"""Streaming jobs over the two purchase topics."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from freshet.plans.purchases import views
from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.job import TopicJob
from freshet.streaming.native import AggregateJob


class PurchaseBalanceJob(TopicJob):
    """Incrementally maintain each customer's all-time balance of inbound and outbound purchases.

    State is limited to six aggregates per customer, regardless of message volume.
    """

    topics = (views.INBOUND, views.OUTBOUND)
    append_tables = ("quarantine",)
    keyed_tables = {"customer_totals": ("customer_id",), "balances": ("customer_id",)}

    def update(self, batch: Batch) -> None:
        inbound, outbound = (batch[topic] for topic in self.topics)
        batch.accumulate("customer_totals", views.customer_totals(inbound, outbound))
        batch.append("quarantine", batch["rejected"])
        batch.refresh("balances", views.balances, "customer_totals")


@dataclass(kw_only=True)
class OutboundVolumeJob(AggregateJob):
    """Maintain per-minute totals of outbound quantity and amount; `lateness` adds a watermark."""

    lateness: timedelta | None = None

    keyed_tables = {"outbound_per_minute": ("window_end",)}

    def result(self, streams: Source) -> DataFrame:
        return views.outbound_per_minute(streams.topic(views.OUTBOUND), self.lateness)
