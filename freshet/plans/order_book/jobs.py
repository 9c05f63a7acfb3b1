"""Jobs over raw order book records."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freshet.functions.time import ZERO_DURATION, window_start
from freshet.operators.intervals import STREAM_SALT_BUCKETS
from freshet.operators.windows import explode_periods, with_optional_watermark
from freshet.plans.order_book import views
from freshet.sinks.folders import VersionedTable, drop_internal_columns
from freshet.sources.inputs import feed_inputs
from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job
from freshet.streaming.native import JoinJob

BOOK_WINDOW_KEYS = (*views.BOOK_KEYS, "_period")


class SpoofingAlertJob(Job):
    """Detect bursts of large cancels near the best quote, and publish new and changed alerts."""

    inputs = feed_inputs("book_records", "order", "quote")
    append_tables = ("orders", "quotes", "skipped_orders", "skipped_quotes")
    keyed_tables = {"alerts": BOOK_WINDOW_KEYS}
    sorted_by = dict.fromkeys(("orders", "quotes", "alerts"), BOOK_WINDOW_KEYS)
    outboxes = ("alert_feed",)

    def update(self, batch: Batch) -> None:
        window_size = views.ALERT_WINDOW
        lookback = views.QUOTE_LOOKBACK
        period_column = {"_period": window_start("ts_event", window_size)}
        batch.append(
            "orders", views.normalized_orders(batch["order"]).withColumns(period_column)
        )
        batch.append(
            "quotes", views.normalized_quotes(batch["quote"]).withColumns(period_column)
        )
        batch.append("skipped_orders", views.skipped_orders(batch["order"]))
        batch.append("skipped_quotes", views.skipped_quotes(batch["quote"]))

        quote_windows = explode_periods(
            batch.written("quotes"), "ts_event", window_size, ZERO_DURATION, lookback
        )
        stale_scope = batch.scope(
            BOOK_WINDOW_KEYS, batch.written("orders"), quote_windows
        )
        quotes = batch.read(
            "quotes", batch.widened(stale_scope, window_size, lookback, ZERO_DURATION)
        )
        alerts = views.spoofing_alerts(batch.read("orders", stale_scope), quotes)
        batch.replace(
            "alerts", stale_scope, alerts.withColumn("_period", col("window_start"))
        )
        batch.append("alert_feed", drop_internal_columns(batch.revised("alerts")))


@dataclass(kw_only=True)
class QuotedOrdersJob(JoinJob):
    """Stream-stream join of add and cancel events to the quotes from the preceding second.

    `lateness` sets the watermark delay: Spark evicts state and drops late records behind the
    watermark. Without it, no match is missed but state grows without bound.
    Each record is replicated `bands` times in state to spread a hot symbol across many tasks.
    """

    lateness: timedelta | None = None
    bands: int = STREAM_SALT_BUCKETS

    append_tables = ("quoted_orders",)

    def result(self, streams: Source) -> DataFrame:
        orders, quotes = (
            with_optional_watermark(
                streams.feed("book_records", name), "ts_event", self.lateness
            )
            for name in ("order", "quote")
        )
        return views.quoted_orders(
            views.normalized_orders(orders), views.normalized_quotes(quotes), self.bands
        )


def normalize_orders(source: Source, output_path: str) -> DataFrame:
    """Normalise order records, writing those with an unknown action under `output_path`."""
    raw_orders = source.feed("book_records", "order")
    VersionedTable(source.spark, f"{output_path}/skipped_orders").write(
        views.skipped_orders(raw_orders)
    )
    return drop_internal_columns(views.normalized_orders(raw_orders))


def normalize_quotes(source: Source, output_path: str) -> DataFrame:
    """Extract each snapshot's best bid and ask, writing empty snapshots under `output_path`."""
    raw_quotes = source.feed("book_records", "quote")
    VersionedTable(source.spark, f"{output_path}/skipped_quotes").write(
        views.skipped_quotes(raw_quotes)
    )
    return drop_internal_columns(views.normalized_quotes(raw_quotes))
