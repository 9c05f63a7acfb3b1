"""Streaming jobs for the market feed.

Rolling results are keyed by asset and minute. New or late rows trigger a recompute of only the
minutes whose window frames they affect, reading only the stored minutes that those depend on.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from freshet.functions.time import MINUTE, ZERO_DURATION, window_start
from freshet.operators.windows import explode_periods
from freshet.plans.markets import views
from freshet.sources.inputs import feed_inputs
from freshet.streaming.batch import Batch, View
from freshet.streaming.job import Job

ASSET_MINUTE_KEYS = ("asset_id", "_period")


class MarketEnrichmentJob(Job):
    """Enrich ticks with rolling price, spread and volatility, and range-joined sector data."""

    inputs = feed_inputs("market_feed", "tick", "enrichment")
    append_tables = ("ticks", "enrichment")
    keyed_tables = {
        "tick_stats": ASSET_MINUTE_KEYS,
        "enriched_ticks": ASSET_MINUTE_KEYS,
    }
    sorted_by = dict.fromkeys(("ticks", "enrichment", "tick_stats"), ASSET_MINUTE_KEYS)

    def update(self, batch: Batch) -> None:
        batch.append("ticks", _with_minute_period(batch["tick"]))
        batch.append("enrichment", _with_minute_period(batch["enrichment"]))
        _refresh_view(
            batch, "tick_stats", views.tick_stats, ["ticks"], views.TICK_FRAME
        )
        tolerance = views.ENRICHMENT_TOLERANCE
        sources = ["ticks", "tick_stats", "enrichment"]
        _refresh_view(
            batch, "enriched_ticks", views.enriched_ticks, sources, tolerance, tolerance
        )


class MarketSurveillanceJob(Job):
    """Flag price spikes and possible spoofing in quotes, and unusual volume in trades."""

    inputs = feed_inputs("market_feed", "trade", "quote")
    append_tables = ("trades", "quotes")
    keyed_tables = {"trade_flags": ASSET_MINUTE_KEYS, "quote_flags": ASSET_MINUTE_KEYS}
    sorted_by = dict.fromkeys(append_tables, ASSET_MINUTE_KEYS)

    def update(self, batch: Batch) -> None:
        batch.append("trades", _with_minute_period(batch["trade"]))
        batch.append("quotes", _with_minute_period(batch["quote"]))
        longest_frame = max(views.SPIKE_FRAME, views.VOLUME_FRAME)
        _refresh_view(
            batch, "quote_flags", views.quote_flags, ["quotes"], longest_frame
        )
        _refresh_view(
            batch, "trade_flags", views.trade_flags, ["trades"], views.VOLUME_FRAME
        )


def _with_minute_period(df: DataFrame) -> DataFrame:
    return df.withColumn("_period", window_start("event_time", MINUTE))


def _refresh_view(
    batch: Batch,
    table_name: str,
    view: View,
    sources: list[str],
    lookback: timedelta,
    lookahead: timedelta = ZERO_DURATION,
) -> None:
    """Incrementally refresh a view that reads source rows within `lookback` and `lookahead`."""
    affected_periods = [
        explode_periods(
            batch.written(source), "event_time", MINUTE, lookahead, lookback
        )
        for source in sources
    ]
    stale_scope = batch.scope(ASSET_MINUTE_KEYS, *affected_periods)
    read_scope = batch.widened(stale_scope, MINUTE, lookback, lookahead)
    recomputed = view(*(batch.read(source, read_scope) for source in sources))
    batch.replace(
        table_name, stale_scope, stale_scope.restrict(_with_minute_period(recomputed))
    )
