"""Queries over the market feed."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.markets import jobs, views
from freshet.sources.source import Source


def enriched_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return ticks range-joined to rolling statistics, sector data and sentiment."""
    return jobs.MarketEnrichmentJob.backfill(spark, folder).read("enriched_ticks")


def quote_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill surveillance flags for trades and quotes, and return the quote flags."""
    return jobs.MarketSurveillanceJob.backfill(spark, folder).read("quote_flags")


def tick_rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tick with its asset's trailing three-second mean price, spread and volatility."""
    return views.tick_stats(Source(spark, folder).feed("market_feed", "tick"))


def unusual_trade_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trade, flagged if volume is well above its asset's trailing ten-minute mean."""
    return views.trade_flags(Source(spark, folder).feed("market_feed", "trade"))


def price_series_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rolling price of the enriched ticks per second."""
    source = Source(spark, folder)
    ticks = source.feed("market_feed", "tick")
    enrichment = source.feed("market_feed", "enrichment")
    return views.price_series(views.tick_stats(ticks), enrichment)


def trades_at_prevailing_quote(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each trade to the prevailing quote, dropping unmatched trades."""
    source = Source(spark, folder)
    trades = source.feed("market_feed", "trade")
    quotes = source.feed("market_feed", "quote")
    return views.trades_with_quotes(trades, quotes)
