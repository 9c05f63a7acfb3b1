"""Queries over the betting feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freshet.plans import DEFAULT_AS_OF
from freshet.plans.betting import jobs, views
from freshet.sources.source import Source


def position_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `PositionRiskJob` and return each position's profit and risk level."""
    return jobs.PositionRiskJob.backfill(spark, folder).read("position_overview")


def high_risk_users(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `BettingBehaviorJob` and return high-exposure bettors who lose on average."""
    return jobs.BettingBehaviorJob.backfill(spark, folder).read("high_risk_users")


def betting_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `BettingPatternsJob` and return each bettor's wins, losses and profit."""
    return jobs.BettingPatternsJob.backfill(spark, folder).read("betting_patterns")


def user_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total stake and position count per bettor."""
    return views.exposure(Source(spark, folder).feed("betting_feed", "position"))


def bookmaker_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position with its latest price from each bookmaker."""
    return views.bookmaker_prices(
        *_load_positions_and_latest_prices(spark, folder, views.POSITION_BOOKMAKER_KEYS)
    )


def bookmaker_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean of each bookmaker's latest prices across all positions."""
    return views.bookmaker_mean_price(
        *_load_positions_and_latest_prices(spark, folder, views.POSITION_BOOKMAKER_KEYS)
    )


def risk_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position count and total profit per risk level."""
    overview = views.position_overview(
        *_load_positions_and_latest_prices(spark, folder, views.POSITION_KEYS)
    )
    return views.risk_level_summary(overview)


def league_profit_last_week(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the mean position profit per league and minute for the week before `as_of`."""
    overview = views.position_overview(
        *_load_positions_and_latest_prices(spark, folder, views.POSITION_KEYS)
    )
    return views.league_profit(overview, as_of)


def _load_positions_and_latest_prices(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Load the positions and the latest price per `keys`."""
    source = Source(spark, folder)
    prices = source.feed("betting_feed", "price")
    return source.feed("betting_feed", "position"), views.latest_prices(prices, keys)
