"""Views of betting positions, market prices, settled bets and profiles."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from freshet.functions.time import DAY, MINUTE, window_start
from freshet.operators.joins import skew_join, deduplicate_with_count, drop_nulls
from freshet.operators.ranking import latest_per_key
from freshet.operators.windows import temporal_filter

POSITION_KEYS = ("position_id",)
POSITION_BOOKMAKER_KEYS = ("position_id", "bookmaker")

# Break timestamp ties by treating the higher price as more recent.
PRICE_RECENCY_COLUMNS = ("last_update", "market_price")


def filter_valid_prices(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null position ID or event time, and select `keys`, price and timestamp."""
    return drop_nulls(prices, "position_id", "event_time").select(
        *keys, "market_price", col("event_time").alias("last_update")
    )


def latest_prices(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest price per `keys` (position, or position and bookmaker)."""
    return latest_per_key(
        filter_valid_prices(prices, keys), keys, *PRICE_RECENCY_COLUMNS
    )


def position_overview(positions: DataFrame, latest: DataFrame) -> DataFrame:
    """Value each position row at its latest price and assign a risk level based on `max_risk`."""
    profit = (col("market_price") - col("fair_value")) * col("stake_amount")
    max_risk = col("max_risk")
    risk_level = (
        when(profit > max_risk, "High")
        .when(profit >= max_risk * 0.5, "Medium")
        .otherwise("Low")
    )
    return skew_join(positions, latest, POSITION_KEYS).select(
        "position_id",
        "position_name",
        "league",
        "stake_amount",
        "max_risk",
        "fair_value",
        "market_price",
        profit.alias("profit_loss"),
        risk_level.alias("risk_level"),
        "last_update",
    )


def risk_level_summary(overview: DataFrame) -> DataFrame:
    """Aggregate `position_overview` into a row count and total profit per risk level."""
    return overview.groupBy("risk_level").agg(
        count("*").alias("position_count"),
        F.sum("profit_loss").alias("sum_profit_loss"),
    )


def risk_level_deltas(delta: DataFrame) -> DataFrame:
    """Compute `risk_level_summary` deltas from `position_overview` changes (`weight` 1 or -1)."""
    weight = col("weight")
    profit = col("profit_loss")
    return delta.groupBy("risk_level").agg(
        F.sum(weight).alias("position_count"),
        F.sum(profit * weight).alias("sum_profit_loss"),
        F.sum(when(profit.isNotNull(), weight)).alias("_profits"),
    )


def occupied_risk_levels(totals: DataFrame) -> DataFrame:
    """Drop risk levels with no positions from the accumulated `risk_level_deltas`.

    The profit sum is set to null for levels that have no non-null profit values.
    """
    profit = when(col("_profits") > 0, col("sum_profit_loss"))
    return totals.filter(col("position_count") > 0).withColumn(
        "sum_profit_loss", profit
    )


def league_profit(
    overview: DataFrame, as_of: datetime, period: timedelta = 7 * DAY
) -> DataFrame:
    """Compute the mean profit per league and minute.

    Only positions last priced within `period` before `as_of` are included.
    """
    return (
        temporal_filter(
            overview, "last_update", as_of, -period, timedelta(0), closed="left"
        )
        .groupBy("league", window_start("last_update", MINUTE).alias("minute_start"))
        .agg(avg("profit_loss").alias("avg_profit_loss"))
    )


def bookmaker_prices(positions: DataFrame, latest: DataFrame) -> DataFrame:
    """Join each position row to its latest price from each bookmaker."""
    position_details = positions.select("position_id", "position_name", "league")
    return skew_join(position_details, latest, POSITION_KEYS)


def bookmaker_mean_price(positions: DataFrame, latest: DataFrame) -> DataFrame:
    """Compute the mean price in `bookmaker_prices` per bookmaker.

    Prices are weighted by each position's row count to avoid join fan-out.
    """
    price = col("market_price")
    weight = col("copies")
    avg_price = try_divide(
        F.sum(price * weight), F.sum(when(price.isNotNull(), weight))
    )
    return (
        skew_join(
            latest,
            deduplicate_with_count(positions.select("position_id")),
            POSITION_KEYS,
        )
        .groupBy("bookmaker")
        .agg(F.sum(weight).alias("position_rows"), avg_price.alias("avg_market_price"))
    )


def bet_totals(bets: DataFrame) -> DataFrame:
    """Aggregate settled bets per user into totals that are additive across batches."""
    return bets.groupBy("user_id").agg(
        count("*").alias("total_bets"),
        count_if(col("bet_result") == "Win").alias("wins"),
        count_if(col("bet_result") == "Loss").alias("losses"),
        F.sum("profit_loss").alias("total_profit_loss"),
        count("profit_loss").alias("_results"),
    )


def betting_patterns(totals: DataFrame) -> DataFrame:
    """Add the mean profit to the output of `bet_totals`."""
    avg_profit = try_divide("total_profit_loss", "_results").alias("avg_profit_loss")
    return totals.select(
        "user_id",
        "total_bets",
        "wins",
        "losses",
        avg_profit,
        "total_profit_loss",
        "_results",
    )


def exposure(positions: DataFrame) -> DataFrame:
    """Compute the total stake and position row count per user."""
    return positions.groupBy("user_id").agg(
        F.sum("stake_amount").alias("total_exposure"),
        count("*").alias("active_positions"),
    )


def high_risk_users(
    profiles: DataFrame,
    exposures: DataFrame,
    patterns: DataFrame,
    usual_bets: float = 5,
) -> DataFrame:
    """Return the profiles of users with high exposure and negative average profit.

    Exposure is high when it exceeds `usual_bets` times the user's average bet size.
    """
    losing_users = exposures.join(
        patterns.filter(col("avg_profit_loss") < 0), "user_id"
    )
    return (
        skew_join(profiles, losing_users, ["user_id"])
        .filter(col("total_exposure") > col("avg_bet_size") * usual_bets)
        .select(
            "user_id",
            "username",
            "risk_tolerance",
            "total_exposure",
            "active_positions",
            "total_bets",
            "avg_profit_loss",
            "total_profit_loss",
        )
    )
