"""Views of market ticks, trades and quotes. All drop rows with a null asset ID or event time."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from freshet.functions.numbers import (
    from_cents,
    rounded_mean_price,
    rounded_sample_stddev,
    to_cents,
)
from freshet.functions.time import MINUTE, SECOND, window_start
from freshet.operators.asof import asof_join
from freshet.operators.intervals import JoinInterval
from freshet.operators.products import skew_aware_join
from freshet.operators.rolling import (
    TimeFrame,
    count_of,
    max_of,
    min_of,
    rolling,
    sum_of,
)

ASSET_KEYS = ("asset_id",)

TICK_FRAME = 3 * SECOND
ENRICHMENT_TOLERANCE = 3 * SECOND
SPIKE_FRAME = 5 * MINUTE
VOLUME_FRAME = 10 * MINUTE


def tick_stats(ticks: DataFrame) -> DataFrame:
    """Return each tick with its asset's trailing mean price, mean spread and volatility.

    All three are rounded to cents from their exact values.
    """
    price = col("price")
    spread = col("ask_price") - col("bid_price")
    aggs = {
        "prices": count_of(price),
        "price_sum": sum_of(price),
        "squared_cents": sum_of(to_cents(price) * to_cents(price)),
        "spreads": count_of(spread),
        "spread_sum": sum_of(spread),
    }
    price_count, price_sum, squared_cents_sum, spread_count, spread_sum = map(col, aggs)
    volatility = rounded_sample_stddev(
        price_count, to_cents(price_sum), squared_cents_sum
    )
    return rolling(
        ticks, ASSET_KEYS, "event_time", {TimeFrame(TICK_FRAME): aggs}
    ).select(
        "asset_id",
        "event_time",
        "price",
        rounded_mean_price(price_sum, price_count).alias("average_price"),
        rounded_mean_price(spread_sum, spread_count).alias("bid_ask_spread"),
        from_cents(volatility).alias("rolling_volatility"),
    )


def enriched_ticks(
    ticks: DataFrame, stats: DataFrame, enrichment: DataFrame
) -> DataFrame:
    """Range-join ticks to all mean, volatility and enrichment rows within `ENRICHMENT_TOLERANCE`.

    The output has one row per combination, so it grows steeply with an asset's tick rate; skewed
    keys are split across tasks. To aggregate it, weight by match counts as `price_series` does.
    """
    interval = JoinInterval(ENRICHMENT_TOLERANCE, ENRICHMENT_TOLERANCE)
    # Only the enrichment join can drop ticks, so run it first to avoid wasted fan-out later.
    join_specs = {
        "enriched_at": (enrichment, "sector_performance", "sentiment_score"),
        "averaged_at": (stats, "average_price", "bid_ask_spread"),
        "volatile_at": (stats, "rolling_volatility"),
    }
    tick_bucket = interval.bucket("event_time").alias("bucket")
    join_inputs = [ticks.select(*ASSET_KEYS, "event_time", "price", tick_bucket)]
    for time_col, (df, *columns) in join_specs.items():
        buckets = interval.offered_buckets("event_time").alias("bucket")
        join_inputs.append(
            df.select(*ASSET_KEYS, col("event_time").alias(time_col), *columns, buckets)
        )
    joined = skew_aware_join(join_inputs, [*ASSET_KEYS, "bucket"])
    for time_col in join_specs:
        joined = joined.filter(interval.holds("event_time", time_col))
    pct_change = (
        _safe_divide(col("price") - col("average_price"), col("average_price")) * 100
    )
    return joined.select(
        "asset_id",
        "event_time",
        "average_price",
        pct_change.alias("price_change"),
        "bid_ask_spread",
        "rolling_volatility",
        "sector_performance",
        "sentiment_score",
    )


def price_series(stats: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Compute the row count and mean `average_price` of `enriched_ticks` per second.

    Uses weights instead of materializing the join: a tick with n ticks and e enrichment rows in
    range represents n * n * e rows, in which each matching mean occurs n * e times.
    """
    ticks = stats.select(
        *ASSET_KEYS, "event_time", "average_price", lit(1).alias("tick")
    )
    enrichment_markers = enrichment.select(
        *ASSET_KEYS, "event_time", lit(1).alias("note")
    )
    aggs = {
        "ticks": count_of(col("tick")),
        "notes": count_of(col("note")),
        "means": count_of(col("average_price")),
        "mean_sum": sum_of(col("average_price")),
    }
    combined = ticks.unionByName(enrichment_markers, allowMissingColumns=True)
    frame = TimeFrame(ENRICHMENT_TOLERANCE, ENRICHMENT_TOLERANCE)
    weight = col("ticks") * col("notes")
    weighted_sum = F.sum(col("mean_sum").cast("double") * weight)
    return (
        rolling(combined, ASSET_KEYS, "event_time", {frame: aggs})
        .filter("tick IS NOT NULL AND notes > 0")
        .groupBy(window_start("event_time", SECOND).alias("second_start"))
        .agg(
            F.sum(col("ticks") * weight).alias("enriched_rows"),
            try_divide(weighted_sum, F.sum(col("means") * weight)).alias("mean_price"),
        )
    )


def trades_with_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each trade to its asset's latest quote at or before it, dropping unmatched trades.

    Ties on quote time are broken by highest bid, then highest ask.
    """
    left = trades.selectExpr(
        "trade_id", "asset_id", "event_time AS trade_time", "price", "volume"
    )
    right = quotes.selectExpr(
        "asset_id", "event_time AS quote_time", "bid_price", "ask_price"
    )
    return asof_join(left, right, ASSET_KEYS, "trade_time", "quote_time", "inner")


def trade_flags(trades: DataFrame, factor: Decimal = Decimal("1.5")) -> DataFrame:
    """Flag trades whose volume exceeds `factor` times their asset's trailing mean volume."""
    volume = col("volume")
    aggs = {"volumes": count_of(volume), "volume_sum": sum_of(volume)}
    is_unusual = volume * col("volumes") > col("volume_sum") * lit(factor)
    return rolling(
        trades, ASSET_KEYS, "event_time", {TimeFrame(VOLUME_FRAME): aggs}
    ).select(
        "trade_id",
        "asset_id",
        "event_time",
        "volume",
        _null_safe_flag(is_unusual).alias("unusual_volume"),
    )


def quote_flags(
    quotes: DataFrame,
    spike: Decimal = Decimal("0.05"),
    tight_spread: Decimal = Decimal("0.20"),
    thin_volume: Decimal = Decimal("0.8"),
) -> DataFrame:
    """Flag price spikes and possible spoofing in quotes.

    A spike is flagged when the trailing price range exceeds `spike` times its low, and spoofing
    when the spread is below `tight_spread` and volume is below `thin_volume` times its mean.
    """
    price = col("price")
    volume = col("rolling_volume")
    price_aggs = {"low": min_of(price), "high": max_of(price)}
    volume_aggs = {"volumes": count_of(volume), "volume_sum": sum_of(volume)}
    frames = {TimeFrame(SPIKE_FRAME): price_aggs, TimeFrame(VOLUME_FRAME): volume_aggs}

    low = col("low")
    price_range = col("high") - col("low")
    is_spike = (low > 0) & (price_range > low * lit(spike))
    is_tight_spread = F.abs(col("bid_price") - col("ask_price")) < lit(tight_spread)
    is_thin_volume = volume * col("volumes") < col("volume_sum") * lit(thin_volume)
    return rolling(quotes, ASSET_KEYS, "event_time", frames).select(
        "asset_id",
        "event_time",
        _safe_divide(price_range, low).alias("percent_change"),
        _null_safe_flag(is_spike).alias("if_price_spike"),
        _null_safe_flag(is_tight_spread & is_thin_volume).alias("potential_spoofing"),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def _null_safe_flag(condition: Column) -> Column:
    """Return `condition` with nulls coalesced to false."""
    return coalesce(condition, lit(False))
