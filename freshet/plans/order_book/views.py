"""Views of raw order book records.

Raw prices are fixed-point integers in units of 1e-9. Normalised rows retain them in `_`-prefixed
columns alongside the prices in currency units, so that threshold comparisons are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    get,
    lit,
    size,
    stack,
    try_element_at,
    when,
)

from freshet.functions.numbers import widen_to_decimal
from freshet.functions.time import ZERO_DURATION, SECOND, window_start
from freshet.operators.intervals import (
    STREAM_SALT_BUCKETS,
    interval_join,
    stream_interval_join,
)
from freshet.operators.joins import skew_join, drop_nulls
from freshet.operators.products import skew_aware_join
from freshet.operators.rolling import TimeFrame, count_of, rolling
from freshet.operators.windows import explode_periods
from freshet.session import materialize

BOOK_KEYS = ("symbol", "venue")
BOOK_SIDE_KEYS = (*BOOK_KEYS, "side")

PRICE_SCALE = 1e9
QUOTE_LOOKBACK = SECOND
ALERT_WINDOW = 5 * SECOND

# Maps exchange action codes to event types.
EVENT_TYPES = {
    "A": "add",
    "M": "modify",
    "C": "cancel",
    "R": "clear",
    "T": "trade",
    "F": "fill",
    "N": "none",
}


def normalized_orders(raw_orders: DataFrame) -> DataFrame:
    """Decode order sides and actions and scale prices, skipping records with an unknown action."""
    event_type_map = create_map(
        *(lit(value) for entry in EVENT_TYPES.items() for value in entry)
    )
    return raw_orders.filter(_has_known_action()).select(
        "ts_event",
        *BOOK_KEYS,
        when(col("side") == "B", "bid").otherwise("ask").alias("side"),
        (col("price") / PRICE_SCALE).alias("price"),
        "order_size",
        try_element_at(event_type_map, col("order_action")).alias("event_type"),
        col("order_id").cast("string"),
        col("price").alias("_price"),
    )


def normalized_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Extract the best bid and ask of each snapshot, skipping snapshots without levels."""
    top_of_book = get("levels", 0)
    return raw_quotes.filter(_has_levels()).select(
        "ts_event",
        *BOOK_KEYS,
        (top_of_book["bid_px"] / PRICE_SCALE).alias("bid_px_00"),
        (top_of_book["ask_px"] / PRICE_SCALE).alias("ask_px_00"),
        top_of_book["bid_px"].alias("_bid"),
        top_of_book["ask_px"].alias("_ask"),
    )


def skipped_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the records that `normalized_orders` filters out."""
    return raw_orders.filter(~_has_known_action().eqNullSafe(True))


def skipped_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the records that `normalized_quotes` filters out."""
    return raw_quotes.filter(~_has_levels().eqNullSafe(True))


def orders_with_recent_quotes(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join add and cancel events to the quotes from the preceding second."""
    order_events, quote_prices = _prepare_join_inputs(orders.drop("order_id"), quotes)
    return interval_join(
        order_events,
        quote_prices,
        BOOK_KEYS,
        "ts_event",
        "quote_time",
        QUOTE_LOOKBACK,
        how="left",
    )


def quoted_orders(
    orders: DataFrame, quotes: DataFrame, salt_buckets: int = STREAM_SALT_BUCKETS
) -> DataFrame:
    """Return the matched rows of `orders_with_recent_quotes` using a stream-stream inner join."""
    join_args = (BOOK_KEYS, "ts_event", "quote_time", QUOTE_LOOKBACK)
    # Keep order_id through the join to spread otherwise identical orders across salt buckets.
    return stream_interval_join(
        *_prepare_join_inputs(orders, quotes), *join_args, bands=salt_buckets
    ).drop("order_id")


def spoofing_alerts(
    orders: DataFrame,
    quotes: DataFrame,
    size_threshold: int = 1000,
    tolerance_pct: int = 1,
) -> DataFrame:
    """Return windows with multiple matches between large cancels and recent quotes near their price.

    Cancel-quote pairs are counted without being materialised. A busy book has few distinct best
    prices, so each cancel is joined to the distinct prices quoted around its event time, and a
    rolling count per price gives the number of quotes for each match.
    """
    cancels = materialize(
        orders.filter(
            (col("event_type") == "cancel") & (col("order_size") > size_threshold)
        )
        .groupBy(*BOOK_SIDE_KEYS, "ts_event", "_price")
        .agg(count("*").alias("cancels"))
    )
    best_prices = _best_prices_in_lookback(cancels, quotes)
    candidate_prices = (
        explode_periods(best_prices, "ts_event", SECOND, ZERO_DURATION, QUOTE_LOOKBACK)
        .select(*BOOK_SIDE_KEYS, "_period", "best")
        .distinct()
    )

    is_near_best = (
        F.abs(widen_to_decimal("_price") - col("best")) * 100
        < widen_to_decimal("best") * tolerance_pct
    )
    matches = materialize(
        skew_aware_join(
            [_with_second_period(cancels), candidate_prices],
            [*BOOK_SIDE_KEYS, "_period"],
        )
        .filter(is_near_best)
        .select(*best_prices.columns, "cancels")
    )
    combined = matches.unionByName(
        best_prices.withColumn("quote", lit(1)), allowMissingColumns=True
    )
    quote_count_spec = {TimeFrame(QUOTE_LOOKBACK): {"quotes": count_of(col("quote"))}}
    return (
        drop_nulls(
            rolling(combined, [*BOOK_SIDE_KEYS, "best"], "ts_event", quote_count_spec),
            "cancels",
        )
        .groupBy(
            window_start("ts_event", ALERT_WINDOW).alias("window_start"), *BOOK_KEYS
        )
        .agg(F.sum(col("cancels") * col("quotes")).alias("num_cancellations"))
        .filter(col("num_cancellations") > 1)
    )


def _prepare_join_inputs(
    orders: DataFrame, quotes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    order_events = orders.filter(col("event_type").isin("add", "cancel")).drop("_price")
    quote_prices = quotes.select(
        *BOOK_KEYS, col("ts_event").alias("quote_time"), "bid_px_00", "ask_px_00"
    )
    return order_events, quote_prices


def _best_prices_in_lookback(cancels: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the `best` price per side for quotes in any second overlapping a cancel's lookback."""
    join_keys = [*BOOK_KEYS, "_period"]
    lookback_periods = explode_periods(
        cancels, "ts_event", SECOND, QUOTE_LOOKBACK, ZERO_DURATION
    ).select(join_keys)
    candidate_quotes = skew_join(
        _with_second_period(quotes), lookback_periods.distinct(), join_keys, "semi"
    )
    side_prices = stack(lit(2), lit("bid"), "_bid", lit("ask"), "_ask").alias(
        "side", "best"
    )
    return materialize(
        drop_nulls(candidate_quotes.select(*BOOK_KEYS, "ts_event", side_prices), "best")
    )


def _with_second_period(df: DataFrame) -> DataFrame:
    return df.withColumn("_period", window_start("ts_event", SECOND))


def _has_known_action() -> Column:
    return col("order_action").isin(*EVENT_TYPES)


def _has_levels() -> Column:
    return size("levels") > 0
