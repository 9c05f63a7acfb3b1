"""Views of inbound and outbound purchase messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freshet.functions.numbers import widen_to_decimal
from freshet.functions.time import MINUTE
from freshet.operators.joins import window_join, drop_nulls
from freshet.operators.windows import window_totals

INBOUND = "purchase_constant"
OUTBOUND = "purchase_varying"


def customer_totals(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Aggregate inbound and outbound message counts, quantities and amounts per customer."""
    inbound_measures, outbound_measures = (
        df.selectExpr(
            "customer_id",
            f"quant_{direction}",
            f"tot_amnt_{direction}",
            f"1 AS messages_{direction}",
        )
        for df, direction in ((inbound, "in"), (outbound, "out"))
    )
    combined = drop_nulls(
        inbound_measures.unionByName(outbound_measures, allowMissingColumns=True),
        "customer_id",
    )
    return combined.groupBy("customer_id").agg(
        *_sum_columns(*combined.drop("customer_id").columns)
    )


def balances(totals: DataFrame) -> DataFrame:
    """Sum inbound minus outbound values over all of a customer's inbound-outbound message pairs.

    Each message pairs with every message in the opposite direction, so multiplying the totals by
    the opposite message count avoids a many-to-many join.
    """
    inbound_count = col("messages_in")
    outbound_count = col("messages_out")
    quantity = (
        widen_to_decimal("quant_in") * outbound_count
        - widen_to_decimal("quant_out") * inbound_count
    )
    amount = col("tot_amnt_in") * outbound_count - col("tot_amnt_out") * inbound_count
    return drop_nulls(totals, "messages_in", "messages_out").select(
        "customer_id",
        quantity.cast("bigint").alias("quant_tot"),
        amount.alias("amnt_tot"),
    )


def outbound_per_minute(
    outbound: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Sum outbound quantity and amount per minute; on a stream, `lateness` bounds the state."""
    measures = _sum_columns("quant_out", "tot_amnt_out")
    return window_totals(outbound, [], "ts", MINUTE, measures, lateness).drop(
        "window_start"
    )


def flows_per_minute(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Full outer join inbound and outbound quantity totals by product and minute."""
    valid_inputs = (drop_nulls(df, "prod") for df in (inbound, outbound))
    return window_join(
        *valid_inputs,
        ["prod"],
        "ts",
        MINUTE,
        _sum_columns("quant_in"),
        _sum_columns("quant_out"),
        how="full",
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
