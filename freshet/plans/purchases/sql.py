"""The purchase queries as DuckDB SQL."""

from freshet.plans.sql import topic, tumble

_COMMON_FIELDS = "customer_id VARCHAR, prod VARCHAR, ts TIMESTAMPTZ"
_INBOUND = topic(
    "purchase_constant", f"{_COMMON_FIELDS}, quant_in INTEGER, tot_amnt_in DOUBLE"
)
_OUTBOUND = topic(
    "purchase_varying", f"{_COMMON_FIELDS}, quant_out INTEGER, tot_amnt_out DOUBLE"
)

PURCHASE_BALANCES = f"""
SELECT customer_id, (sum(quant_in) - sum(quant_out))::BIGINT AS quant_tot,
    fsum(tot_amnt_in) - fsum(tot_amnt_out) AS amnt_tot
FROM {_INBOUND} JOIN {_OUTBOUND} USING (customer_id) GROUP BY ALL"""

OUTBOUND_PER_MINUTE = f"""
SELECT window_end, sum(quant_out)::BIGINT AS quant_out, sum(tot_amnt_out) AS tot_amnt_out
FROM {tumble(_OUTBOUND, "ts", "1 minute")} GROUP BY ALL"""

PRODUCT_FLOWS_PER_MINUTE = f"""
SELECT prod, window_start, window_end, sum(quant_in)::BIGINT AS quant_in,
    sum(quant_out)::BIGINT AS quant_out
FROM {tumble(f"({_INBOUND} UNION ALL BY NAME {_OUTBOUND})", "ts", "1 minute")}
WHERE prod IS NOT NULL GROUP BY ALL"""
