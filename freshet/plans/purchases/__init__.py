"""Customer balances and per-minute totals for inbound and outbound purchases."""
