"""Capital markets: rolling tick statistics, enrichment and surveillance flags."""
