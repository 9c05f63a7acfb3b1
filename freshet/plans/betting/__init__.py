"""Sports betting: mark-to-market position valuation and bettor behaviour."""
