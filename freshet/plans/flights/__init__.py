"""Flight tracking: flattened API responses and hourly traffic per airport and airline."""
