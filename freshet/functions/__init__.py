"""Column expressions for dates and timestamps, exact arithmetic and JSON."""
