"""Dynamic pricing based on a shop's per-minute stock levels."""
