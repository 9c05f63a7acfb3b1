"""Enrichment, cleaning and aggregation of wiki edits by contributor attributes."""
