"""Page visits: ingestion, distinct visitor counts, and enrichment with user CDC data."""
