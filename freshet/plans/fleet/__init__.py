"""Fleet logistics: joins and aggregations over seven truck-related streams."""
