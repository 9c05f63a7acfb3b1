"""Structured Streaming jobs that keep the results of batch functions up to date."""
