"""Machine telemetry: deduplication, per-minute statistics, and anomaly and maintenance alerts."""
