"""CDC pipelines for an operational user table: replication, history and aggregates by city."""
