"""Output sinks: folders, catalog tables, databases and message outboxes."""
