"""Web server logs: per-minute metrics by user, action, referrer, status and security level."""
